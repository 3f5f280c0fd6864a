"""Validation and similarity functions for float array vectors. Sums use double precision."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    expr,
    greatest,
    lit,
    nanvl,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from siftyard.functions.columns import ColumnOrName, as_column
from siftyard.functions.numbers import array_sum, is_finite

# Sums with up to this many terms are unrolled. They then compile to straight-line code,
# which is two or three times faster than a higher-order array function.
_MAX_UNROLLED_TERMS = 64


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two array columns of equal length."""
    return array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def vector_validation_error(vector: ColumnOrName, dims: int) -> Column:
    """Return an error code if the vector is invalid for cosine similarity, otherwise null.

    The codes are ``missing``, ``wrong_length``, ``bad_value`` and ``zero``.
    """
    vector = as_column(vector)
    max_abs = greatest(array_max(vector), -array_min(vector))
    # ``array_contains`` returns null instead of false if the array contains a null.
    has_null = array_contains(vector, lit(math.nan).cast("float")).isNull()
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != dims, "wrong_length")
        .when(has_null | ~is_finite(max_abs), "bad_value")
        .when(max_abs == 0, "zero")
    )


def is_valid_vector(vector: ColumnOrName, dims: int) -> Column:
    """Return whether the vector has ``dims`` finite values that are not all zero."""
    return vector_validation_error(vector, dims).isNull()


def cosine_score(column: str, query: Sequence[float]) -> Column:
    """Return cosine similarity to the query plus 1 (range 0 to 2), or null for invalid vectors."""
    query = [float(value) for value in query]
    query_norm = math.hypot(*query)
    if not 0 < query_norm < math.inf:
        raise ValueError("the query vector must be finite and not all zero")
    if len(query) <= _MAX_UNROLLED_TERMS:
        dot_product = _unrolled_sum(
            f"get(`{column}`, {i}) * {x!r}D" for i, x in enumerate(query)
        )
        norm_sq = _unrolled_sum(
            f"pow(get(`{column}`, {i}), 2)" for i in range(len(query))
        )
    else:
        dot_product = dot(column, lit(query))
        norm_sq = dot(column, column)
    offset_or_null = when(size(column) == len(query), 1)
    return nanvl(
        try_divide(dot_product, sqrt(norm_sq) * query_norm) + offset_or_null, lit(None)
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two array columns of equal length."""
    return array_sum(zip_with(left, right, lambda x, y: F.pow(x.cast("double") - y, 2)))


def _unrolled_sum(terms: Iterable[str]) -> Column:
    return expr(" + ".join(terms))
