"""Numeric expressions that handle null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from siftyard.functions.columns import ColumnOrName, as_column, let


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def filter_finite(numbers: ColumnOrName) -> Column:
    """Remove null, NaN and infinite elements from an array. A null array becomes empty."""
    return coalesce(F.filter(numbers, is_finite), array())


def array_sum(numbers: ColumnOrName) -> Column:
    """Sum an array in double precision. The array must not contain nulls."""
    return aggregate(numbers, lit(0.0), lambda acc, number: acc + number)


def array_mean(numbers: ColumnOrName) -> Column:
    """Return the mean of the finite elements, or null if there are none."""
    return let(
        filter_finite(numbers),
        lambda finite: try_divide(array_sum(finite), size(finite)),
    )


def share(flag: ColumnOrName) -> Column:
    """Aggregate to the fraction of all rows where ``flag`` is true, or null for empty input."""
    return try_divide(count_if(flag), count("*"))


def percentage(flag: ColumnOrName) -> Column:
    """Aggregate like ``share``, but as a percentage from 0 to 100."""
    return try_divide(count_if(flag) * 100, count("*"))
