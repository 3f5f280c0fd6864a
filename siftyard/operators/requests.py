"""Evaluate multiple named requests in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from siftyard.functions.columns import alias_columns
from siftyard.functions.predicates import any_of
from siftyard.plans.evaluation import union_all


def filter_per_request(
    df: DataFrame, keep_cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return ``(request, *keep_cols)`` for each request and each row that meets its condition."""
    matched_requests = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return (
        # Repeat the conditions as one filter so predicate pushdown can skip data no request needs.
        df.filter(any_of(*conditions.values()))
        .select(explode(matched_requests).alias("request"), *keep_cols)
        .filter(col("request").isNotNull())
    )


def select_per_request(
    df: DataFrame,
    keep_cols: Sequence[str],
    projections: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return ``(request, *keep_cols, *projection)`` for each request and row.

    All projections must have the same columns.
    """
    structs = [
        struct(lit(name).alias("request"), *alias_columns(cols))
        for name, cols in projections.items()
    ]
    exploded_df = df.select(*keep_cols, inline(array(*structs)))
    return exploded_df.select("request", *keep_cols, *next(iter(projections.values())))


def union_with_labels(
    results: Mapping[str, DataFrame], label_col: str = "request"
) -> DataFrame:
    """Union separately computed results, with a leading column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in results.items()
    )
