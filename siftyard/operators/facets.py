"""Facets: counts and metrics per value, per named bucket and per histogram bucket.

Each facet is a single aggregation with partial aggregation before the shuffle. It returns flat
rows with a ``doc_count``, followed by any additional ``metrics`` supplied by the caller.
"""

from collections.abc import Callable, Mapping
from datetime import date
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode_outer,
    floor,
    get,
    hll_sketch_agg,
    inline,
    lit,
    month,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from siftyard.functions.columns import ColumnOrName, as_column, alias_columns
from siftyard.functions.dates import to_utc_ntz
from siftyard.functions.numbers import finite_or_null
from siftyard.operators.ranking import page
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize

Metrics = Mapping[str, Column]
# Nulls out a value for rows outside a bucket, so aggregating it covers only that bucket.
Scope = Callable[[ColumnOrName], Column]

_SKETCH_BITS = 15
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_UNIT = {"day": 1, "week": 7}
# Both a Monday and the first day of a year, so all calendar buckets align with it.
_CALENDAR_ORIGIN = date(2001, 1, 1)


def stats(value: ColumnOrName, name: str) -> dict[str, Column]:
    """Return count, min, max, mean and sum metrics over non-null values. An empty sum is 0."""
    return {
        "value_count": count(value),
        f"min_{name}": F.min(value),
        f"max_{name}": F.max(value),
        f"avg_{name}": avg(value),
        f"sum_{name}": coalesce(F.sum(value), lit(0)),
    }


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null values for ``hll_sketch_estimate``.

    The sketch has a fixed size and a standard error of about 0.6%, and is nearly exact for a few
    hundred values. Use ``hll_union_agg`` to merge sketches across buckets.
    """
    return hll_sketch_agg(
        when(as_column(value).isNotNull(), xxhash64(value)), _SKETCH_BITS
    )


def terms_facet(
    df: DataFrame,
    column: str,
    *,
    size: int = 10,
    many: bool = False,
    missing: Any = None,
    where: Column | None = None,
    min_count: int = 1,
    order: Literal["count", "value"] = "count",
    metrics: Callable[[Scope], Metrics] = lambda scope: {},
) -> DataFrame:
    """Return ``(rank, column, doc_count, ...)`` for the top values, ordered by count or by value.

    With ``many``, the column is an array and a row counts once per distinct element. Rows without a
    value are counted under ``missing``, if provided. Only rows matching ``where`` are counted, but
    a ``min_count`` of 0 also lists the values of non-matching rows.
    """
    predicate = lit(True) if where is None else where
    values_df = df.withColumn("_counted", predicate).filter(
        predicate if min_count else lit(True)
    )
    if many:
        elements = array_distinct(array_compact(column))
        values_df = values_df.withColumn(column, explode_outer(elements))
    if missing is not None:
        values_df = values_df.withColumn(column, coalesce(column, lit(missing)))
    buckets_df = (
        values_df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(*_build_metric_aggregations(col("_counted"), metrics))
        .filter(col("doc_count") >= min_count)
    )
    return page(
        buckets_df,
        {"count": [desc("doc_count"), column], "value": [column]}[order],
        size,
    )


def named_buckets(
    df: DataFrame,
    buckets: Mapping[str, Column],
    metrics: Callable[[Scope], Metrics] = lambda scope: {},
    label: str = "bucket",
) -> DataFrame:
    """Return one row per named condition, even if nothing matches it. Buckets may overlap.

    Use the conditions in ``siftyard.functions.predicates`` to build filter, range, date range and
    missing-value buckets; ``all_of()`` matches every row. All buckets are computed in one scan.
    """
    flag_cols = {name: f"_in_{index}" for index, name in enumerate(buckets)}
    bucket_structs = (
        struct(
            lit(name).alias(label), *_build_metric_aggregations(col(flag_col), metrics)
        )
        for name, flag_col in flag_cols.items()
    )
    flagged_df = evaluate_once(
        df, **{flag_cols[name]: cond for name, cond in buckets.items()}
    )
    return flagged_df.agg(array(*bucket_structs).alias("buckets")).select(
        inline("buckets")
    )


def histogram(
    df: DataFrame,
    value: ColumnOrName,
    interval: float,
    *,
    min_count: int = 0,
    bounds: tuple[float, float] | None = None,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return ``(bucket_start, doc_count)`` for equal-width buckets, counting only finite values.

    With a ``min_count`` of 0, gaps are filled with empty buckets, and ``bounds`` can extend the
    range but never truncate it. ``weight`` is the number of documents that each row represents.
    """
    bucket_index = floor(finite_or_null(as_column(value).cast("double")) / interval)
    index_bounds = [int(bound // interval) for bound in bounds or ()]
    counts_df = _count_buckets(df, bucket_index, weight, min_count, index_bounds)
    return counts_df.select(
        (col("bucket") * interval).alias("bucket_start"), "doc_count"
    )


def date_histogram(
    df: DataFrame,
    timestamp: ColumnOrName,
    unit: Literal["day", "week", "month", "quarter", "year"],
    *,
    min_count: int = 0,
) -> DataFrame:
    """Return ``(bucket_start, doc_count)`` per UTC calendar unit; ``min_count=0`` fills gaps."""
    day = to_utc_ntz(timestamp).cast("date")
    origin = lit(_CALENDAR_ORIGIN)
    if unit in _DAYS_PER_UNIT:
        interval = _DAYS_PER_UNIT[unit]
        elapsed = datediff(day, origin)
        add_offset = date_add
    else:
        interval = _MONTHS_PER_UNIT[unit]
        add_offset = add_months
        elapsed = (year(day) - _CALENDAR_ORIGIN.year) * 12 + month(day) - 1
    counts_df = _count_buckets(df, floor(elapsed / interval), None, min_count, [])
    bucket_start = add_offset(origin, (col("bucket") * interval).cast("int"))
    return counts_df.select(bucket_start.alias("bucket_start"), "doc_count")


def aggregate_nested_metrics(
    df: DataFrame, array_col: str, group_by: str | None, metrics: Metrics
) -> DataFrame:
    """Aggregate the non-null structs in an array column, globally or by their ``group_by`` field.

    ``element_count`` counts the structs and ``doc_count`` the rows that contain them. Metrics
    reference struct fields directly. Sorting within each row identifies the first element of each
    group, which avoids a distinct aggregation over row IDs.
    """
    group_cols = [group_by] if group_by else []
    keyed_items = transform(
        array_compact(array_col),
        lambda item: struct(
            (item[group_by] if group_by else lit(0)).alias("key"), item.alias("item")
        ),
    )

    def flag_first(entry: Column, index: Column) -> Column:
        is_repeated_key = (index > 0) & entry.key.eqNullSafe(
            get("_sorted", index - 1).key
        )
        return entry.withField("_first", ~is_repeated_key)

    elements_df = evaluate_once(df, _sorted=sort_array(keyed_items)).select(
        inline(transform("_sorted", flag_first))
    )
    counts = {"element_count": count("*"), "doc_count": count_if("_first")}
    return (
        elements_df.select("item.*", "_first")
        .groupBy(group_cols)
        .agg(*alias_columns(counts | dict(metrics)))
    )


def _build_metric_aggregations(
    in_bucket: Column, metrics: Callable[[Scope], Metrics]
) -> list[Column]:
    scoped_metrics = metrics(lambda value: when(in_bucket, as_column(value)))
    return alias_columns({"doc_count": count_if(in_bucket), **scoped_metrics})


def _count_buckets(
    df: DataFrame,
    bucket_index: Column,
    weight: ColumnOrName | None,
    min_count: int,
    index_bounds: list[int],
) -> DataFrame:
    counts_df = (
        df.groupBy(bucket_index.alias("bucket"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("doc_count"))
        .filter(col("bucket").isNotNull())
    )
    if min_count > 0:
        return counts_df.filter(col("doc_count") >= min_count)
    counts_df = materialize(counts_df)
    endpoints = [
        *counts_df.agg(F.min("bucket"), F.max("bucket")).first(),
        *index_bounds,
    ]
    endpoints = [endpoint for endpoint in endpoints if endpoint is not None]
    # Use a distributed range so that the extra buckets from an extreme outlier overload no task.
    all_buckets_df = df.sparkSession.range(
        min(endpoints, default=0), max(endpoints, default=-1) + 1
    ).toDF("bucket")
    return all_buckets_df.join(counts_df, "bucket", "left").fillna({"doc_count": 0})
