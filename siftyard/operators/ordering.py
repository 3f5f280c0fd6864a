"""Exact row numbers and running aggregates without sorting a group in a single task.

A window function shuffles each group, or the whole table if it is unpartitioned, to a single task.
These operators instead split the sort order into ranges, process the ranges in parallel and
propagate one value per range to the ranges that follow.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from siftyard.functions.columns import ColumnOrName, total
from siftyard.plans.scratch import materialize

# Maximum number of a group's positions in one window partition of a running aggregate.
BLOCK_SIZE = 1 << 16


def add_row_number(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. Ties are broken arbitrarily.

    The rows are sorted across the cluster and materialized, so the numbers are stable across
    reads. Each partition is numbered locally, then offset by the row count of those before it.
    """
    # Break ties by source partition ID, so heavily duplicated keys still span several partitions.
    source_df = df.withColumn("_range", spark_partition_id())
    sort_keys = [*group_cols, *order]
    sorted_df = source_df.repartitionByRange(*sort_keys, "_range").sortWithinPartitions(
        *sort_keys
    )
    materialized_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        materialized_df.groupBy("_range").agg(F.min("_number"), count("*")).collect()
    )
    offsets, rows_seen = {0: 0}, 0
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id], rows_seen = rows_seen + 1 - min_id, rows_seen + row_count
    offsets_sql = ", ".join(f"{offsets.get(i, 0)}L" for i in range(max(offsets) + 1))
    numbered_df = materialized_df.withColumn(
        "_number", expr(f"_number + array({offsets_sql})[_range]")
    )
    if group_cols:
        prefix_count_df = add_prefix_sum(
            numbered_df, "_before", lit(1), "_number", group_cols
        )
        numbered_df = prefix_count_df.withColumn("_number", col("_before") + 1)
    return numbered_df.select(*df.columns, col("_number").alias(name))


def add_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    position: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or 0 if there are none.

    ``position`` is an integer column that is unique within a group, e.g. from ``add_row_number``.
    """
    return _before(
        df, name, F.sum, lambda *partials: total(partials), value, position, group_cols
    )


def add_prefix_max(
    df: DataFrame,
    name: str,
    value: Column,
    position: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``add_prefix_sum``, but add the maximum preceding ``value``, or null if there is none."""
    return _before(df, name, F.max, greatest, value, position, group_cols)


def _before(
    df: DataFrame,
    name: str,
    agg_func: Callable[[ColumnOrName], Column],
    merge_func: Callable[[Column, Column], Column],
    value: Column,
    position: str,
    group_cols: Sequence[str],
) -> DataFrame:
    # Wrap the group columns in a struct to make the join null-safe.
    block_keys = {
        "_block": expr(f"`{position}` DIV {BLOCK_SIZE}"),
        "_group": struct(*group_cols),
    }
    keyed_df = df.withColumns(block_keys)
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("_group").orderBy("_block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*block_keys).orderBy(position).rowsBetween(*preceding_frame)
    )
    block_prefix_df = (
        keyed_df.groupBy(*block_keys)
        .agg(agg_func(value).alias("_part"))
        .select(*block_keys, agg_func("_part").over(block_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    return (
        keyed_df.withColumn("_own", agg_func(value).over(row_window))
        .join(block_prefix_df, list(block_keys), "left")
        .select(*df.columns, merge_func(col("_carried"), col("_own")).alias(name))
    )
