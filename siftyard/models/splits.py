"""Pseudo-random train/test splits of an exact size."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, shiftright, struct, when, xxhash64

from siftyard.plans.scratch import materialize
from siftyard.plans.sizes import estimate_size_bytes
from siftyard.plans.skew import skew_aware_join

# Each group's hash range is divided into at most 2 ** _MAX_BUCKET_BITS equal-width buckets.
_MAX_BUCKET_BITS = 20


def assign_train_test_split(
    df: DataFrame, key: str, group: str | None = None, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``split``: "test" for exactly ``share`` of each group, rounded up, otherwise "train".

    Rows are sampled in order of a hash of their unique key, so the split is reproducible for a seed
    and independent of partitioning. Each row is assigned by comparing it with its group's cutoff,
    without a full sort. The group must not be null.
    """
    group_cols = [group] if group else []
    sort_key = struct(xxhash64(key, lit(seed)).alias("hash"), col(key).alias("key"))
    cutoffs_df = materialize(
        _find_split_cutoffs(
            df.select(*group_cols, sort_key.alias("_lot")), group_cols, share
        )
    )
    if group:
        with_cutoff_df = skew_aware_join(
            df, cutoffs_df, group, spread_by=key, how="left"
        )
    else:
        with_cutoff_df = df.withColumn("_lot", cutoffs_df.scalar())
    split = when(sort_key <= col("_lot"), "test").otherwise("train")
    return with_cutoff_df.select(*df.columns, split.alias("split"))


def _find_split_cutoffs(
    sort_keys_df: DataFrame, group_cols: list[str], share: float
) -> DataFrame:
    """Return the sort key of the last test row in each group.

    The hash range is divided into roughly as many buckets as there are rows per bucket. Cumulative
    counts identify the bucket that contains the cutoff, and only that bucket is sorted.
    """
    bucket_bits = min(
        max(estimate_size_bytes(sort_keys_df).bit_length() // 2 - 2, 1),
        _MAX_BUCKET_BITS,
    )
    bucketed_df = sort_keys_df.withColumn(
        "slice", shiftright("_lot.hash", 64 - bucket_bits)
    )
    bucket_size = col("count")
    group_window = Window.partitionBy(*group_cols)
    test_size = ceil(F.sum(bucket_size).over(group_window) * lit(Decimal(str(share))))
    preceding_count = (
        F.sum(bucket_size).over(group_window.orderBy("slice")) - bucket_size
    )
    cutoff_buckets_df = materialize(
        bucketed_df.groupBy(*group_cols, "slice")
        .count()
        .withColumn("quota", (test_size - preceding_count).cast("long"))
        .filter(col("quota").between(1, bucket_size))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy("_lot")
    )
    return (
        bucketed_df.join(cutoff_buckets_df, [*group_cols, "slice"])
        .withColumn("place", row_number)
        .filter("place = quota")
        .select(*group_cols, "_lot")
    )
