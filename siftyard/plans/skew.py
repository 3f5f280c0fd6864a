"""Joins that handle skewed keys through broadcasting and salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, when, xxhash64

from siftyard.functions.columns import ColumnOrName
from siftyard.plans.scratch import materialize
from siftyard.plans.sizes import fits_broadcast
from siftyard.session import shuffle_partitions

# Salted keys are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 8
# A word is common if it accounts for at least 1/N of all occurrences, so at most N words qualify.
MOST_COMMON_WORDS = 500_000


def find_hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return ``(key, _salts)`` for the hot keys in ``(key, count)``, or None if there are none.

    A key is hot if it would fill more than half of an average shuffle partition, so there are at
    most two per partition regardless of table size. Each gets salts in proportion to its count.
    """
    spark, (key, count_col) = counts.sparkSession, counts.columns
    partitions_needed = (
        col(count_col)
        * shuffle_partitions(spark)
        / counts.agg(F.sum(count_col)).scalar()
    )
    salt_counts = counts.select(
        key, ceil(_SALTS_PER_TASK * partitions_needed).cast("int").alias("_salts")
    )
    hot_keys = salt_counts.filter(col("_salts") > _SALTS_PER_TASK // 2).toArrow()
    return (
        spark.createDataFrame(hot_keys, salt_counts.schema) if len(hot_keys) else None
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    *,
    spread_by: ColumnOrName,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per join key.

    The lookup table is broadcast if it is within the session's threshold. Otherwise, rows with a
    hot or null key are salted with a hash of ``spread_by``, and only the lookup rows for hot keys
    are replicated. The salt is deterministic, so a retried task produces the same partitioning.

    Detecting hot keys takes an extra pass over ``df``; supply per-key ``counts`` to skip it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the table's copied rows")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    hot_keys = find_hot_keys(df.groupBy(on).count() if counts is None else counts)

    def add_salt_counts(side_df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return side_df.withColumn("_salts", lit(1))
        return side_df.join(broadcast(hot_keys), on, "left").fillna(1, ["_salts"])

    num_null_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    num_salts = when(col(on).isNull(), num_null_salts).otherwise(col("_salts"))
    salted_df = add_salt_counts(df).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = add_salt_counts(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [on, "_salt"], how)
        .drop("_salt")
    )


def join_vocabulary(
    tokens: DataFrame, vocabulary: DataFrame, spread_by: ColumnOrName
) -> DataFrame:
    """Left-join tokens on ``word`` to a materialized vocabulary with ``occurrences`` counts.

    A vocabulary can be too large to broadcast, but its common words cover nearly all tokens. That
    subset is broadcast and only the remaining tokens are shuffled, at the cost of a second pass.
    """
    if not fits_broadcast(vocabulary):
        min_occurrences = vocabulary.agg(
            F.sum("occurrences") / MOST_COMMON_WORDS
        ).scalar()
        common_words = materialize(
            vocabulary.filter(col("occurrences") >= min_occurrences)
        )
        if fits_broadcast(common_words):
            joined_df = tokens.join(broadcast(common_words), "word", "left")
            is_rare = col("occurrences").isNull() & col("word").isNotNull()
            rare_df = (
                joined_df.filter(is_rare)
                .select(tokens.columns)
                .join(vocabulary, "word", "left")
            )
            return joined_df.filter(~is_rare).union(rare_df)
    counts = vocabulary.select("word", "occurrences")
    return skew_aware_join(
        tokens, vocabulary, "word", spread_by=spread_by, how="left", counts=counts
    )
