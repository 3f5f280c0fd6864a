"""Pagination, top-N rows per group and top search hits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    row_number,
    spark_partition_id,
)

from siftyard.functions.columns import ColumnOrName
from siftyard.operators.requests import select_per_request

# Scores are rounded for comparison, so that floating-point error cannot reorder tied hits.
SCORE_DECIMALS = 6


def relevance_order(score: ColumnOrName, key: str) -> list[Column]:
    """Return the sort order for hits: score descending with nulls last, then key ascending."""
    return [F.round(score, SCORE_DECIMALS).desc_nulls_last(), asc(key)]


def page(
    rows: DataFrame, order: Sequence[ColumnOrName], size: int = 10, offset: int = 0
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with their global ``rank``.

    Each partition keeps only its top ``offset + size`` rows, which avoids a global sort.
    """
    top_df = rows.orderBy(*order).limit(offset + size)
    ranked_df = top_df.select(
        row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )
    return ranked_df.filter(col("rank") > offset) if offset else ranked_df


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with their ``rank``.

    The limit is first applied per partition, so a skewed group sends only a few rows from each to
    the final shuffle. Spark does this automatically up to ``windowGroupLimitThreshold``; for larger
    sizes it is done explicitly here.
    """

    def keep_top_n(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank).filter(col("rank") <= size)

    if size > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = keep_top_n(
            rows.withColumn("_task", spark_partition_id()), *group, "_task"
        ).drop("_task")
    return keep_top_n(rows, *group)


def top_hits(rows: DataFrame, key: str, score: Column, size: int = 10) -> DataFrame:
    """Return the top-scoring rows with ``rank``, ``score`` and an exact ``total_hits`` count."""
    hits_df = rows.withColumn("score", score).filter(col("score").isNotNull())
    top_df = page(hits_df, relevance_order("score", key), size)
    return top_df.withColumn("total_hits", hits_df.agg(count("*")).scalar())


def top_hits_per_request(
    rows: DataFrame, key: str, scores: Mapping[str, Column], size: int = 10
) -> DataFrame:
    """Return the top hits for each named score as ``(request, rank, key, score, total_hits)``."""
    projections = {name: {"score": score} for name, score in scores.items()}
    hits_df = select_per_request(rows, [key], projections).filter(
        col("score").isNotNull()
    )
    hit_counts_df = hits_df.groupBy("request").agg(count("*").alias("total_hits"))
    top_df = top_per_group(hits_df, ["request"], relevance_order("score", key), size)
    joined_df = top_df.join(broadcast(hit_counts_df), "request")
    return joined_df.select("request", "rank", key, "score", "total_hits")
