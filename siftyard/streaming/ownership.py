"""Restrict each output directory to a single streaming query.

Sinks detect replays by batch number. A second query, or the same job with a new checkpoint,
restarts numbering at 0, so its batches would be mistaken for replays and dropped.
"""

from pyspark.sql import SparkSession

from siftyard.sources.files import exists, glob_paths, touch


def get_stream_id(spark: SparkSession) -> str:
    """Return the current streaming query's ID, which is stable for the life of its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def claim_output(spark: SparkSession, output_dir: str) -> None:
    """Register this query as the directory's owner, or raise if another query owns it."""
    marker_path = f"{output_dir}/_stream/{get_stream_id(spark)}"
    if exists(spark, marker_path):
        return
    if glob_paths(spark, f"{output_dir}/_stream/*"):
        raise RuntimeError(
            f"{output_dir} was filled by a stream with another checkpoint"
        )
    touch(spark, marker_path)
