"""Planning helpers based on Spark's size estimates. None of them triggers a job."""

from pyspark.sql import DataFrame

# Below this many bytes per core, a table may have too few row groups to keep all cores busy.
_SMALL_TABLE_THRESHOLD_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(
    df: DataFrame, key: str, size_bytes: int | None = None
) -> DataFrame:
    """Repartition a small table by an evenly distributed key to parallelize expensive per-row work.

    A large table already has enough input splits and is returned unchanged. Streaming DataFrames
    have no size estimate, so they require ``size_bytes``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df) if size_bytes is None else size_bytes
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_TABLE_THRESHOLD_BYTES
        else df
    )
