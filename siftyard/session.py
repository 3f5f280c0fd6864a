"""Spark session setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every Column takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("siftyard").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate keys in a VARIANT. This can only be set session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


@contextmanager
def configured(spark: SparkSession, option: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session option, restoring it when the block exits."""
    previous_value = spark.conf.get(option, None)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, previous_value)


def scaled_partition_size(
    spark: SparkSession, factor: float
) -> AbstractContextManager[None]:
    """Temporarily scale the AQE advisory shuffle partition size by ``factor``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return configured(
        spark,
        ADVISORY_PARTITION_SIZE,
        ceil(parse_bytes(spark.conf.get(ADVISORY_PARTITION_SIZE)) * factor),
    )
