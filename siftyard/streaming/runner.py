"""Start streaming queries and write their output exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from siftyard.plans.scratch import scratch_scope
from siftyard.plans.sizes import repartition_if_small
from siftyard.session import (
    SHUFFLE_PARTITIONS,
    allow_duplicate_json_keys,
    configured,
    shuffle_partitions,
)
from siftyard.sources.files import exists, size_in_bytes, touch
from siftyard.sources.tables import as_struct_type, empty_table
from siftyard.sources.versions import (
    current_version_path,
    mark_complete,
    read_current,
    version_path,
    write_version,
)
from siftyard.streaming.ownership import claim_output

_SPLIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    ``checkpoint_dir`` records progress; a job restarted with the same checkpoint resumes from
    there. Each output directory belongs to one checkpoint. ``start`` applies only to the first run.
    With a trigger ``interval`` such as "10 seconds" the job runs until stopped; without one it
    processes the available data and exits. A file backlog is read in micro-batches of
    ``files_per_batch`` files or, by default, about one input split per shuffle partition.

    Streaming aggregates are partially aggregated in each task, so the state store needs far fewer
    partitions than a row-level shuffle. ``state_partitions`` caps its partition count.
    """

    checkpoint_dir: str
    start: Literal["earliest", "latest"] = "earliest"
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int = 4

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType | str, settings: StreamSettings
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if settings.files_per_batch:
        reader.option("maxFilesPerTrigger", settings.files_per_batch)
    else:
        reader.option("maxBytesPerTrigger", shuffle_partitions(spark) * _SPLIT_BYTES)
    stream = reader.parquet(path)
    if settings.start == "latest":
        modified_micros = unix_micros("_metadata.file_modification_time")
        stream = stream.filter(
            modified_micros > _get_initial_cutoff_time(spark, path, settings)
        )
    if settings.interval:
        return stream
    return repartition_if_small(stream, stream.columns[0], size_in_bytes(spark, path))


def append_to_table(
    stream: DataFrame, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table."""
    return _start(
        stream.writeStream.format("parquet").option("path", output_dir), settings
    )


def publish_aggregates(
    aggregates_df: DataFrame, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Write a streaming aggregation as a new table version after every micro-batch."""
    spark = aggregates_df.sparkSession

    def write_snapshot(snapshot_df: DataFrame, batch_no: int) -> None:
        claim_output(spark, output_dir)
        # A replayed batch overwrites its previous attempt.
        snapshot_df.write.mode("overwrite").parquet(version_path(output_dir, batch_no))
        mark_complete(spark, version_path(output_dir, batch_no))

    num_partitions = min(settings.state_partitions, shuffle_partitions(spark))
    # A query copies the session config when it starts.
    with configured(spark, SHUFFLE_PARTITIONS, num_partitions):
        return _start(
            aggregates_df.writeStream.outputMode("complete").foreachBatch(
                write_snapshot
            ),
            settings,
        )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``handler(batch, batch_no)`` per micro-batch. A batch is replayed after a failure."""

    def process_with_cleanup(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            handler(batch, batch_no)

    # Batches run in a cloned session, which does not pick up later config changes.
    allow_duplicate_json_keys(stream.sparkSession)
    return _start(stream.writeStream.foreachBatch(process_with_cleanup), settings)


def append_batch(
    df: DataFrame, output_dir: str, batch_no: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table under its ``batch_no`` partition.

    The write is idempotent: a committed batch is skipped and a partial one is overwritten.
    """
    claim_output(df.sparkSession, output_dir)
    marker_path = f"{output_dir}/_batches/{batch_no}"
    if exists(df.sparkSession, marker_path):
        return
    writer = df.withColumn("batch_no", lit(batch_no)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, "batch_no").parquet(output_dir)
    touch(df.sparkSession, marker_path)


def read_output(
    spark: SparkSession, output_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the given columns of a stream's output table; empty before the first batch."""
    if not exists(spark, output_dir):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(output_dir)
        .select(as_struct_type(schema).names)
    )


def read_partition(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | str,
    **partition_spec: object,
) -> DataFrame:
    """Read one table partition without listing the others; empty if it has no rows."""
    path = "/".join(
        [table_dir, *(f"{column}={value}" for column, value in partition_spec.items())]
    )
    return read_output(spark, path, schema)


@contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while multiple outputs are computed from it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _get_initial_cutoff_time(
    spark: SparkSession, path: str, settings: StreamSettings
) -> int:
    """Return the latest file modification time as of the job's first run, in epoch microseconds."""
    cutoff_dir = f"{settings.checkpoint_dir}/subscribed-after"
    if not current_version_path(spark, cutoff_dir):
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        max_modified_micros = F.max(unix_micros("modificationTime")).alias("micros")
        write_version(files_df.agg(max_modified_micros), cutoff_dir)
    return read_current(spark, cutoff_dir).first().micros or -1


def _start(writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", settings.checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
