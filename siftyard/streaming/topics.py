"""Publish/subscribe topics backed by Kafka or a directory of Parquet files.

Both backends return the ``topic_messages`` schema and accept ``message_id``, ``msg_key`` and
``payload``, so jobs are independent of the backend.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    shiftleft,
    spark_partition_id,
)

from siftyard.session import shuffle_partitions
from siftyard.sources.files import TemporaryFolder, exists
from siftyard.sources.tables import SCHEMAS, write_table
from siftyard.streaming.ownership import get_stream_id
from siftyard.streaming.runner import StreamSettings, read_table_stream

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
_PARTITION_BITS = 16
_OFFSETS_PER_TASK = 100_000


class Topic(Protocol):
    """A source and sink of messages."""

    def subscribe(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame, batch_no: int | None = None) -> None:
        """Publish messages. Streaming jobs pass ``batch_no`` so that replays can be detected."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. ``name`` selects one of several topics sharing the same files.

    Any number of streams may publish to it, with exactly-once semantics per micro-batch. A batch is
    written to a staging directory and committed with a single rename, so subscribers never see a
    batch that a replay rewrites. This requires a filesystem with atomic renames, such as HDFS.
    """

    path: str
    name: str | None = None

    def subscribe(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        return self._own(read_table_stream(spark, self.path, MESSAGE_SCHEMA, settings))

    def publish(self, messages: DataFrame, batch_no: int | None = None) -> None:
        output_df = messages.select(
            "message_id",
            lit(self.name).cast("string").alias("topic"),
            spark_partition_id().alias("partition_no"),
            current_timestamp().alias("sent_at"),
            current_timestamp().alias("received_at"),
            "msg_key",
            "payload",
        )
        if batch_no is None:
            write_table(output_df, self.path, mode="append", large_rows=True)
            return
        spark = output_df.sparkSession
        batch_dir = f"{self.path}/stream={get_stream_id(spark)}/batch_no={batch_no}"
        if not exists(spark, batch_dir):
            staging_dir = TemporaryFolder(spark, f"{self.path}/_unpublished")
            write_table(output_df, staging_dir.path, mode="append", large_rows=True)
            staging_dir.publish(batch_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        return self._own(reader.parquet(self.path))

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(col("topic") == self.name)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires ``spark-sql-kafka-0-10``."""

    servers: str
    name: str

    def subscribe(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        num_tasks = shuffle_partitions(spark)
        records = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .options(subscribe=self.name, startingOffsets=settings.start)
            .options(
                minPartitions=num_tasks,
                maxOffsetsPerTrigger=num_tasks * _OFFSETS_PER_TASK,
            )
            .load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, batch_no: int | None = None) -> None:
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records. ``message_id`` is unique per topic and increases with the offset."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("timestamp").alias("sent_at"),
        current_timestamp().alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode messages as the UTF-8 key and value that Kafka expects."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


def open_topic(address: str) -> Topic:
    """Open a Kafka topic (``kafka://host:port/name``) or folder topic (``path[#name]``)."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    path, _, name = address.partition("#")
    return FolderTopic(path, name or None)
