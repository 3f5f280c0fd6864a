"""Consume a topic, process each message and publish the replies to another topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from siftyard.streaming.runner import (
    StreamSettings,
    append_batch,
    for_each_batch,
    read_partition,
)
from siftyard.streaming.topics import Topic

_OUTCOME_SCHEMA = "message_id bigint, msg_key string, payload string, error string"


def start_relay(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    outcomes_dir: str,
    settings: StreamSettings,
    handler: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Publish the ``reply`` that ``handler`` adds to each message, unless it also sets ``error``.

    A micro-batch's outcomes are written before any are published, so a replay sends the same
    replies even if the handler is expensive or non-deterministic. Failed messages remain in the
    outcome table with their original payload and never stop the stream.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        has_error = col("error").isNotNull()
        outcomes_df = handler(batch).select(
            "message_id",
            "msg_key",
            when(has_error, col("payload")).otherwise(col("reply")).alias("payload"),
            when(~has_error, col("payload")).alias("request"),
            "error",
            when(has_error, "failed").otherwise("ok").alias("status"),
        )
        append_batch(outcomes_df, outcomes_dir, batch_no, partition_by=["status"])
        replies_df = read_partition(
            spark, outcomes_dir, _OUTCOME_SCHEMA, status="ok", batch_no=batch_no
        )
        sink.publish(replies_df, batch_no)

    return for_each_batch(source.subscribe(spark, settings), process_batch, settings)


def read_failures(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Read the messages that a relay failed to process, with their payloads and errors."""
    return read_partition(spark, outcomes_dir, _OUTCOME_SCHEMA, status="failed")


def read_replies(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Read each reply ``payload`` that a relay published, with its original ``request``."""
    return read_partition(
        spark, outcomes_dir, f"{_OUTCOME_SCHEMA}, request string", status="ok"
    )
