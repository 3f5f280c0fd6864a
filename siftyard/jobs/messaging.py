"""Streaming jobs for the notification and chat services.

Redelivered messages are not deduplicated. Malformed messages never fail a stream.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    json_tuple,
    length,
    lit,
    lower,
    octet_length,
    struct,
    substr,
    substring_index,
    to_json,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from siftyard.functions.dates import minute_and_second, utc_iso_text, utc_second_text
from siftyard.models.inference import ChatModel, TextModel, chat, generate
from siftyard.models.stand_ins import load_chat_stand_in, load_text_stand_in
from siftyard.operators.conformance import require_strings
from siftyard.plans.scratch import scratch_folder
from siftyard.sources.tables import read_table, table_path
from siftyard.streaming.backlog import run_append_stream, run_aggregation_stream
from siftyard.streaming.relay import read_failures, read_replies, start_relay
from siftyard.streaming.runner import (
    StreamSettings,
    append_to_table,
    publish_aggregates,
    read_output,
)
from siftyard.streaming.topics import MESSAGE_SCHEMA, FolderTopic, Topic

# Placeholder shown in the results feed when a timestamp cannot be parsed.
INVALID_TIME_MESSAGE = (
    "Invalid ISO time format. Please provide a valid ISO 8601 string."
)
# Delimiters between the time, query and response fields of a published reply line.
QUERY_MARK = " | Query: "
RESPONSE_MARK = " | Response: "


def start_notification_relay(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    outcomes_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish each valid notification request with a lowercased priority and a UTC timestamp.

    A valid request has string ``message`` and ``priority`` fields.
    """

    def build_replies(batch_df: DataFrame) -> DataFrame:
        notification = struct(
            "message",
            lower("priority").alias("priority"),
            utc_second_text("received_at").alias("timestamp"),
        )
        requests = require_strings(batch_df, "payload", ["message", "priority"])
        return requests.withColumn("reply", to_json(notification))

    return start_relay(spark, source, sink, outcomes_dir, settings, build_replies)


def start_inference_worker(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    outcomes_dir: str,
    settings: StreamSettings,
    load_model: Callable[[], TextModel] = load_text_stand_in,
) -> StreamingQuery:
    """Run a text model on JSON ``{prompt}`` requests and publish ``{time, query, response}``."""

    def build_replies(batch_df: DataFrame) -> DataFrame:
        requests = require_strings(batch_df, "payload", ["prompt"])
        responses = generate(
            requests.withColumnRenamed("error", "defect"), "prompt", load_model
        )
        result = struct(
            _current_utc_iso().alias("time"),
            col("prompt").alias("query"),
            concat("prompt", "output").alias("response"),
        )
        return responses.withColumns(
            {"reply": to_json(result), "error": coalesce("defect", "error")}
        )

    return start_relay(spark, source, sink, outcomes_dir, settings, build_replies)


def start_query_responder(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    outcomes_dir: str,
    settings: StreamSettings,
    load_model: Callable[[], TextModel] = load_text_stand_in,
) -> StreamingQuery:
    """Run a text model on plain-text queries and publish one delimited line per query."""

    def build_replies(batch_df: DataFrame) -> DataFrame:
        line = concat(
            _current_utc_iso(),
            lit(QUERY_MARK),
            "payload",
            lit(RESPONSE_MARK),
            "payload",
            "output",
        )
        return generate(batch_df, "payload", load_model).withColumn("reply", line)

    return start_relay(spark, source, sink, outcomes_dir, settings, build_replies)


def start_results_feed(
    spark: SparkSession, source: Topic, table_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Format model results for display and append them to a table."""
    results = displayed_results(source.subscribe(spark, settings))
    return append_to_table(results, table_dir, settings)


def start_throughput_monitor(
    spark: SparkSession, source: Topic, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Publish cumulative throughput metrics per topic after every micro-batch."""
    return publish_aggregates(
        throughput(source.subscribe(spark, settings)), output_dir, settings
    )


def start_topic_archive(
    spark: SparkSession, source: Topic, table_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Archive every message to a table, with exactly-once semantics across restarts."""
    return append_to_table(source.subscribe(spark, settings), table_dir, settings)


def displayed_results(messages: DataFrame) -> DataFrame:
    """Return well-formed model results with the timestamp formatted as minute and second."""
    results = require_strings(messages, "payload", ["time", "query", "response"])
    display_time = coalesce(minute_and_second("time"), lit(INVALID_TIME_MESSAGE)).alias(
        "minute_second"
    )
    return results.filter(col("error").isNull()).select(
        "message_id", display_time, "query", "response"
    )


def throughput(messages: DataFrame) -> DataFrame:
    """Compute message count, mean send-to-receive latency, runtime and message rate per topic."""
    received_us = unix_micros("received_at")
    latency_us = (received_us - unix_micros("sent_at")).cast("decimal(20, 0)")
    count = F.count("*")
    runtime = (F.max(received_us) - F.min(received_us)) / 1_000_000
    return messages.groupBy("topic").agg(
        count.alias("total_messages"),
        F.round(F.sum(latency_us) / (count * 1_000), 2)
        .cast("double")
        .alias("avg_handling_ms"),
        F.round(runtime, 2).alias("runtime_seconds"),
        coalesce(try_divide(count, runtime), lit(0.0)).alias("messages_per_second"),
    )


def summarize_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize an archive by topic and partition for reconciliation against the broker."""
    archive = read_output(spark, table_dir, MESSAGE_SCHEMA)
    return archive.groupBy("topic", "partition_no").agg(
        F.count("*").alias("messages"),
        count_if(col("msg_key") != "").alias("keyed_messages"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )


def run_chat_replies(
    turns: DataFrame, load_model: Callable[[], ChatModel] = load_chat_stand_in
) -> DataFrame:
    """Run a chat model on each user turn without history. Failed turns have a null reply."""
    replies = chat(turns.filter(col("role") == "user"), "text", load_model)
    return replies.select(
        "conv_id",
        "turn",
        col("text").alias("query"),
        when(col("error").isNull(), "ok").otherwise("failed").alias("status"),
        col("output").alias("reply"),
    )


def notification_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notification relay and return the published notifications."""
    published, _ = _run_relay(
        spark, data_dir, "notification-requests", start_notification_relay
    )
    fields = json_tuple("payload", "message", "priority", "timestamp")
    return published.select(
        "message_id", fields.alias("message", "priority", "stamped_at")
    )


def inference_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inference worker and return each request's published result or failure status."""
    published, outcomes_dir = _run_relay(
        spark, data_dir, "inference-requests", start_inference_worker
    )
    fields = json_tuple("payload", "query", "response", "time")
    succeeded = published.select(
        "message_id",
        lit("ok").alias("status"),
        fields.alias("query", "response", "answered_at"),
    )
    failed = read_failures(spark, outcomes_dir).selectExpr(
        "message_id", "'failed' AS status"
    )
    return succeeded.unionByName(failed, allowMissingColumns=True)


def text_query_responder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the query responder and parse the published reply lines into columns."""
    _, outcomes_dir = _run_relay(spark, data_dir, "queries", start_query_responder)
    replies = read_replies(spark, outcomes_dir).withColumnRenamed("request", "query")
    # Delimiters are not escaped, so the response offset must be derived from the query length.
    timestamp = substring_index("payload", QUERY_MARK, 1)
    prefix_length = (
        length(timestamp) + len(QUERY_MARK) + length("query") + len(RESPONSE_MARK)
    )
    return replies.select(
        "message_id",
        "query",
        substr("payload", prefix_length + 1).alias("response"),
        timestamp.alias("answered_at"),
        col("payload").alias("line"),
    )


def inference_results_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model results from the beginning of the topic, formatted for display."""
    return run_append_stream(
        spark, _get_topic(data_dir, "inference-results"), displayed_results
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming throughput aggregation."""
    return run_aggregation_stream(spark, _get_topic(data_dir), throughput)


def chat_batch_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reply to every user turn in the conversations table."""
    return run_chat_replies(read_table(spark, data_dir, "conversations"))


def _current_utc_iso() -> Column:
    return utc_iso_text(current_timestamp())


def _get_topic(data_dir: str, name: str | None = None) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_messages"), name)


def _run_relay(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    start_query: Callable[..., StreamingQuery],
) -> tuple[DataFrame, str]:
    """Run a relay over an entire topic and return its published messages and outcomes directory."""
    scratch_dir = scratch_folder(spark)
    sink = FolderTopic(f"{scratch_dir}/published")
    outcomes_dir = f"{scratch_dir}/outcomes"
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    start_query(
        spark, _get_topic(data_dir, topic), sink, outcomes_dir, settings
    ).awaitTermination()
    return sink.read(spark), outcomes_dir
