"""Jobs that log and analyse user feedback on model responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from siftyard.functions.columns import let
from siftyard.operators.conformance import require_strings
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize
from siftyard.sources.json_arrays import append_json_arrays, read_json_arrays
from siftyard.sources.tables import read_topic

FEEDBACK_TOPIC = "feedback"
LOG_SCHEMA = "message_id bigint, query string, response string, feedback string"

# A logged response is the Python repr of a nested list: [[{'label': ..., 'score': ...}, ...]].
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PREDICTION_PATTERN = rf"\{{'label': '([^']*+)', 'score': ({_NUMBER_PATTERN})\}}"
_RESPONSE_PATTERN = rf"\A\[\[{_PREDICTION_PATTERN}(?:, {_PREDICTION_PATTERN})*+\]\]\z"


def parse_valid_entries(messages: DataFrame) -> DataFrame:
    """Parse log entries from messages whose query, response and feedback are all strings."""
    fields = ["query", "response", "feedback"]
    validated_df = require_strings(messages, "payload", fields)
    return validated_df.filter(col("error").isNull()).select("message_id", *fields)


def run_feedback_append(
    spark: SparkSession, messages: DataFrame, log_dir: str
) -> DataFrame:
    """Append the valid feedback messages to the log and return the full log.

    Messages already in the log are skipped, so the job is idempotent and safe to retry.
    """
    existing_entries = read_json_arrays(spark, log_dir, LOG_SCHEMA)
    new_entries = parse_valid_entries(messages).join(
        existing_entries, "message_id", "left_anti"
    )
    append_json_arrays(materialize(new_entries), log_dir)
    return read_json_arrays(spark, log_dir, LOG_SCHEMA)


def approval_by_prediction(entries: DataFrame) -> DataFrame:
    """Aggregate feedback by top predicted label; unparseable responses are grouped under null."""
    good_count, bad_count = (
        count_if(col("feedback") == rating) for rating in ("Good", "Bad")
    )
    predictions = evaluate_once(entries, top=_extract_top_prediction(col("response")))
    return predictions.groupBy(col("top.label").alias("top_label")).agg(
        count("*").alias("entries"),
        good_count.alias("good"),
        bad_count.alias("bad"),
        try_divide(good_count, good_count + bad_count).alias("good_share"),
        avg("top.score").alias("mean_top_score"),
    )


def feedback_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval metrics per predicted sentiment across all valid feedback."""
    return approval_by_prediction(
        parse_valid_entries(read_topic(spark, data_dir, FEEDBACK_TOPIC))
    )


def _extract_top_prediction(response: Column) -> Column:
    """Return the highest-scoring ``(label, score)`` struct, taking the first on ties."""
    labels = regexp_extract_all(response, lit(_PREDICTION_PATTERN), 1)
    scores = regexp_extract_all(response, lit(_PREDICTION_PATTERN), 2).cast(
        "array<double>"
    )

    def select_top_prediction(score_array: Column) -> Column:
        position = array_position(score_array, array_max(score_array)).cast("int")
        label = element_at(labels, position)
        return struct(label.alias("label"), array_max(score_array).alias("score"))

    return when(response.rlike(_RESPONSE_PATTERN), let(scores, select_top_prediction))
