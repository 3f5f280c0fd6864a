"""Run a streaming transformation once over a topic's entire backlog."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftyard.plans.scratch import scratch_folder
from siftyard.sources.versions import read_current
from siftyard.streaming.runner import (
    StreamSettings,
    append_to_table,
    publish_aggregates,
    read_output,
)
from siftyard.streaming.topics import Topic

Transformation = Callable[[DataFrame], DataFrame]


def run_append_stream(
    spark: SparkSession, source: Topic, transform: Transformation
) -> DataFrame:
    """Run a stateless transformation to completion and return all appended rows."""
    table_dir = scratch_folder(spark)
    settings = StreamSettings(scratch_folder(spark))
    transformed_df = transform(source.subscribe(spark, settings))
    append_to_table(transformed_df, table_dir, settings).awaitTermination()
    return read_output(spark, table_dir, transformed_df.schema)


def run_aggregation_stream(
    spark: SparkSession, source: Topic, aggregate: Transformation
) -> DataFrame:
    """Run a streaming aggregation to completion and return its last published result."""
    table_dir = scratch_folder(spark)
    settings = StreamSettings(scratch_folder(spark))
    aggregated_df = aggregate(source.subscribe(spark, settings))
    publish_aggregates(aggregated_df, table_dir, settings).awaitTermination()
    return read_current(spark, table_dir, aggregated_df.schema)
