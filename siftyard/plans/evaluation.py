"""Control when and how often Spark evaluates an expression."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct


def evaluate_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops downstream filters and lambdas recomputing them.

    Predicate pushdown inlines projected expressions into the filter, which would parse a document
    once per condition. Emitting the columns from a generator acts as an optimization barrier.
    """
    if not columns:
        return input_df
    computed_df = input_df.withColumns(columns)
    passthrough_cols = [f"`{name}`" for name in input_df.columns if name not in columns]
    return computed_df.select(*passthrough_cols, inline(array(struct(*columns))))


def evaluate_constants(spark: SparkSession, *expressions: Column) -> Row:
    """Evaluate constant expressions at planning time, without triggering a Spark job."""
    return spark.sql("VALUES (0)").select(*expressions).collect()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
