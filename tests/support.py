"""Helpers for comparing DataFrames with SQL results and with hand-written rows."""

import json
import math
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import regex
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from siftyard.sources.tables import SCHEMAS

WORD = regex.compile(r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*")


def tokenize_words(text):
    return [word.lower() for word in WORD.findall(text or "")]


@cache
def database(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    return database(data_dir).execute(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_rows(df, expected):
    assert_same_rows(df.collect(), expected)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a Column function to each value and return the results in order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    results = dict(df.select("place", column_fn(col("value"))).collect())
    return [results[index] for index in range(len(values))]


def make_table(spark, table_name, *rows):
    """Build a DataFrame from dicts using the table's declared schema; omitted columns are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def publish_payloads(spark, topic, payloads):
    """Publish ``{message_id: payload}`` to a folder topic as one file, encoding dicts as JSON."""
    rows = [
        (message_id, None, json.dumps(p) if isinstance(p, dict) else p)
        for message_id, p in payloads.items()
    ]
    messages_df = spark.createDataFrame(
        rows, "message_id bigint, msg_key string, payload string"
    )
    topic.publish(messages_df.coalesce(1))


def delete_last_commit(settings):
    """Delete the latest checkpoint commit to simulate a failure just before the batch commits."""
    commits_dir = Path(settings.checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.timestamp().hex() if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted):
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
