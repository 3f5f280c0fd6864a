"""Tests for reading and writing CSV, JSON array and versioned Parquet files."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from siftyard.sources import json_arrays
from siftyard.sources.csv_files import read_csv, write_csv
from siftyard.sources.versions import read_current, write_version
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    " a, b ",
    '"',
    '""',
    "\\",
    '\\"',
    "#1",
    "é抹🙂",
    "\t",
]
LINE_BREAKS = ["a\nb", "a\r\nb", "\r", "\n"]


def test_csv_round_trip(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + LINE_BREAKS
    rows = [(text, index or None, None, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "first string, number int, flag boolean, last string"
    )
    assert_rows(write_csv(df.coalesce(2), f"{tmp_path}/csv"), rows)


def test_large_csv_without_multiline_values_is_split_into_partitions(
    spark, configure, tmp_path
):
    rows = list(enumerate(EDGE_CASE_TEXTS * 50))
    write_csv(
        spark.createDataFrame(rows, "id int, text string").coalesce(1),
        f"{tmp_path}/csv",
    )
    configure("spark.sql.files.maxPartitionBytes", "1000")
    result_df = read_csv(spark, f"{tmp_path}/csv")
    assert result_df.select(spark_partition_id()).distinct().count() > 3
    assert_rows(result_df, rows)


def test_only_multiline_csv_files_are_read_unsplit(spark, configure, tmp_path):
    single_line_rows = list(enumerate(EDGE_CASE_TEXTS * 50))
    multiline_rows = list(enumerate(LINE_BREAKS * 200, 1_000))
    for rows in (single_line_rows, multiline_rows):
        df = spark.createDataFrame(rows, "id int, text string").coalesce(1)
        write_csv(df, f"{tmp_path}/50% of é", mode="append")
    for index, path in enumerate(sorted(tmp_path.glob("*/part-*"))):
        path.rename(path.with_name(f"export [{index}].csv"))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    result_df = read_csv(spark, f"{tmp_path}/50% of é", df.schema)
    partitions = (
        result_df.select(col("id") < 1_000, spark_partition_id()).distinct().collect()
    )
    assert (
        sum(is_single_line for is_single_line, _ in partitions)
        == len(partitions) - 1
        > 3
    )
    assert_rows(result_df, single_line_rows + multiline_rows)


def test_json_array_files_respect_row_limit(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(json_arrays, "ROWS_PER_FILE", 5)
    rows = list(enumerate(EDGE_CASE_TEXTS + LINE_BREAKS))
    json_arrays.append_json_arrays(
        spark.createDataFrame(rows, "id int, text string"), str(tmp_path)
    )
    assert all(
        len(json.loads(path.read_text())) <= 5 for path in tmp_path.glob("part-*")
    )
    assert_rows(
        json_arrays.read_json_arrays(spark, str(tmp_path), "id int, text string"), rows
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    assert_rows(read_current(spark, table_dir, "id long"), [])
    write_version(spark.range(2), table_dir)
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "stopped midway").isNull()
    )
    with pytest.raises(PySparkException, match="stopped midway"):
        write_version(failing_df, table_dir)
    assert_rows(read_current(spark, table_dir), [(0,), (1,)])
    write_version(read_current(spark, table_dir).selectExpr("id + 5 AS id"), table_dir)
    assert_rows(read_current(spark, table_dir), [(5,), (6,)])


def test_uncommitted_first_version_is_ignored(spark, tmp_path):
    write_version(spark.range(2), str(tmp_path))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows(read_current(spark, str(tmp_path), "id long"), [])


def test_unversioned_partitioned_table_is_read_as_current(spark, tmp_path):
    spark.range(2).selectExpr("id", "7 AS part").write.partitionBy("part").parquet(
        f"{tmp_path}/t"
    )
    assert_rows(read_current(spark, f"{tmp_path}/t", "id long"), [(0, 7), (1, 7)])
