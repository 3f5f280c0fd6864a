import math
from collections import Counter
from datetime import date

import pytest

from siftyard.jobs import employee_streams as streams
from siftyard.sources.versions import read_current
from siftyard.streaming.topics import FolderTopic
from tests.support import (
    assert_rows,
    assert_same_rows,
    publish_payloads,
    delete_last_commit,
    fetch_sql_rows,
    make_table,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


def record(employee_id, salary, timestamp="1", remote=None):
    return {
        "metadata": {"timestamp": timestamp},
        "employee": {"id": employee_id, "department": "A"},
        "compensation": {"salary": salary},
        "location": {"remote_work_eligible": remote},
    }


def make_envelope(*records):
    return {"records": records}


def test_every_employee_is_published_once(spark, data_dir):
    df = streams.employee_envelope_publish(spark, data_dir)
    rows = df.collect()
    expected = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(df.columns[2:])} FROM employee_records"
    )
    assert_same_rows([row[2:] for row in rows], expected)
    batch_sizes = Counter(row.batch_id for row in rows)
    assert all(row.record_count == batch_sizes[row.batch_id] <= 1_000 for row in rows)
    assert len(batch_sizes) <= 2 * math.ceil(len(rows) / 1_000)


def test_each_micro_batch_is_reported_once(spark, topic, settings, tmp_path):
    def run_stream():
        streams.start_microbatch_reports(
            spark, topic, f"{tmp_path}/out", date(2025, 1, 1), settings
        ).awaitTermination()
        return streams.read_overall_summary(spark, f"{tmp_path}/out")

    # The first payload is intentionally truncated JSON.
    publish_payloads(spark, topic, {1: '{"records": [{', 2: None, 3: make_envelope()})
    assert_rows(run_stream(), [(0, None, None, None)])
    publish_payloads(
        spark,
        topic,
        {4: make_envelope(record("a", 10, remote=True), record("b", None))},
    )
    publish_payloads(spark, topic, {5: make_envelope(record("a", 20), record("c", 60))})
    run_stream()
    delete_last_commit(settings)
    assert_rows(run_stream(), [(4, 30.0, 25.0, 0.0)])
    salary_by_role_df = spark.read.parquet(f"{tmp_path}/out/salary_by_role")
    assert_rows(
        salary_by_role_df.select("batch_no", "avg_salary"), [(1, 10.0), (2, 40.0)]
    )
    assert len(list((tmp_path / "out").iterdir())) == 6


def test_running_totals_survive_restarts_and_replays(spark, topic, settings, tmp_path):
    def run_stream():
        query = streams.start_running_analysis(
            spark, topic, "department_stats", f"{tmp_path}/out", settings
        )
        query.awaitTermination()
        return read_current(spark, f"{tmp_path}/out")

    publish_payloads(
        spark, topic, {1: make_envelope(record("a", 10), record("b", "mistyped"))}
    )
    assert_rows(run_stream(), [("A", 2, 10, 10.0, 10, 10)])
    publish_payloads(spark, topic, {2: make_envelope(record("a", 30), {})})
    run_stream()
    delete_last_commit(settings)
    assert_rows(
        run_stream(), [("A", 3, 40, 20.0, 10, 30), (None, 1, None, None, None, None)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "start, expected",
    [
        (streams.start_unpacking, [(1, 0), (1, 1), (2, 0)]),
        (streams.start_high_earners, [(1, 1), (2, 0)]),
    ],
)
def test_records_are_appended_exactly_once(
    spark, topic, settings, tmp_path, start, expected
):
    publish_payloads(
        spark, topic, {1: make_envelope(record("a", 100_000), record("b", 100_001))}
    )
    start(spark, topic, f"{tmp_path}/out", settings).awaitTermination()
    delete_last_commit(settings)
    publish_payloads(spark, topic, {2: make_envelope(record("b", 100_001))})
    start(spark, topic, f"{tmp_path}/out", settings).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("message_id", "record_no"),
        expected,
    )


def test_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, topic, settings, tmp_path
):
    rows = (
        dict(record_id=key, employee_id=key, timestamp="10", salary=0) for key in "abc"
    )
    export_df = make_table(spark, "employee_records", *rows)

    def run_stream():
        query = streams.start_employee_upsert(
            spark, export_df, topic, f"{tmp_path}/out", settings
        )
        query.awaitTermination()

    publish_payloads(
        spark, topic, {9: make_envelope(record("a", 1, "10"), record("a", None, "10"))}
    )
    publish_payloads(
        spark, topic, {8: make_envelope(record("b", 2, "9"), record("c", 3, "junk"))}
    )
    run_stream()
    delete_last_commit(settings)
    publish_payloads(
        spark,
        topic,
        {7: make_envelope(record("a", 4, "10"), record("d", 5), record(None, 6))},
    )
    run_stream()
    current_df = streams.get_current_employees_table(spark, f"{tmp_path}/out").read()
    expected = [
        ("a", None, "stream"),
        ("b", 0, "export"),
        ("c", 0, "export"),
        ("d", 5, "stream"),
    ]
    assert_rows(current_df.select("employee_id", "salary", "origin"), expected)
