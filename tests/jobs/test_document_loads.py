import json
from collections import defaultdict

from siftyard.jobs import access_logs, document_loads
from siftyard.jobs.document_loads_sql import STORED_DOCUMENTS
from siftyard.sources.csv_files import write_csv
from siftyard.sources.versions import read_current
from tests.brute_force import parse_json_object
from tests.support import (
    assert_rows,
    assert_same_rows,
    delete_last_commit,
    fetch_sql_rows,
    make_table,
)


def requests(spark, index_name, *rows):
    """Build a DataFrame of store requests from ``(request_id, doc_id, document)`` tuples."""
    records = (
        dict(
            request_id=request_id,
            index_name=index_name,
            doc_id=doc_id,
            body=json.dumps(document),
        )
        for request_id, doc_id, document in rows
    )
    return make_table(spark, "raw_documents", *records).coalesce(1)


def test_store_keeps_latest_valid_body_per_document(spark, data_dir):
    histories = defaultdict(list)
    for row in sorted(
        fetch_sql_rows(data_dir, "SELECT * EXCLUDE received_at FROM raw_documents")
    ):
        request_id, index_name, doc_id, body = row
        if parse_json_object(body) is not None:
            histories[index_name, request_id if doc_id is None else doc_id].append(row)
    stored = document_loads.document_store_load(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:3], row.body, row.version) for row in stored],
        [(*history[-1], len(history)) for history in histories.values()],
    )
    without_ids = [(*row[:3], row.version, row.body) for row in stored]
    assert_same_rows(without_ids, fetch_sql_rows(data_dir, STORED_DOCUMENTS))
    assert len({(row.index_name, row.stored_id) for row in stored}) == len(stored)
    assert all(
        row.stored_id is not None and row.doc_id in (None, row.stored_id)
        for row in stored
    )


def test_document_load_handles_late_and_replayed_batches(spark, settings, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("requests", "store", "rejects")]
    for batch in (
        [(5, "a", {"v": 5}), (6, None, {})],
        [(1, "a", {"v": 1}), (7, "a", "text")],
    ):
        requests(spark, "notes", *batch).write.mode("append").parquet(paths[0])
        document_loads.start_document_load(spark, *paths, settings).awaitTermination()
        delete_last_commit(settings)
    stored_df = document_loads.get_document_store(spark, paths[1]).read()
    assert_rows(
        stored_df.select("doc_id", "version", "body"),
        [("a", 2, '{"v": 5}'), (None, 1, "{}")],
    )
    assert_rows(spark.read.parquet(paths[2]).select("request_id"), [(7,)])


def test_csv_load_fills_missing_strings_and_appends_with_new_ids(spark, tmp_path):
    export_df = make_table(
        spark, "employee_records", {"record_id": "r", "name": " Zoë, Z ", "phone": ""}
    )
    write_csv(export_df, f"{tmp_path}/export")
    for _ in range(2):
        stored_df = document_loads.run_csv_load(
            spark, f"{tmp_path}/export", f"{tmp_path}/table"
        )
    expected = [(" Zoë, Z ", "null", "null", None)] * 2
    assert_rows(stored_df.select("name", "phone", "email", "salary"), expected)
    assert stored_df.select("doc_id").dropna().distinct().count() == 2


def test_vector_load_upserts_valid_vectors_and_rejects_invalid(spark, tmp_path):
    for batch in (
        {1: [1.0, 2.0], 2: [3.0, 4.0]},
        {2: [5.0, 6.0], 1: [0.0, 0.0], 3: None},
    ):
        rows = ({"vector_id": key, "vector": vector} for key, vector in batch.items())
        batch_df = make_table(spark, "named_vectors", *rows)
        document_loads.run_vector_load(
            batch_df, f"{tmp_path}/store", f"{tmp_path}/rejects", dims=2
        )
    stored_df = read_current(spark, f"{tmp_path}/store")
    assert_rows(stored_df, [(1, None, [1.0, 2.0]), (2, None, [5.0, 6.0])])
    rejects_df = read_current(spark, f"{tmp_path}/rejects").select(
        "vector_id", "status"
    )
    assert_rows(rejects_df, [(1, "zero"), (3, "missing")])


def test_rejected_review_does_not_overwrite_stored_review(spark, tmp_path):
    rows = [
        (1, "a", {"rating": 1}),
        (2, "a", {"rating": "4.5", "author.first_name": "Ona"}),
    ]
    rows += [(3, "a", {"rating": "fine"})]
    document_loads.run_review_load(
        requests(spark, "reviews", *rows), f"{tmp_path}/table", f"{tmp_path}/rejects"
    )
    stored_df = read_current(spark, f"{tmp_path}/table")
    assert_rows(
        stored_df.select("doc_id", "rating", "author.first_name"), [("a", 4.5, "Ona")]
    )
    rejects_df = read_current(spark, f"{tmp_path}/rejects")
    assert_rows(rejects_df, [(3, "a", '{"rating": "fine"}', "bad_rating")])


def test_late_load_preserves_latest_review_and_existing_rejects(spark, tmp_path):
    paths = f"{tmp_path}/table", f"{tmp_path}/rejects"
    for request_id in (9, 2, 2):
        rows = (request_id, "a", {"rating": request_id}), (
            request_id + 1,
            "a",
            {"rating": "fine"},
        )
        document_loads.run_review_load(requests(spark, "reviews", *rows), *paths)
    assert_rows(
        read_current(spark, paths[0]).select("request_id", "rating"), [(9, 9.0)]
    )
    assert_rows(read_current(spark, paths[1]).select("request_id"), [(3,), (10,)])


def test_malformed_json_does_not_overwrite_document(spark, tmp_path):
    # The second body is intentionally malformed JSON.
    bodies = ['{"a":{"b":1,"b":2}}', '{"rating":1}],"tags":["a"']
    rows = (
        dict(request_id=n, index_name="i", doc_id="d", body=b)
        for n, b in enumerate(bodies)
    )
    make_table(spark, "raw_documents", *rows).write.parquet(
        f"{tmp_path}/raw_documents.parquet"
    )
    stored_df = document_loads.document_store_load(spark, str(tmp_path))
    assert_rows(stored_df.select("version", "body"), [(1, bodies[0])])


def test_reindex_upserts_by_id_and_is_idempotent(spark, tmp_path):
    first = [
        (1, "a", {"rating": 4, "content": "old"}),
        (2, "b", {"rating": 5, "product_id": 7}),
    ]
    second = [
        (3, "a", {"rating": "5"}),
        (4, "c", {"rating": 5}),
        (5, "c", {"rating": 3}),
    ]
    for rows in (first, second, second):
        df = document_loads.run_review_reindex(
            requests(spark, "reviews", *rows), str(tmp_path)
        )
    assert_rows(df, [("a", 5.0, None, None, None), ("b", 5.0, "7", None, None)])


def test_late_log_line_is_partitioned_by_event_month(spark, settings, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("requests", "log", "rejects")]
    first = [
        (1, None, {"@timestamp": "2023-01-05T00:00:00", "url.path": "/a"}),
        (2, None, {}),
    ]
    second = [
        (3, None, {"@timestamp": "2023-02-01T00:30:00+01:00", "url": {"path": "/b"}})
    ]
    for batch in (first, second):
        requests(spark, "access-logs", *batch).write.mode("append").parquet(paths[0])
        access_logs.start_log_ingest(spark, *paths, settings).awaitTermination()
        delete_last_commit(settings)
    january_df = spark.read.parquet(f"{paths[1]}/month=2023-01")
    assert_rows(january_df.select("request_id", "url.path"), [(1, "/a"), (3, "/b")])
    assert_rows(
        spark.read.parquet(paths[2]).drop("batch_no"), [(2, "{}", "bad_@timestamp")]
    )


def test_monthly_tables_preserve_their_schemas_and_existing_rows(spark, tmp_path):
    for request_id, month in ((1, 1), (2, 2), (3, 1), (3, 1)):
        line = {"@timestamp": f"2023-0{month}-05T00:00:00Z", "url.query": "q"}
        access_logs.run_monthly_split(
            requests(spark, "", (request_id, None, line)), str(tmp_path)
        )
    january_df = spark.read.parquet(f"{tmp_path}/table_name=access-logs-2023-01")
    assert "query" not in january_df.schema["url"].dataType.names
    combined_df = access_logs.read_monthly_tables(spark, str(tmp_path))
    assert_rows(
        combined_df.select("request_id", "url.query"), [(1, None), (2, "q"), (3, None)]
    )
    assert access_logs.read_monthly_tables(spark, str(tmp_path), "*-2022-*").isEmpty()
