from collections import Counter, defaultdict

from siftyard.llm import exact_dedup
from siftyard.llm.exact_dedup import (
    DuplicateCountTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from siftyard.llm.queries import exact_duplicate_groups
from siftyard.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql


def brute_force_dedup(rows, normalize=bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalize((text or "").encode())].append(doc_id)
    results = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return results


def collect_dedup_results(df):
    return Counter(
        map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect())
    )


def test_report_matches_sql(spark, sample_dir):
    report = exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(report, sample_dir, EXACT_DUPLICATE_GROUPS)


def test_keeps_one_row_per_text_for_edge_cases(odd_docs):
    result_df = find_exact_duplicates(odd_docs, normalize=bytes.lower)
    assert collect_dedup_results(result_df) == brute_force_dedup(
        EDGE_CASE_ROWS, bytes.lower
    )
    assert_passes_columns_through(result_df, besides=["kept", "keep_id"])


def test_drop_exact_duplicates_returns_unmodified_rows(odd_docs):
    deduped_rows = drop_exact_duplicates(odd_docs).collect()
    assert set(deduped_rows) <= set(odd_docs.collect())
    assert sorted(row.text or "" for row in deduped_rows) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_repartitions_overflowing_buckets(spark, monkeypatch):
    spills = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: spills.append(1) or original_materialize(df),
    )
    texts = [generate_text(i % 40, 20) for i in range(90)] + [
        generate_text(0, 5_000)
    ] * 2
    result_df = find_exact_duplicates(
        documents(spark, texts), table_bytes=3_000, max_buckets=2
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(enumerate(texts))
    assert len(spills) > 3


def test_combines_duplicates_map_side_before_shuffle(spark, monkeypatch):
    spills = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: spills.append(original_materialize(df)) or spills[-1],
    )
    docs = spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    assert find_exact_duplicates(docs).filter("kept").collect() == [
        (29_999, 29_999, 30_000, True)
    ]
    assert spills[0].filter("content IS NOT NULL").count() == 3


def test_resolves_hash_collisions_by_comparing_content():
    table = DuplicateCountTable(10_000, hasher=lambda content: 7)
    contents = [
        b"same start, one end",
        b"same start, two end",
        b"same start, one end",
        b"",
    ]
    assert [table.add(n, n, 1, content) for n, content in enumerate(contents)] == [
        0,
        1,
        0,
        2,
    ]


def test_full_table_counts_existing_keys_and_rejects_new_keys():
    table = DuplicateCountTable(600)
    contents = [b"a", b"b" * 500, b"c", b"a"]
    assert [table.add(n, n, 1, content) for n, content in enumerate(contents)] == [
        0,
        -1,
        -1,
        0,
    ]
