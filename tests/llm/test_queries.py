"""Tests for invariants that all operators and their reports must satisfy on any input."""

from collections import Counter

import pytest

from siftyard.llm import queries
from siftyard.llm.decontamination import drop_contaminated
from siftyard.llm.exact_dedup import drop_exact_duplicates
from siftyard.llm.mixing import mix_sources
from siftyard.llm.simhash import drop_near_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, row, write_tables

REPORTS = [
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.exact_duplicate_groups,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.token_checksums,
    queries.personal_data,
    queries.leaked_secrets,
    queries.document_languages,
]
REPETITIVE_ROWS = [
    row(20 + n, fragment * 150_000)
    for n, fragment in enumerate(["a", "7 ", "é\n", "@"])
]
CORPORA = {
    "odd": EDGE_CASE_ROWS + REPETITIVE_ROWS,
    "blank": [row(1, None), row(2, ""), (None,) * 5],
}


@pytest.fixture(scope="module", params=CORPORA)
def corpus(request, spark, tmp_path_factory):
    labels = [(1, 1), (1, 0), (2, 0), (3, 1), (4, None), (None, 1), (20, 0), (99, 1)]
    benchmark_items = [(1, generate_text(1, 30)), (1, None), (None, "7 " * 50)]
    rows = CORPORA[request.param]
    return rows, write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, benchmark_items
    )


@pytest.mark.parametrize("report", REPORTS)
def test_report_has_one_row_per_document(spark, corpus, report):
    rows, data_dir = corpus
    reported_ids = Counter(
        record.doc_id for record in report(spark, data_dir).collect()
    )
    assert reported_ids == Counter(doc_id for doc_id, *_ in rows)


def test_operators_accept_custom_column_names_and_pass_through_any_type(spark):
    docs = spark.range(4).selectExpr(
        "concat('page-', id) AS `page.key`",
        "if(id < 2, 'the very same words', concat('other words ', id)) AS Body",
        "map('k', array(id)) AS text",
        "timestamp_micros(id) AS doc_id",
        "decimal(id) AS price",
    )
    column_kwargs = {"key": "page.key", "text": "Body"}
    benchmark_df = spark.createDataFrame(
        [("item", generate_text(1, 20))], ["item_id", "text"]
    )
    first, second, *others = rows = docs.collect()
    assert sorted(drop_exact_duplicates(docs, **column_kwargs).collect()) == [
        second,
        *others,
    ]
    assert sorted(drop_near_duplicates(docs, **column_kwargs).collect()) == [
        first,
        *others,
    ]
    assert (
        sorted(drop_contaminated(docs, benchmark_df, **column_kwargs).collect()) == rows
    )
    mix = mix_sources(
        docs, {"0": 4, "1": 4, "2": 3, "3": 3}, sources="price", **column_kwargs
    )
    assert sorted(mix.documents().collect()) == rows
