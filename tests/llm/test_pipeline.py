from collections import Counter

import pytest

from corpus_pipeline import STAGES, TOKEN_DIR, main, run
from siftyard.llm.token_files import read_token_files
from siftyard.plans.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_toxic_text,
    generate_text,
    row,
    write_tables,
)

CLEAN, TOXIC = range(100, 220), range(300, 340)
COPY = 400
NEAR_COPY = 401
LEAK = 402
UNLABELLED_TOXIC = 403
BENCHMARK_ITEM = generate_text(-5.5, 30)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the stages in order and return the input rows followed by each stage's output rows."""
    rows = [row(n, generate_text(n, 3 * n), source=f"site{n % 3}") for n in CLEAN]
    rows += [row(n, generate_toxic_text(n, n)) for n in (*TOXIC, UNLABELLED_TOXIC)]
    rows += [
        row(COPY, generate_text(100, 300)),
        row(NEAR_COPY, generate_text(7, 60_000) + " more"),
    ]
    rows += [row(LEAK, f"{generate_text(LEAK, 200)} {BENCHMARK_ITEM}"), *EDGE_CASE_ROWS]
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(0, BENCHMARK_ITEM)]
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return Counter(record.doc_id for record in rows)


def test_each_filter_removes_only_expected_documents(results):
    removed_ids = [
        ids(before) - ids(after) for before, after in zip(results, results[1:4])
    ]
    assert removed_ids[0] == Counter([*TOXIC, UNLABELLED_TOXIC])
    assert removed_ids[1] == Counter([COPY, NEAR_COPY, 1, 2, 5, 6, None, None])
    assert removed_ids[2] == Counter([LEAK])


def test_stages_before_tokenization_preserve_row_values_and_columns(results):
    for before, after in zip(results, results[1:5]):
        assert set(after) <= set(before) and after[0].__fields__ == before[0].__fields__


def test_applies_source_weights_and_tokenizes_all_sampled_documents(results):
    doc_counts = ids(results[4])
    downsampled_counts, upsampled_counts = (
        {doc_counts[n] for n in CLEAN if n % 3 == site} for site in (1, 2)
    )
    assert (downsampled_counts, upsampled_counts) == ({0, 1}, {2, 3})
    assert ids(results[5]) == doc_counts


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [], [], [])).collect() == []


def test_cli_writes_token_files_for_sample(spark, tiny_sample_dir, tmp_path, capsys):
    try:
        main(["--data-dir", tiny_sample_dir, "--token-dir", str(tmp_path)])
    finally:
        spark.conf.unset(TOKEN_DIR)
    written_count = read_token_files(spark, str(tmp_path)).count()
    assert written_count > 100 and f" {written_count}|" in capsys.readouterr().out
