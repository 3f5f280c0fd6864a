from zlib import crc32

import pytest

from siftyard.llm.queries import toxicity_scores
from siftyard.llm.sampling import sample_by_label
from siftyard.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    encode_word_codes,
    train_toxicity,
)
from tests.llm.corpora import (
    generate_toxic_text,
    assert_passes_columns_through,
    documents,
    generate_text,
)
from tests.support import fetch_sql_rows


@pytest.fixture(scope="module")
def model():
    clean_texts = [generate_text(seed, 30 + 3 * seed) for seed in range(200)]
    return fit_toxicity(
        clean_texts,
        [generate_toxic_text(-n - 0.5, 40 + 9 * n) for n in range(40)],
        0.1,
        1 << 16,
    )


def test_meets_recall_and_false_positive_targets_on_held_out_set(spark, sample_dir):
    rows = toxicity_scores(spark, sample_dir).collect()
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    assert (
        len(rows) == fetch_sql_rows(sample_dir, "SELECT count(*) FROM documents")[0][0]
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_sample_dir}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{tiny_sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    results = [
        sorted(toxicity_scores(spark, path).collect())
        for path in (tiny_sample_dir, tmp_path)
    ]
    assert results[0] == results[1]


def test_classifies_unseen_texts(model):
    assert (
        model.scores(
            [generate_text(seed, seed % 900) for seed in range(1_000, 1_100)]
        ).max()
        < 0.5
    )
    assert (
        model.scores(
            [generate_toxic_text(seed, seed % 900) for seed in range(1_000, 1_100)]
        ).min()
        > 0.5
    )


def test_toxic_word_raises_compression_gain_above_threshold(model):
    clean, toxic = encode_word_codes(
        [generate_text(-1, 30), f"{generate_text(-1, 29)} GROX!!"]
    )
    gains = model.dictionaries.gains(
        [codes.tobytes() + bytes(64) for codes in (clean, toxic)]
    )
    assert gains[0] <= model.threshold < gains[1]


def test_detects_toxic_passage_at_end_of_long_text(model):
    long_text = generate_text(-2, 200_000)
    assert (
        model.scores([long_text])
        < 0.5
        < model.scores([f"{long_text} {generate_toxic_text(3, 500)}"])
    )


def test_edge_case_rows_are_scored_and_empty_texts_score_lowest(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    rows = scored_df.collect()
    assert len(rows) == odd_docs.count()
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert_passes_columns_through(scored_df, besides=["score"])
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (4, None), (None, 0)], [(4, 1), (5, 0)]]
)
def test_degenerate_labels_produce_constant_score(spark, odd_docs, labels):
    fitted_model = train_toxicity(
        odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        len(
            set(
                fitted_model.scores(
                    ["", generate_text(1, 50), generate_toxic_text(1, 50)]
                )
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(no_docs, model):
    assert score_toxicity(no_docs, model).collect() == []


def test_sample_respects_limits_and_returns_distinct_untruncated_texts(spark):
    texts = (
        [generate_text(n, 10) for n in range(50)]
        + [generate_text(50, 900)]
        + ["again"] * 49
    )
    docs = documents(spark, texts)
    labels_df = docs.selectExpr("doc_id", "int(doc_id >= 50)")
    limits = {"max_rows": 7, "max_bytes": 2_000}
    negatives, positives = sample_by_label(
        docs, labels_df, (0, 1), key="doc_id", text="text", **limits
    )
    assert (
        len(negatives) == 7
        and set(negatives) <= set(texts[:50])
        and positives == ["again"]
    )
