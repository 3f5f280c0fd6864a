from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from siftyard.llm.language_id import identify_languages, train_language_model, viterbi
from siftyard.llm.queries import document_languages
from siftyard.llm.scripts import script_of
from tests.llm.corpora import (
    SYLLABLES,
    assert_passes_columns_through,
    documents,
    generate_text,
)
from tests.support import fetch_sql_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for seed in range(9)
        for lang in SYLLABLES
    ]
    rows += [(generate_text(0, 9_000), None), (None, "south"), ("1234", "wordless")]
    return train_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )


def predict_languages(spark, model, *texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    rows = document_languages(spark, sample_dir).collect()
    labels = dict(
        fetch_sql_rows(
            sample_dir, "SELECT doc_id, lang FROM documents WHERE text || lang > ''"
        )
    )
    assert (
        len(rows) == fetch_sql_rows(sample_dir, "SELECT count(*) FROM documents")[0][0]
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        r.lang_pred == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_matches_brute_force(penalty):
    bounds = np.array([0, 3, 3, 10, 11, 17, 17])
    scores = np.random.default_rng(1).normal(size=(17, 3))
    decoded_states = viterbi(scores, bounds, penalty)
    for start, end in pairwise(bounds):
        path_scores = {
            path: sum(
                scores[start + offset, state] for offset, state in enumerate(path)
            )
            - penalty
            * sum(prev_state != next_state for prev_state, next_state in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(decoded_states[start:end]) == max(path_scores, key=path_scores.get)


def test_segments_mixed_text_and_predicts_dominant_language(spark, model):
    parts = [
        generate_text(20, 15, "north"),
        generate_text(21, 60, "south"),
        generate_text(22, 1, "east"),
    ]
    [row] = predict_languages(spark, model, "😀 " + ". ".join(parts))
    assert [row.text[span.start : span.end] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == ["north", "south", "east"]
    assert row.lang_pred == "south" and 0.6 < row.score < 0.9


def test_single_loanword_does_not_trigger_language_switch(spark, model):
    [row] = predict_languages(
        spark, model, f"{generate_text(23, 20)} va {generate_text(24, 20)}".upper()
    )
    assert [span.lang for span in row.spans] == ["south"]


def test_unicode_script_restricts_candidate_languages(model):
    assert model.languages == ["east", "north", "south"]
    candidates = [model.candidates[script_of(letter)].tolist() for letter in "жé語"]
    assert candidates == [[True, False, False], [False, True, True], [True, True, True]]


def test_identifies_edge_case_rows_only_if_they_contain_letters(odd_docs):
    result_df = identify_languages(odd_docs, train_language_model(odd_docs))
    assert result_df.count() == odd_docs.count()
    for row in result_df.collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.score > 0) == (
            row.lang if has_letters else "und",
            has_letters,
        )
    assert_passes_columns_through(result_df, besides=["score", "spans"])


def test_predicts_undetermined_without_training_data(spark, no_docs):
    empty_model = train_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).collect() == []
    assert predict_languages(spark, empty_model, "some words")[0].lang_pred == "und"


def test_raises_when_max_languages_exceeded(odd_docs):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(odd_docs, max_languages=2)
