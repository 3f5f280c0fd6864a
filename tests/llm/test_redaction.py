"""All addresses, numbers and passwords in this module are synthetic test data."""

from base64 import b64encode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftyard.llm.pii import fit_pii, redact_pii
from siftyard.llm.pii_examples import generate_seed_examples
from siftyard.llm.redaction import redact_spans
from siftyard.llm.secret_scan import CONFIRMED_KINDS, find_secrets, redact_secrets
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def model():
    return fit_pii(
        list(generate_seed_examples([generate_text(seed, 12) for seed in range(50)]))
    )


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 4))))
def test_preserves_only_characters_outside_spans(ranges):
    text = "abcdé😀ghijklm"
    spans = [("x", start, start + size) for start, size in ranges]
    covered = {pos for _, start, end in spans for pos in range(start, end)}
    expected = "".join(char for pos, char in enumerate(text) if pos not in covered)
    assert redact_spans(text, spans).replace("[X]", "") == expected


def test_merges_overlapping_but_not_adjacent_spans():
    spans = [("c", 3, 6), ("a", 1, 2), ("b", 1, 4), ("d", 6, 7)]
    assert redact_spans("01234567", spans) == "0[B][D]7"


def test_redacts_selected_pii_kinds(spark, model):
    docs = documents(
        spark, ["😀 write to me@home.example or call (415) 555-0100 today"]
    )
    assert (
        redact_pii(docs, model).first().text
        == "😀 write to [EMAIL] or call [PHONE] today"
    )
    phones_redacted_df = redact_pii(docs, model, kinds=["phone"])
    assert (
        phones_redacted_df.first().text
        == "😀 write to me@home.example or call [PHONE] today"
    )


def test_preserves_checksum_when_redacting_only_confirmed_secrets(spark):
    checksum = "0f" * 16
    credentials = b64encode(b"someone:made-up").decode()
    docs = documents(spark, [f"sum {checksum}, Basic {credentials}."]).toDF(
        "doc_id", "page.body"
    )
    [(_, all_redacted)] = redact_secrets(docs, text="page.body").collect()
    [(_, confirmed_redacted)] = redact_secrets(
        docs, text="page.body", kinds=CONFIRMED_KINDS
    ).collect()
    assert all_redacted == "sum [HEX], Basic [BASIC_AUTH]."
    assert confirmed_redacted == f"sum {checksum}, Basic [BASIC_AUTH]."


def test_redacts_all_secrets_in_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not find_secrets(docs).filter("size(spans) > 0").isEmpty()
    assert find_secrets(redact_secrets(docs)).filter("size(spans) > 0").isEmpty()


def test_rejects_unknown_kinds(no_docs, model):
    with pytest.raises(ValueError, match="e-mail"):
        redact_pii(no_docs, model, kinds=["e-mail"])
    with pytest.raises(ValueError, match="password"):
        redact_secrets(no_docs, kinds=["password"])


def test_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs, model):
    for docs in (odd_docs, no_docs):
        result = redact_secrets(redact_pii(docs, model))
        assert (result.columns, result.collect()) == (docs.columns, docs.collect())
