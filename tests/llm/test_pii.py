"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftyard.llm.pii import find_pii, fit_pii, predict_entities, train_pii
from siftyard.llm.pii_examples import generate_seed_examples
from siftyard.llm.pii_patterns import Entity, find_pattern_entities
from siftyard.llm.queries import personal_data
from siftyard.llm.semi_crf import Candidates, Lattice, SemiCrf
from tests.llm.corpora import (
    assert_passes_columns_through,
    documents,
    generate_text,
    read_sample_texts,
)

TEXT_FRAGMENTS = [
    *"a@._- +()0é\n",
    "b.c",
    "255",
    "256",
    "1.2.",
    "007",
    "4111 1111 1111 1111",
    "555-0100",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(text):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    ]
    return sum(extract_digits(str(weighted))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_pii(odd_docs)


def test_report_includes_regex_matches_with_few_false_positives(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = sorted(personal_data(spark, sample_dir).collect())
    false_positives = 0
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        spans = find_pii_by_regex(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans) and not spans
    assert false_positives <= 0.003 * len(rows)


@settings(max_examples=800)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_entities_match_reference_regexes(text):
    assert [entity[:3] for entity in find_pattern_entities(text)] == find_pii_by_regex(
        text
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_expectations_match_brute_force(seed):
    spans = [(0, 1), (0, 3), (1, 2), (1, 3), (3, 5), (6, 7), (9, 10), (10, 12)]
    rng, (starts, ends) = np.random.default_rng(seed), np.array(spans).T
    crf = SemiCrf(rng.normal(size=(len(spans), 2)), rng.normal(size=(2, 2)))
    candidates = Candidates(starts, ends, starts // 8, np.arange(len(spans))[:, None])
    segment_counts = np.zeros((len(spans), 2))
    transition_counts = np.zeros((2, 2))
    potentials = {}
    for kinds in product([None, 0, 1], repeat=len(spans)):
        labelling = tuple(
            (row, kind) for row, kind in enumerate(kinds) if kind is not None
        )
        gaps = [
            (starts[b] - ends[a], (kind_a, kind_b))
            for (a, kind_a), (b, kind_b) in pairwise(labelling)
        ]
        if all(gap >= 0 for gap, _ in gaps):
            adjacent_pairs = [pair for gap, pair in gaps if gap == 0]
            terms = [
                *map(crf.weights.item, labelling),
                *map(crf.transitions.item, adjacent_pairs),
            ]
            potentials[labelling] = np.exp(sum(terms))
            for counts, indices in (
                (segment_counts, labelling),
                (transition_counts, adjacent_pairs),
            ):
                for index in indices:
                    counts[index] += potentials[labelling]
    assert tuple(crf.decode(candidates)) == max(potentials, key=potentials.get)
    actual = Lattice(candidates).expectations(crf.weights, crf.transitions)
    assert all(
        np.allclose(a, b / sum(potentials.values()))
        for a, b in zip(actual, (segment_counts, transition_counts))
    )


def test_predicts_entity_boundaries_and_types_on_held_out_sentences(model):
    examples = list(
        generate_seed_examples([generate_text(seed, 12) for seed in range(50)], 3_900)
    )[2_900:]
    predictions = predict_entities(model, [text for text, _ in examples])
    assert sum(
        predicted == expected for predicted, (_, expected) in zip(predictions, examples)
    ) >= 0.95 * len(examples)


def test_model_detects_entities_missed_by_patterns(spark, model):
    text = (
        "Héllo 😀, my name is Gwendolyn Okafor and I live at 221 Quince Street, Fernton.\n"
        "Call (415) 555-0132, or write to gwen [at] mail [dot] com or gwen@mail.example today.\n"
        "She was born on 4 July 1976, and the bridge was opened on 4 July 1976 for 1,250 dollars."
    )
    [row] = find_pii(documents(spark, [text]), model).collect()
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in row.spans
    ] == [
        ("email", "gwen [at] mail [dot] com", False),
        ("email", "gwen@mail.example", True),
        ("phone", "(415) 555-0132", False),
        ("name", "Gwendolyn Okafor", False),
        ("address", "221 Quince Street, Fernton", False),
        ("birth_date", "4 July 1976", False),
    ]


def test_seed_only_model_ignores_arithmetic_times_and_citations():
    texts = [
        "12 + 30",
        "x = (4 + 17) * 250 - 3",
        "The match ended 3-1 at 21:45.",
        "Pages 112-134, volume 7 (1998).",
        "Prices rose by +12.5 percent in 2019.",
        "2024-03-05 12:30:45 INFO Job 12 done",
    ]
    assert predict_entities(fit_pii(list(generate_seed_examples())), texts) == [
        []
    ] * len(texts)


def test_decoding_selects_best_labelling_among_allowed_types():
    crf = SemiCrf(np.array([[9.0, 1.0], [2.0, 3.0]]), np.zeros((2, 2)))
    candidates = Candidates(*np.array([[0, 0], [1, 2], [0, 0]]), np.arange(2)[:, None])
    assert crf.decode(candidates) == [(0, 0)]
    assert crf.decode(candidates, np.array([[False, True], [True, False]])) == [(1, 0)]


def test_learns_new_entity_formats_from_annotations():
    annotations = [Entity("national_id", 6, 14)]
    examples = [
        (f"badge X{n}-{n} only, not room {n}", annotations) for n in range(100, 140)
    ]
    predictions = predict_entities(
        fit_pii(examples), ["show badge X777-123 in room 512"]
    )
    assert predictions == [[Entity("national_id", 11, 19)]]


@pytest.mark.parametrize("unit", ["a", "9", "1.", "Word "])
def test_detects_entity_after_long_repetitive_prefix(unit):
    text = unit * 200_000 + " @ me@home.example"
    assert Entity("email", len(text) - 15, len(text), True) in find_pattern_entities(
        text
    )


def test_chunking_long_text_does_not_change_entities(spark, model):
    text = " ".join(
        f"{generate_text(n, n % 3)} call (415) 555-{n:04} or" for n in range(9_000)
    )
    [row] = find_pii(documents(spark, [text]), model).collect()
    assert row.spans == predict_entities(model, [text])[0] and len(row.spans) == 9_000


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    result_df = find_pii(odd_docs, model)
    assert [row.spans for row in result_df.collect()] == [[]] * odd_docs.count()
    assert_passes_columns_through(result_df, besides=["spans"])
    assert find_pii(no_docs, train_pii(no_docs)).collect() == []
