import re

import pytest

from siftyard.llm import decontamination
from siftyard.llm.decontamination import drop_contaminated, find_contamination
from siftyard.llm.queries import benchmark_contamination
from siftyard.llm.templates import Slot, Templates
from tests.llm.corpora import (
    assert_passes_columns_through,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import fetch_sql_rows

# These benchmark questions are synthetic.
ITEM_TEMPLATE = "{} walks {} {} to meet {}, and then {} walks {} {} back with {} along the old river road."
BENCHMARK_ITEMS = [
    ITEM_TEMPLATE.format("Tom", 3, "miles", "Ann", "Tom", 3, "miles", "Ann"),
    "what is the capital of nowhere?",
    "Yes it is.",
    None,
    generate_text(99, 40),
]
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0], [0], False),
    "other case and punctuation": (
        BENCHMARK_ITEMS[0].upper().replace(" ", "!! | "),
        [0],
        False,
    ),
    "other slots": (
        ITEM_TEMPLATE.format("Li", "1,200.5", "km", "Eve", "Li", "two", "km", "Eve"),
        [0],
        True,
    ),
    "no capitals": (
        ITEM_TEMPLATE.format("tom", 7, "yards", "ann", "tom", 8, "yards", "ann"),
        [0],
        True,
    ),
    "one name split": (
        ITEM_TEMPLATE.format("Li", 7, "km", "Omar", "Eve", 8, "km", "Omar"),
        [],
        False,
    ),
    "two names merged": (
        ITEM_TEMPLATE.format("Li", 7, "km", "Li", "Li", 8, "km", "Li"),
        [],
        False,
    ),
    "one unit split": (
        ITEM_TEMPLATE.format("Li", 7, "km", "Omar", "Li", 8, "hours", "Omar"),
        [],
        False,
    ),
    "a short item": ("What is the capital of nowhere", [1], False),
    "a trivial item": ("Yes it is.", [], False),
    "thirteen words": (" ".join(BENCHMARK_ITEMS[4].split()[9:22]), [4], False),
    "twelve words": (" ".join(BENCHMARK_ITEMS[4].split()[9:21]), [], False),
    "two items": (f"{BENCHMARK_ITEMS[4]}\n{BENCHMARK_ITEMS[0]}", [0, 4], False),
}


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


@pytest.fixture(scope="module")
def verdicts(spark):
    prefix = generate_text(1, 30, "north")
    suffix = generate_text(2, 30, "north")
    texts = [f"{prefix}. {text} {suffix}" for text, *_ in CASES.values()]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_matching_rules(verdicts, case):
    (_, expected_items, reparameterized), row = CASES[case], verdicts[case]
    assert (row["items"], row.reparameterized) == (expected_items, reparameterized)
    assert row.contaminated == bool(expected_items)


def test_report_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [
        normalize_text(text)
        for (text,) in fetch_sql_rows(sample_dir, "SELECT text FROM benchmark")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    expected = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    ]
    actual = (
        benchmark_contamination(spark, sample_dir).select("doc_id", "n_items").collect()
    )
    assert sorted(actual) == expected and any(count for _, count in expected)


def test_assigns_slot_types_to_tokens():
    templates = Templates(
        ["If Zoë pays $3.50 for 2kg, she waits ten minutes", "m $ 数学"]
    )
    assert " ".join(Slot(slot).name for slot in templates.slots) == (
        "WORD NAME WORD UNIT NUMBER WORD NUMBER UNIT PRONOUN WORD NUMBER UNIT WORD WORD WORD"
    )
    assert templates.bounds.tolist() == [0, 12, 15]


def test_checks_edge_case_rows_independently(spark, odd_docs, at_scale):
    items = [
        (1, generate_text(4, 20)),
        (1, generate_text(4, 20)),
        (None, generate_text(1, 80)[-150:]),
        (2, None),
        (3, ""),
    ]
    benchmark_df = make_benchmark(spark, items)
    result_df = find_contamination(odd_docs, benchmark_df)
    contaminated_rows = [row for row in result_df.collect() if row.contaminated]
    assert sorted(str(row.doc_id) for row in contaminated_rows) == [
        "1",
        "1",
        "2",
        "3",
        "7",
        "None",
    ]
    assert_passes_columns_through(result_df, besides=["items", "contaminated"])
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        odd_docs.count() - len(contaminated_rows),
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert (
        drop_contaminated(odd_docs, make_benchmark(spark, [])).count()
        == odd_docs.count()
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    common_phrase = "which of the following did Ann call the best"
    items = [f"{common_phrase} {generate_text(n, 20)}" for n in range(50)]
    texts = [
        f"{generate_text(n, n % 7, 'north')} {common_phrase} {generate_text(n, 9, 'east')}"
        for n in range(300)
    ]
    pair_counts = []
    original_consistent = decontamination._consistent

    def consistent_spy(matches, *thresholds):
        pair_counts.append(matches.select("stand_in", "item").distinct().count())
        return original_consistent(matches, *thresholds)

    monkeypatch.setattr(decontamination, "_consistent", consistent_spy)
    docs = documents(
        spark, [*texts, items[7], f"{generate_text(1, 5, 'north')} {items[7]}"]
    )
    contaminated_df = find_contamination(
        docs, make_benchmark(spark, enumerate(items))
    ).filter("contaminated")
    assert sorted(contaminated_df.select("doc_id", "items").collect()) == [
        (300, [7]),
        (301, [7]),
    ]
    assert pair_counts == [2 * len(items)]
