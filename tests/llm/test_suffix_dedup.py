import random
import re
from hashlib import sha256
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftyard.llm.loser_tree import merge_runs
from siftyard.llm.queries import repeated_passages
from siftyard.llm.suffix_dedup import (
    _build_shuffle_blocks,
    _sort_and_partition_suffixes,
    find_hot_routes,
    remove_repeated_passages,
)
from siftyard.llm.suffix_runs import SPAN_DTYPE, SuffixRuns
from tests.llm.corpora import (
    assert_passes_columns_through,
    documents,
    generate_text,
    read_sample_texts,
)


def brute_force_dedup(texts, length=100):
    seen = set()
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if (window := content[offset : offset + length]) in seen:
                duplicate_mask[offset : offset + length] = b"\1" * length
            seen.add(window)
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"\1+", duplicate_mask)], deduped


def collect_dedup_results(df):
    rows = df.orderBy("doc_id").select("removed", "kept").collect()
    return [
        (list(map(tuple, removed_spans)), bytes(deduped))
        for removed_spans, deduped in rows
    ]


def generate_overlapping_texts(seed, count):
    """Generate texts with shared substrings, periodic patterns, NULs and multibyte characters."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 90, "east"), "ab" * 200, "\0" * 250, "x" * 99]
    while len(texts) < count:
        sources = [(text, rng.randrange(len(text))) for text in rng.choices(texts, k=3)]
        substrings = [
            text[start : start + rng.randint(20, 260)] for text, start in sources
        ]
        texts.append(generate_text(rng.random(), rng.randint(0, 9)).join(substrings))
    return rng.sample(texts, count)


def common_prefix_lengths(keys):
    return [len(commonprefix(pair)) for pair in zip([b"", *keys], keys)]


def merge_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    input_lcps = [
        size for run in runs for size in common_prefix_lengths(list(map(bytes, run)))
    ]
    order, merged_lcps = merge_runs(keys, input_lcps, [0, *accumulate(map(len, runs))])
    return [keys[index] for index in order], merged_lcps


def test_report_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force_dedup(texts.values())
        )
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    "length, options",
    [
        (100, {}),
        (17, {}),
        (100, {"run_size": 128, "fan_out": 3}),
        (40, {"run_size": 128}),
    ],
)
def test_result_is_independent_of_run_size_fan_out_and_skew(spark, length, options):
    shared_line = generate_text("a line that many texts share", 18)
    texts = generate_overlapping_texts(length, 120) + [
        f"{generate_text(n, 25)}{shared_line}{generate_text(-n, 9)}"
        for n in range(1, 80)
    ]
    result = remove_repeated_passages(
        documents(spark, texts), min_bytes=length, **options
    )
    assert collect_dedup_results(result) == list(brute_force_dedup(texts, length))


def test_duplicate_must_reach_min_bytes_within_one_document(spark):
    passage = generate_text(5, 40)[:100]
    texts = [passage, f"({passage[:99]})", passage[:50], passage[50:], f"<{passage}>"]
    results = collect_dedup_results(remove_repeated_passages(documents(spark, texts)))
    assert [spans for spans, _ in results] == [[], [], [], [], [(1, 101)]]


def test_finds_hot_routes_for_shared_line_but_not_exact_duplicates(spark):
    def get_hot_routes(texts):
        df = documents(spark, texts).selectExpr(
            "doc_id id", "0L variant", "binary(text) content"
        )
        return find_hot_routes(df, SuffixRuns(100), run_size=128)

    assert len(
        get_hot_routes(
            [
                f"{generate_text(n, 20)}{generate_text(0, 20)}{generate_text(n + 0.5, 20)}"
                for n in range(300)
            ]
        )
    )
    assert not len(get_hot_routes([generate_text(0, 60)] * 300))


def test_deduplicates_run_before_shuffle():
    layout = SuffixRuns(100)
    text = generate_text(0, 100).encode()
    content = np.frombuffer(text * 50, np.uint8)
    ids = np.arange(50)
    [records] = layout.cut(
        content, np.arange(51) * len(text), ids, 0 * ids, hot_routes=ids[:0]
    )
    blocks = _build_shuffle_blocks(
        layout, layout.sort(records), first_bucket=0, width=1 << 30
    ).to_pylist()
    shuffled = layout.merge([block["run"] for block in blocks if block["bucket"] >= 0])
    assert set(shuffled["id"]) == {0} and len(shuffled) == len(records) / 50
    [(bucket, spans)] = (
        (block["bucket"], block["spans"]) for block in blocks if block["spans"]
    )
    assert bucket < 0
    assert np.frombuffer(spans, SPAN_DTYPE).tolist() == [
        (key, 0, 0, len(text)) for key in ids[1:]
    ]


def test_shuffle_blocks_are_deterministic_regardless_of_row_order(spark):
    def collect_shuffle_blocks(rows):
        df = spark.createDataFrame(
            rows, "id long, variant long, content binary"
        ).coalesce(1)
        return _sort_and_partition_suffixes(
            df, SuffixRuns(100), 128, buckets=4, width=1
        ).collect()

    rows = [(key, 0, generate_text(key % 7, 1_000).encode()) for key in range(40)]
    assert collect_shuffle_blocks(rows) == collect_shuffle_blocks(rows[::-1])


def test_edge_case_rows_are_deduplicated_in_id_order_nulls_last(odd_docs):
    result = remove_repeated_passages(odd_docs)
    removed = [
        (row.doc_id, row.text, row.removed) for row in result.collect() if row.removed
    ]
    assert result.count() == odd_docs.count()
    assert {
        doc_id: text[spans[0].start : spans[0].end] for doc_id, text, spans in removed
    } == {
        7: generate_text(1, 80),
        None: generate_text(4, 70),
    }
    assert_passes_columns_through(result, besides=["removed", "kept"])


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_rejects_min_bytes_below_anchor_length(no_docs):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_passages(no_docs, min_bytes=8)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1).map(sorted)
    )
)
def test_loser_tree_returns_sorted_keys_and_common_prefix_lengths(runs):
    expected = sorted(key for run in runs for key in run)
    assert merge_sorted_runs(runs) == (expected, common_prefix_lengths(expected))


def test_loser_tree_reads_common_prefix_once_per_run():
    reads = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    keys = [ReadTrackingBytes(b"-" * 50 + b"%04d" % number) for number in range(800)]
    assert merge_sorted_runs([keys[run::8] for run in range(8)])[0] == keys
    assert reads.count(10) == 2 * 7
