import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import shiftleft
from xxhash import xxh64_intdigest

from siftyard.llm.components import find_component_roots
from siftyard.llm.gray_index import (
    find_close_pairs,
    find_candidate_page_pairs,
    find_hamming_edges,
    with_gray_rank,
)
from siftyard.llm.queries import near_duplicate_groups
from siftyard.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    read_sample_texts,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def pairs_within_hamming_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def brute_force_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, pairs_within_hamming_distance(distinct, 2)
    )
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    values = [0, UINT64_MASK]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def test_report_matches_brute_force(spark, sample_dir):
    expected = [
        (i, f"{v:016x}", c)
        for i, v, c in brute_force_dedup(read_sample_texts(sample_dir).items())
    ]
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == expected


def test_assigns_group_to_every_edge_case_row(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert Counter((i, v & UINT64_MASK, c) for i, v, c in rows) == Counter(
        brute_force_dedup(EDGE_CASE_ROWS)
    )


def test_dedup_keeps_one_full_row_per_group(odd_docs, at_scale):
    deduped_df = drop_near_duplicates(odd_docs)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 3, 4, 7, 8, -9, None]
    )
    assert deduped_df.columns == odd_docs.columns
    assert_passes_columns_through(deduped_df)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    fingerprints_df = spark.range(64).select(shiftleft("id", 58).alias("fingerprint"))
    ordered = [
        row.fingerprint
        for row in with_gray_rank(fingerprints_df).orderBy("gray_rank").collect()
    ]
    assert [(value & UINT64_MASK) >> 58 for value in ordered] == [
        n ^ n >> 1 for n in range(64)
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_close_pairs_between_two_pages_match_brute_force(distance):
    values = clustered_fingerprints(1, 500)
    left, right = values[:333], values[200:]
    pairs = [
        pair for a, b in find_close_pairs(left, right, distance) for pair in zip(a, b)
    ]
    within_distance = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= distance
    )
    assert sorted(pairs) == list(map(tuple, np.argwhere(within_distance)))


def test_connected_components_across_pages_match_brute_force(spark, at_scale):
    values = clustered_fingerprints(2, 700).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, 2, page_size=10).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs_within_hamming_distance(values, 2)
    )


def test_prunes_candidate_page_pairs_by_shared_bits(spark):
    pages_df = spark.range(256).selectExpr(
        "id page", "id << 28 in_all", "id << 28 | 255 in_any"
    )
    close_pairs = [
        (a, b) for a, b in pairs_within_hamming_distance(range(256), 2) if a <= b
    ]
    expected = [(a, b) for a, b in close_pairs if ((a ^ b) >> 4).bit_count() <= 1]
    assert (
        sorted(
            find_candidate_page_pairs(
                pages_df, 256, max_distance=2, leading_share=1
            ).collect()
        )
        == expected
    )


def test_finds_component_roots_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7_000, 7_000),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )
    assert sorted(roots) == sorted(expected.items())
