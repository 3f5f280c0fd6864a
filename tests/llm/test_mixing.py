from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from siftyard.llm.flow import (
    STEPS_PER_EPOCH,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from siftyard.llm.mixing import mix_sources
from siftyard.llm.queries import rotating_weights, source_mix
from siftyard.llm.queries_sql import SOURCE_TARGETS
from tests.llm.corpora import assert_passes_columns_through
from tests.support import assert_matches_sql

POOLS = [("a",), ("a", "b"), ("b", "c"), ("a", "c")]


def make_overlapping_sources(spark):
    sources_expr = "element_at(array(array('a'), array('b', 'a', 'b'), array('b')), int(id % 3) + 1)"
    return spark.range(600).selectExpr(
        "id doc_id", "repeat('w ', 10) text", f"{sources_expr} source"
    )


def cost(size, used):
    steps = range(2 * STEPS_PER_EPOCH)
    return sum(
        max(0, used - size * step // STEPS_PER_EPOCH) * (step + 1) for step in steps
    )


def test_source_targets_match_sql_and_are_met(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert_matches_sql(mix_df.drop("taken"), sample_dir, SOURCE_TARGETS)
    rows = mix_df.collect()
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1


def test_redistributes_excess_until_all_shares_are_within_caps():
    weights = {"a": 5, "b": 2, "c": 1}
    caps = {"a": 10, "b": 50, "c": 900, "unweighted": 900}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "unweighted": 0,
    }


@settings(max_examples=40)
@given(st.tuples(*[st.integers(0, 2)] * 4), st.tuples(*[st.integers(0, 5)] * 3))
def test_min_cost_max_flow_matches_brute_force(sizes, demands):
    supply = dict(zip(POOLS, sizes))
    quotas = dict(zip("abc", demands))

    def enumerate_allocations(pool):
        candidates = product(range(2 * supply[pool] + 1), repeat=len(pool))
        return [
            dict(zip(pool, amounts))
            for amounts in candidates
            if sum(amounts) <= 2 * supply[pool]
        ]

    def is_feasible(flow):
        return all(
            sum(allocation.get(name, 0) for allocation in flow) <= quotas[name]
            for name in quotas
        )

    def score_flow(flow):
        outflows = [sum(allocation.values()) for allocation in flow]
        return sum(outflows), -sum(map(cost, sizes, outflows))

    solution = list(solve_min_cost_flow(supply, quotas, max_epochs=2).values())
    assert is_feasible(solution)
    assert score_flow(solution) == max(
        map(
            score_flow, filter(is_feasible, product(*map(enumerate_allocations, POOLS)))
        )
    )


def test_allocates_shared_documents_to_minimize_repeats(spark):
    mix = mix_sources(make_overlapping_sources(spark), {"a": 2, "b": 1})
    assert mix.flow == {
        ("a",): {"a": 2_000},
        ("a", "b"): {"a": 2_000},
        ("b",): {"b": 2_000},
    }
    sample_counts = Counter(tuple(row.drawn_for) for row in mix.choices().collect())
    assert sample_counts == {("a",): 400, ("b",): 200}


def test_max_epochs_limits_document_repeats_across_sources(spark):
    mix = mix_sources(
        make_overlapping_sources(spark), {"a": 1, "b": 1}, share=9, max_epochs=2
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == dict.fromkeys(
        range(600), 2
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    def sample_doc_ids(docs, seed):
        mix = mix_sources(
            docs, {"a": 1, "b": 3}, share=0.5, seed=seed, size=col("doc_id") % 7
        )
        return sorted(row.doc_id for row in mix.documents().collect())

    baseline_ids = sample_doc_ids(make_overlapping_sources(spark), seed=1)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        baseline_ids
        == sample_doc_ids(make_overlapping_sources(spark).repartition(5), 1)
        != sample_doc_ids(make_overlapping_sources(spark), 2)
    )


def test_counts_all_edge_case_rows_and_never_samples_empty_documents(odd_docs):
    mix = mix_sources(odd_docs, rotating_weights)
    assert list(mix.source_sizes.items()) == [
        ("books", 60_160),
        ("web", 348),
        (None, 70),
    ]
    rows = mix.choices().collect()
    assert len(rows) == odd_docs.count()
    assert all(
        len(r.drawn_for) == (3 if r.size else 0) for r in rows if r.source != "books"
    )
    assert_passes_columns_through(mix.choices(), besides=["size"])
    assert_passes_columns_through(mix.documents())


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, {"web": 1}).documents().collect() == []


def test_raises_when_max_patterns_exceeded(spark):
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(make_overlapping_sources(spark), {"a": 1}, max_patterns=2)


@pytest.mark.parametrize("seed", range(3))
def test_max_flow_equals_min_cut_on_large_network(seed):
    rng, sources = Random(seed), "abcdefghijk"
    subsets = [
        subset
        for size in range(len(sources) + 1)
        for subset in combinations(sources, size)
    ]
    supply = {pool: rng.randrange(100) for pool in subsets if len(pool) <= 5}
    quotas = {name: rng.choice([500, 5_000, 45_000]) for name in sources}

    def compute_cut_capacity(sink_side):
        cut_supply = sum(
            size for pool, size in supply.items() if not sink_side.isdisjoint(pool)
        )
        return 2 * cut_supply + sum(
            quota for name, quota in quotas.items() if name not in sink_side
        )

    flow = solve_min_cost_flow(supply, quotas, max_epochs=2)
    inflows = sum(map(Counter, flow.values()), Counter())
    assert inflows <= Counter(quotas) and inflows.total() == min(
        map(compute_cut_capacity, map(set, subsets))
    )
    assert all(sum(flow[pool].values()) <= 2 * size for pool, size in supply.items())
    assert all(
        amount > 0 for allocation in flow.values() for amount in allocation.values()
    )
