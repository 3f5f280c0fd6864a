import random
import re

import pytest

from siftyard.operators.action_log import (
    apply_actions,
    validate_actions,
    validate_versioned_updates,
)
from tests.brute_force import replay_actions
from tests.support import assert_rows, get_executed_plan

# Skew the data so that half of all actions target key 0. The table contains only even keys.
KEYS = [0] * 60 + list(range(60))


@pytest.fixture
def table(spark):
    rows = [(key, key, None, 3) for key in range(0, 70, 2)]
    return spark.createDataFrame(rows, "id long, a int, b int, version long")


@pytest.mark.parametrize("count", [0, 150, 2_000])
def test_actions_match_sequential_replay(spark, table, count):
    rng = random.Random(count)
    log = [
        (
            rng.choice(["index", "create", "delete", "update", "update", "update"]),
            rng.choice(KEYS),
            {
                name: rng.choice([None, step])
                for name in rng.sample("ab", rng.randint(0, 2))
            },
        )
        for step in range(count)
    ]
    actions_df = spark.createDataFrame(
        [
            (step, op, key, document, list(document))
            for step, (op, key, document) in enumerate(log)
        ],
        "step int, op string, id long, document struct<a:int, b:int>, given array<string>",
    )
    state = {row.id: {"a": row.a} for row in table.collect()}
    succeeded = replay_actions(state, log)

    validated_df = validate_actions(table, actions_df, "id", ["step"])
    assert_rows(validated_df.selectExpr("step", "error IS NULL"), enumerate(succeeded))
    updated_df = apply_actions(
        table, validated_df.filter("error IS NULL"), "id", ["step"], "version"
    )
    expected = [(key, row.get("a"), row.get("b")) for key, row in state.items()]
    assert_rows(updated_df.drop("version"), expected)


@pytest.mark.parametrize("short_history", [0, 50, 1_000])
def test_versioned_updates_match_sequential_replay(spark, table, short_history):
    rng = random.Random(5)
    versions = dict(table.select("id", "version").collect())
    updates, expected = [], []
    for step in range(600):
        key = rng.choice(KEYS)
        expected_version = rng.choice(
            [2**63 - 1, *(versions.get(key, 0) + n for n in (-2, -1, 0, 0, 1, 2))]
        )
        outcome = "missing" if key not in versions else "conflict"
        if versions.get(key) == expected_version:
            outcome, versions[key] = "applied", expected_version + 1
        updates.append((step, key, expected_version))
        expected.append((step, outcome, versions.get(key)))
    updates_df = spark.createDataFrame(updates, "step int, id long, wanted long")
    validated_df = validate_versioned_updates(
        table, updates_df, "id", ["step"], "version", "wanted", short_history
    )
    assert_rows(validated_df.select("step", "outcome", "version_after"), expected)
    assert not re.search("Python|Arrow", get_executed_plan(validated_df))
