import numpy as np
import pytest

from siftyard.operators import neighbors
from siftyard.operators.neighbors import (
    find_approximate_neighbors,
    find_nearest_neighbors,
)
from tests.brute_force import neighbor_recall
from tests.support import assert_rows

SCHEMA = "id long, vector array<float>"
INVALID_VECTORS = [(-1, None), (-2, [1.0]), (-3, [0.0] * 12), (-4, [float("nan")] * 12)]


def measure_recall(spark, matrix):
    vectors = {2**40 + i: row for i, row in enumerate(matrix.tolist())}
    df = spark.createDataFrame([*vectors.items(), *INVALID_VECTORS], SCHEMA)
    return neighbor_recall(
        vectors,
        find_approximate_neighbors(df, "id", "vector", matrix.shape[1]).collect(),
    )


def test_nearest_neighbors_ignore_magnitude(spark):
    rows = [
        (1, [0.0, 1.0]),
        (2, [9.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [-1.0, 0.0]),
        *INVALID_VECTORS,
    ]
    result_df = find_nearest_neighbors(
        spark.createDataFrame(rows, SCHEMA), "id", "vector", [2, 0]
    )
    assert_rows(
        result_df.drop("vector"), [(1, 2, 2.0), (2, 3, 2.0), (3, 1, 1.0), (4, 4, 0.0)]
    )


@pytest.mark.parametrize("count", [2, 4, 40])
def test_small_input_returns_exact_neighbors(spark, count):
    assert (
        measure_recall(spark, np.random.default_rng(count).normal(size=(count, 12)))
        == 1
    )


def test_single_vector_has_no_neighbors(spark):
    df = spark.createDataFrame([(1, [1.0] * 12), *INVALID_VECTORS], SCHEMA)
    assert_rows(find_approximate_neighbors(df, "id", "vector", 12), [])


def test_meets_target_recall_on_unclustered_vectors(spark):
    assert (
        measure_recall(spark, np.random.default_rng(0).normal(size=(8_000, 40))) >= 0.9
    )


def test_search_expands_until_target_recall_is_met(spark, monkeypatch):
    for name, value in {"_BLOCK": 2, "_REACH": 1, "_ORDERINGS_PER_REACH": 6}.items():
        monkeypatch.setattr(neighbors, name, value)
    assert measure_recall(spark, np.random.default_rng(2).normal(size=(120, 40))) >= 0.9


def test_meets_target_recall_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        np.repeat(rng.normal(size=(600, 12)), 10, axis=0)
        + rng.normal(size=(6_000, 12)) / 5
    )
    matrix[::3] = matrix[0]
    assert measure_recall(spark, matrix) >= 0.9
