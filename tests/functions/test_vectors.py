from math import inf, nan

import numpy as np
import pytest

from siftyard.functions.numbers import array_mean
from siftyard.functions.vectors import (
    cosine_score,
    squared_distance,
    vector_validation_error,
)
from tests.support import evaluate

INVALID_VECTORS = [
    None,
    [1.0],
    [1.0, 2.0, 3.0],
    [1.0, None],
    [1.0, nan],
    [-inf, 1.0],
    [0.0, -0.0],
]


def test_vector_validation_returns_error_codes(spark):
    vectors = [*INVALID_VECTORS, [1e-44, 0.0], [3e38, 3e38]]
    actual = evaluate(
        spark, lambda _: vector_validation_error("value", 2), vectors, "array<float>"
    )
    assert actual == [
        "missing",
        *["wrong_length"] * 2,
        *["bad_value"] * 3,
        "zero",
        None,
        None,
    ]


def test_cosine_score_is_null_for_invalid_vectors(spark):
    actual = evaluate(
        spark, lambda _: cosine_score("value", [1, 1]), INVALID_VECTORS, "array<float>"
    )
    assert actual == [None] * len(INVALID_VECTORS)


@pytest.mark.parametrize("dims", [3, 300])
def test_cosine_score_and_squared_distance_match_numpy(spark, dims):
    left, right = np.random.default_rng(dims).normal(size=(2, dims))
    df = spark.createDataFrame([(left.tolist(), right.tolist())], ["left", "right"])
    actual = df.select(
        cosine_score("left", right), squared_distance("left", "right")
    ).first()
    cosine = left @ right / np.linalg.norm(left) / np.linalg.norm(right)
    assert tuple(actual) == pytest.approx((1 + cosine, ((left - right) ** 2).sum()))


def test_cosine_score_rejects_zero_query_vector(spark):
    with pytest.raises(ValueError, match="not all zero"):
        cosine_score("vector", [0, 0])


def test_array_mean_skips_null_and_non_finite_elements(spark):
    arrays = [[1.0, None, nan, inf, 2.0], [nan], [], None]
    assert evaluate(spark, array_mean, arrays, "array<float>") == [
        1.5,
        None,
        None,
        None,
    ]
