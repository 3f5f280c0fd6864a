import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import ntile

from siftyard.operators import quantiles
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    """Return 3,000 rows with nulls and many ties, a third of them sharing one value."""
    values = random.Random(1).choices([None, *range(-20, 20), *[3] * 20], k=3_000)
    return spark.createDataFrame(list(enumerate(values)), "id long, value int")


@pytest.fixture(params=[1, 10_000], ids=["across the cluster", "in one task"])
def band_sorting(request, monkeypatch):
    monkeypatch.setattr(quantiles, "_SORTED_IN_ONE_TASK", request.param)


def tiles_by_window(df, order_by, num_tiles):
    return Counter(
        df.withColumn(
            "tile", ntile(num_tiles).over(Window.orderBy(*order_by))
        ).collect()
    )


def tiles_by_operator(df, order_by, num_tiles):
    return Counter(quantiles.add_ntile(df, "tile", order_by, num_tiles).collect())


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_add_ntile_matches_window_function(rows, band_sorting, tiles):
    order_by = ["value", "id"]
    assert tiles_by_operator(rows, order_by, tiles) == tiles_by_window(
        rows, order_by, tiles
    )


@pytest.mark.parametrize(
    "values", [[], [5], [5, 5, 5], [None, 1] + [2] * 30 + [3], [1] * 9 + [2] * 9]
)
def test_duplicates_can_span_tile_boundaries(spark, band_sorting, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    assert tiles_by_operator(df, ["value"], 4) == tiles_by_window(df, ["value"], 4)


def test_tile_boundaries_are_exact_for_timestamps_and_doubles(spark, band_sorting):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    data = [
        (start + timedelta(microseconds=n // 3), 0.1 + n * 2e-17) for n in range(50)
    ]
    df = spark.createDataFrame(data, "at timestamp, x double")
    order_by = ["at", "x"]
    assert tiles_by_operator(df, order_by, 4) == tiles_by_window(df, order_by, 4)


def test_add_ntile_preserves_order_of_extreme_values(spark):
    values = [None, -np.inf, -1e300, -1.0, 0.0, 1e-300, 1e25, 1e300, np.inf, np.nan]
    df = spark.createDataFrame(list(enumerate(values, 1)), "id int, x double")
    result_df = quantiles.add_ntile(df, "tile", ["x"], len(values))
    assert sorted(result_df.select("id", "tile").collect()) == [
        (n, n) for n in range(1, 11)
    ]


def test_non_boundary_rows_are_not_shuffled(rows, band_sorting):
    plan = get_executed_plan(quantiles.add_ntile(rows, "tile", ["value", "id"], 4))
    non_boundary_plan, _, _ = plan.partition("Scan")
    assert "Exchange" not in non_boundary_plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "values",
    [
        [7],
        [1, 2],
        [3] * 9 + [4],
        list(range(-300, 333, 3)) * 2,
        range(10**9, 10**9 + 5_000),
    ],
)
def test_quantile_bins_match_interpolated_percentiles(spark, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value int")
    bin_edges = np.percentile(values, [25, 50, 75])
    actual = df.select("value", quantiles.quantile_bins(df, "value", 4)).collect()
    assert dict(actual) == {None: None} | {
        value: 1 + (value > bin_edges).sum() for value in values
    }
