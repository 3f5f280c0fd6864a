import pytest
from pyspark.sql.functions import col, desc, when

from siftyard.operators.ranking import (
    relevance_order,
    page,
    top_hits_per_request,
    top_per_group,
)
from tests.support import assert_rows, get_executed_plan


def test_pagination_preserves_global_ranks(spark):
    page_df = page(spark.range(100), [desc("id")], size=2, offset=3)
    assert_rows(page_df, [(4, 96), (5, 95)])
    assert "TakeOrderedAndProject" in get_executed_plan(page_df)


def test_scores_equal_to_six_decimals_are_tied(spark):
    df = spark.createDataFrame(
        [(1, None), (2, 0.5), (3, 0.5 + 1e-9)], "id int, score double"
    )
    assert_rows(
        page(df, relevance_order("score", "id")).drop("score"), [(1, 2), (2, 3), (3, 1)]
    )


@pytest.mark.parametrize("size", [2, 1_001])
def test_top_per_group(spark, size):
    df = spark.range(5_000).withColumn("side", col("id") % 2)
    expected = [(2 * n + side, side, n + 1) for side in (0, 1) for n in range(size)]
    assert_rows(top_per_group(df, ["side"], ["id"], size), expected)


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(5_000).withColumn("side", col("id") % 2)
    assert "row_number(), 2, Partial" in get_executed_plan(
        top_per_group(df, ["side"], ["id"], 2)
    )


def test_total_hits_is_not_limited_by_page_size(spark):
    id_col = col("id")
    scores = {"odd": when(id_col % 2 == 1, id_col * 1.0), "none": when(id_col < 0, 1.0)}
    assert_rows(
        top_hits_per_request(spark.range(10), "id", scores, 1), [("odd", 1, 9, 9.0, 5)]
    )
