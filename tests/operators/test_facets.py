from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, hll_sketch_estimate, when

from siftyard.operators import facets
from tests.support import assert_rows, get_executed_plan


def column(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"value {data_type}")


def test_terms_facet_counts_row_once_per_distinct_element(spark):
    df = column(
        spark, [["b", "a", "a", None], ["b"], [None], [], None], "array<string>"
    )
    assert_rows(facets.terms_facet(df, "value", many=True), [(1, "b", 2), (2, "a", 1)])
    with_missing_df = facets.terms_facet(df, "value", many=True, missing="none", size=1)
    assert_rows(with_missing_df, [(1, "none", 3)])


def test_zero_min_count_includes_unmatched_values(spark):
    df = column(spark, [1, 5, 5], "int")
    condition = col("value") > 1
    facet_df = facets.terms_facet(
        df, "value", where=condition, min_count=0, order="value"
    )
    assert_rows(facet_df, [(1, 1, 0), (2, 5, 2)])


def test_named_buckets_overlap_and_may_be_empty(spark):
    value = col("value")
    buckets = {
        "small": value < 3,
        "odd": value % 2 == 1,
        "missing": value.isNull(),
        "huge": value > 9,
    }
    result_df = facets.named_buckets(
        column(spark, [1, 2, 3, None], "int"),
        buckets,
        lambda bucket_filter: facets.stats(bucket_filter(value), "x"),
    )
    assert get_executed_plan(result_df).count("Scan") == 1
    assert_rows(
        result_df,
        [
            ("small", 2, 2, 1, 2, 1.5, 3),
            ("odd", 2, 2, 1, 3, 2.0, 4),
            ("missing", 1, 0, None, None, None, 0),
            ("huge", 0, 0, None, None, None, 0),
        ],
    )


def test_histogram_fills_gaps_and_extends_bounds_without_clipping(spark):
    df = column(spark, [-0.5, 0.0, 9.9, 30.0, nan, inf, None], "double")
    expected = [(-10, 1), (0, 2), (10, 0), (20, 0), (30, 1)]
    assert_rows(facets.histogram(df, "value", 10), expected)
    assert_rows(facets.histogram(df, "value", 10, min_count=2), [(0, 2)])
    assert_rows(facets.histogram(df, "value", 10, bounds=(5, 40)), [*expected, (40, 0)])
    assert_rows(facets.histogram(df.limit(0), "value", 10), [])
    assert_rows(
        facets.histogram(df.limit(0), "value", 0.5, bounds=(1, 1.5)),
        [(1.0, 0), (1.5, 0)],
    )


@pytest.mark.parametrize(
    "unit, first, buckets",
    [
        ("day", date(1999, 12, 31), 94),
        ("week", date(1999, 12, 27), 14),
        ("month", date(1999, 12, 1), 5),
        ("quarter", date(1999, 10, 1), 3),
        ("year", date(1999, 1, 1), 2),
    ],
)
def test_calendar_buckets_are_in_utc(spark, configure, unit, first, buckets):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(1999, 12, 31, 23, tzinfo=UTC),
        datetime(2000, 4, 2, tzinfo=UTC),
        None,
    ]
    actual = sorted(
        facets.date_histogram(
            column(spark, timestamps, "timestamp"), "value", unit
        ).collect()
    )
    assert actual[0].bucket_start == first
    assert [row.doc_count for row in actual] == [1, *[0] * (buckets - 2), 1]


def test_nested_metrics_count_elements_and_rows(spark):
    teams = [[("a", 30), (None, 25), ("a", 41), None], [("a", None)], [], None]
    df = column(spark, teams, "array<struct<role:string, age:int>>")
    metrics = {"youngest": F.min("age")}
    assert_rows(
        facets.aggregate_nested_metrics(df, "value", None, metrics), [(4, 2, 25)]
    )
    by_role_df = facets.aggregate_nested_metrics(df, "value", "role", metrics)
    assert_rows(by_role_df, [("a", 3, 2, 30), (None, 1, 1, 25)])


def test_approximate_distinct_count_is_within_tolerance(spark):
    value = when(col("id") % 4 > 0, col("id") % 200_000)
    count_exprs = hll_sketch_estimate(facets.distinct_sketch(value)), count_distinct(
        value
    )
    estimate, exact = spark.range(600_000).agg(*count_exprs).first()
    assert exact == 150_000 and estimate == pytest.approx(exact, rel=0.02)
