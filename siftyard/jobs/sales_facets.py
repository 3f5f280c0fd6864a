"""Metrics, facets and histograms over shop orders and recipes.

NaN and infinite amounts are treated as null. Statuses are matched exactly. Results are not rounded.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    try_divide,
)

from siftyard.functions.dates import add_months_utc
from siftyard.functions.numbers import array_sum, finite_or_null, filter_finite
from siftyard.functions.predicates import all_of, contains_any_word, in_range
from siftyard.operators.facets import (
    Metrics,
    Scope,
    date_histogram,
    distinct_sketch,
    histogram,
    named_buckets,
    aggregate_nested_metrics,
    stats,
    terms_facet,
)
from siftyard.operators.requests import union_with_labels
from siftyard.plans.scratch import materialize
from siftyard.sources.tables import read_table

EXPENSIVE_FROM, LOW_VALUE_BELOW = 100, 50
AMOUNT_BUCKET_WIDTH = 25


def order_amount_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics overall and for expensive, low-value and null-status orders."""
    scopes = {
        "all": all_of(),
        "expensive": _is_expensive(),
        "low_value": in_range("amount", below=LOW_VALUE_BELOW),
        "no_status": col("status").isNull(),
    }
    return named_buckets(
        _read_orders(spark, data_dir), scopes, _amount_stats, label="scope"
    )


def order_status_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 statuses by count, and expensive-order counts for the first 20 by name."""
    orders = _read_orders(spark, data_dir)
    labelled_facet = terms_facet(
        orders,
        "status",
        size=20,
        missing="N/A",
        where=_is_expensive(),
        min_count=0,
        order="value",
    )
    return union_with_labels(
        {"top": terms_facet(orders, "status"), "labelled": labelled_facet}
    )


def order_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics for expensive orders in each of their 10 most frequent statuses."""
    orders = _read_orders(spark, data_dir)
    facet = terms_facet(orders, "status", where=_is_expensive(), metrics=_amount_stats)
    return facet.select("status", *facet.drop("status", "value_count").columns)


def order_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics for three amount ranges and for each half of 2016."""
    start = datetime(2016, 1, 1, tzinfo=UTC)
    midyear = add_months_utc(lit(start), 6)
    end = add_months_utc(lit(start), 12)
    buckets = {
        "under_50": in_range("amount", below=50),
        "50_to_100": in_range("amount", start=50, below=100),
        "from_100": in_range("amount", start=100),
        "first_half": in_range("purchased_at", start=start, below=midyear),
        "second_half": in_range("purchased_at", start=midyear, below=end),
    }
    return named_buckets(_read_orders(spark, data_dir), buckets, _amount_stats)


def order_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse, gap-filled and padded (0 to 500) order amount histograms with bucket width 25.

    The padded histogram counts only expensive orders. That threshold falls on a bucket boundary,
    so all three can be derived from a single aggregation of the orders.
    """
    counts = materialize(
        histogram(
            _read_orders(spark, data_dir), "amount", AMOUNT_BUCKET_WIDTH, min_count=1
        )
    )
    expensive_counts = counts.filter(col("bucket_start") >= EXPENSIVE_FROM)
    histogram_kwargs = {
        "value": "bucket_start",
        "interval": AMOUNT_BUCKET_WIDTH,
        "weight": "doc_count",
    }
    return union_with_labels(
        {
            "non_empty": counts,
            "filled": histogram(counts, **histogram_kwargs),
            "padded": histogram(expensive_counts, **histogram_kwargs, bounds=(0, 500)),
        }
    )


def order_monthly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per UTC calendar month, including empty months."""
    monthly_counts = date_histogram(
        _read_orders(spark, data_dir), "purchased_at", "month"
    )
    return monthly_counts.withColumnRenamed("bucket_start", "month_start")


def order_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into line count, order count, amounts and quantity per product ID."""
    metrics = {
        "min_amount": F.min(finite_or_null("amount")),
        "sum_amount": F.sum(finite_or_null("amount")),
        "total_quantity": F.sum("quantity"),
    }
    product_metrics = aggregate_nested_metrics(
        _read_orders(spark, data_dir), "lines", "product_id", metrics
    )
    return product_metrics.withColumnsRenamed(
        {"element_count": "line_count", "doc_count": "order_count"}
    )


def distinct_salesmen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and approximate distinct salesmen, overall and per sales channel."""
    by_channel = _read_orders(spark, data_dir).groupBy("sales_channel")
    channel_metrics = by_channel.agg(
        count("*").alias("order_count"),
        distinct_sketch("salesman.id").alias("salesmen"),
    )
    overall_metrics = channel_metrics.agg(
        coalesce(F.sum("order_count"), lit(0)).alias("order_count"),
        hll_union_agg("salesmen").alias("salesmen"),
    )
    scope_metrics = union_with_labels(
        {"channel": channel_metrics, "all": overall_metrics}, "scope"
    )
    return scope_metrics.withColumn("salesmen", hll_sketch_estimate("salesmen"))


def recipe_named_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pasta and spaghetti recipes and average all ratings in each bucket."""

    def build_rating_metrics(inside: Scope) -> Metrics:
        ratings = filter_finite(inside("ratings"))
        return {
            "rating_count": coalesce(F.sum(size(ratings)), lit(0)),
            "avg_rating": try_divide(F.sum(array_sum(ratings)), F.sum(size(ratings))),
        }

    buckets = {
        word: contains_any_word("title", word) for word in ("pasta", "spaghetti")
    }
    return named_buckets(
        read_table(spark, data_dir, "recipes"), buckets, build_rating_metrics
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders").withColumn(
        "amount", finite_or_null("total_amount")
    )


def _is_expensive() -> Column:
    return in_range("amount", start=EXPENSIVE_FROM)


def _amount_stats(inside: Scope) -> Metrics:
    return stats(inside("amount"), "amount")
