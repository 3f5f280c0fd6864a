"""Check lookup and facet queries against hand-computed results on a small dataset."""

from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from siftyard.jobs import lookups, sales_facets
from siftyard.jobs.sales_facets_sql import EXACT_DISTINCT_SALESMEN
from tests.support import assert_rows, fetch_sql_rows, make_table

PRODUCTS = [
    (
        "Pasta",
        "with beer",
        1,
        ["Beer", "Alcohol"],
        datetime(2020, 1, 31, 23, 59, 59, tzinfo=UTC),
    ),
    ("pastry BEER", None, 5, ["vegetable", "Pasta"], datetime(2020, 2, 1, tzinfo=UTC)),
    ("Beers", "beer", 101, ["Wine", "Alcohol", "Beefr", "Meat"], None),
    (None, None, None, [None], datetime(2020, 1, 1, tzinfo=UTC)),
]
RECIPES = [
    ("Pasta", 20, [4.0, 5.0], [("Parmesan", 100, "g"), ("salt", 1, "g")]),
    (
        "Spaghetti pasta",
        10,
        [3.0, None],
        [("grated parmesan", 99, "g"), ("flour", 500, "g")],
    ),
    ("Soup", None, [], None),
]
ORDERS = [
    (datetime(2016, 1, 1, tzinfo=UTC), 49.5, "open", [(7, 40.0, 2), (7, 9.5, 1)], 1),
    (datetime(2016, 3, 31, tzinfo=UTC), 100.0, "paid", [(7, 100.0, 5)], 1),
    (datetime(2015, 12, 31, tzinfo=UTC), 120.0, None, [], 2),
    (None, None, "paid", None, None),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    orders = [(*order, (salesman_id, None)) for *order, salesman_id in ORDERS]
    for name, columns, rows in (
        ("products", "product_id name description in_stock tags created", PRODUCTS),
        (
            "recipes",
            "recipe_id title preparation_time_minutes ratings ingredients",
            RECIPES,
        ),
        (
            "shop_orders",
            "order_id purchased_at total_amount status lines salesman",
            orders,
        ),
    ):
        records = (
            dict(zip(columns.split(), (key, *row))) for key, row in enumerate(rows, 1)
        )
        make_table(spark, name, *records).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query: query(spark, str(data_dir))


def ids_by_request(result_df):
    product_ids = defaultdict(list)
    for request, product_id in sorted(
        result_df.select("request", "product_id").collect()
    ):
        product_ids[request].append(product_id)
    return product_ids


def test_term_filters(ask):
    expected = dict(
        tag_any_case=[2], tag_list=[3], one_left=[1], tagged=[1, 2, 3], untagged=[4]
    )
    assert ids_by_request(ask(lookups.product_term_filters)) == expected


def test_range_filters(ask):
    expected = dict.fromkeys(["days", "seconds", "zoned", "day_first"], [1, 4])
    assert ids_by_request(ask(lookups.product_range_filters)) == expected | {
        "stock_closed": [1, 2]
    }


def test_pattern_filters(ask):
    expected = dict(prefix=[1], prefix_any_case=[1, 2], one_char=[2], any_chars=[1, 3])
    assert ids_by_request(ask(lookups.product_pattern_filters)) == expected | {
        "regexp": [1, 3]
    }


def test_nested_bool_filters(ask):
    expected = dict(
        alcohol_not_wine=[1], low_stock_beer=[1, 2], tagged_beer=[1], two_of_three=[1]
    )
    assert ids_by_request(ask(lookups.product_bool_filters)) == expected | {
        "not_low_stock": [3, 4]
    }


def test_nested_ingredient_filter_and_inner_hits(ask):
    assert_rows(
        ask(lookups.recipe_nested_filter).drop("title"), [(1, True), (2, False)]
    )
    assert_rows(
        ask(lookups.recipe_inner_hits).select("recipe_id", "name"), [(1, "Parmesan")]
    )


def test_recipe_sorting_and_pagination(ask):
    pages_df = ask(lookups.recipe_sorted_pages).filter("request != 'newest'")
    expected = [
        ("quickest", 1, 2),
        ("quickest", 2, 1),
        ("quickest", 3, 3),
        ("second_page", 3, 3),
    ]
    assert_rows(pages_df.select("request", "rank", "recipe_id"), expected)
    assert_rows(
        ask(lookups.recipe_top_rated), [(1, 1, 4.5, 2), (2, 2, 3.0, 1), (3, 3, None, 0)]
    )


def test_order_amount_metrics_and_range_buckets(ask):
    sums = {"all": 269.5, "expensive": 220.0, "low_value": 49.5, "no_status": 120.0}
    assert_rows(
        ask(sales_facets.order_amount_metrics).select("scope", "sum_amount"),
        sums.items(),
    )
    counts = {
        "under_50": 1,
        "50_to_100": 0,
        "from_100": 2,
        "first_half": 2,
        "second_half": 0,
    }
    assert_rows(
        ask(sales_facets.order_range_buckets).select("bucket", "doc_count"),
        counts.items(),
    )


def test_status_facets(ask):
    top = [("top", 1, "paid", 2), ("top", 2, "open", 1)]
    labelled = [
        ("labelled", 1, "N/A", 1),
        ("labelled", 2, "open", 0),
        ("labelled", 3, "paid", 1),
    ]
    assert_rows(ask(sales_facets.order_status_facet), top + labelled)
    avg_amount_df = ask(sales_facets.order_status_stats).select("status", "avg_amount")
    assert_rows(avg_amount_df, [("paid", 100.0)])


def test_histograms(ask):
    filled_df = (
        ask(sales_facets.order_amount_histogram)
        .filter("request = 'filled'")
        .drop("request")
    )
    assert_rows(filled_df, [(25, 1), (50, 0), (75, 0), (100, 2)])
    months = [date(2015, 12, 1), *(date(2016, month, 1) for month in (1, 2, 3))]
    assert_rows(ask(sales_facets.order_monthly_histogram), zip(months, [1, 1, 0, 1]))


def test_nested_and_multivalued_field_metrics(ask):
    assert_rows(ask(sales_facets.order_line_metrics), [(7, 3, 2, 9.5, 149.5, 8)])
    expected = [("pasta", 2, 3, 4.0), ("spaghetti", 1, 1, 3.0)]
    assert_rows(ask(sales_facets.recipe_named_buckets), expected)
    overall_df = ask(sales_facets.distinct_salesmen_approx).filter("scope = 'all'")
    assert_rows(overall_df.select("order_count", "salesmen"), [(4, 2)])


def test_approx_distinct_salesmen_is_within_5_percent_of_exact_count(spark, sample_dir):
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows(sample_dir, EXACT_DISTINCT_SALESMEN)
    }
    estimates = sales_facets.distinct_salesmen_approx(spark, sample_dir).collect()
    actual = {
        (row.scope, row.sales_channel, row.order_count): row.salesmen
        for row in estimates
    }
    assert len(estimates) == len(exact) and actual == pytest.approx(
        exact, rel=0.05, abs=2
    )
