"""Product and recipe lookups without relevance scoring.

Jobs with multiple requests evaluate them in a single scan and return one row per request and match.
Comparisons are exact, untrimmed and case-sensitive unless a request specifies otherwise.
"""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, size

from siftyard.functions.numbers import array_mean, filter_finite
from siftyard.functions.predicates import (
    all_of,
    any_of,
    at_least,
    contains_any,
    equals,
    fits_regexp,
    fits_wildcard,
    has_prefix,
    has_values,
    contains_any_word,
    in_time_range,
    in_range,
    none_of,
    is_in,
    some,
)
from siftyard.operators.projection import select_paths
from siftyard.operators.ranking import relevance_order, page
from siftyard.operators.relations import nested_hits
from siftyard.operators.requests import filter_per_request, union_with_labels
from siftyard.plans.evaluation import evaluate_once
from siftyard.sources.tables import read_table, read_text_table


def product_term_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products by exact tag, active flag, stock, timestamp and ID, and by tag presence."""
    requests = {
        "tag": contains_any("tags", ["Vegetable"]),
        "tag_any_case": some(
            "tags", lambda tag: equals(tag, "Vegetable", ignore_case=True)
        ),
        "tag_list": contains_any("tags", ["Soup", "Meat"]),
        "active": equals("is_active", True),
        "one_left": equals("in_stock", 1),
        "instant": equals("created", datetime(2007, 10, 14, 12, 34, 56, tzinfo=UTC)),
        "ids": is_in("product_id", [100, 200, 300]),
        "tagged": has_values("tags"),
        "untagged": none_of(has_values("tags")),
    }
    return filter_per_request(
        read_table(spark, data_dir, "products"), ["product_id"], requests
    )


def product_range_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products by stock range and by four equivalent January 2020 creation date ranges."""
    time_format = "%Y/%m/%d %H:%M:%S"
    requests = {
        "stock_closed": in_range("in_stock", start=1, through=5),
        "stock_open": in_range("in_stock", above=1, below=5),
        "days": in_time_range(
            "created", "%Y/%m/%d", start="2020/01/01", through="2020/01/31"
        ),
        "seconds": in_time_range(
            "created",
            time_format,
            start="2020/01/01 00:00:00",
            through="2020/01/31 23:59:59",
        ),
        "zoned": in_time_range(
            "created",
            time_format,
            start="2020/01/01 01:00:00",
            through="2020/02/01 00:59:59",
            zone=timezone(timedelta(hours=1)),
        ),
        "day_first": in_time_range(
            "created", "%d/%m/%Y", start="01/01/2020", through="31/01/2020"
        ),
    }
    products = read_table(spark, data_dir, "products")
    matched_df = filter_per_request(
        products, ["product_id", "in_stock", "created"], requests
    )
    return matched_df.withColumn("in_stock", col("in_stock").cast("int"))


def product_pattern_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products by name prefix and by wildcard and regex matches against whole tags."""
    requests = {
        "prefix": has_prefix("name", "Past"),
        "prefix_any_case": has_prefix("name", "Past", ignore_case=True),
        "one_char": some("tags", lambda tag: fits_wildcard(tag, "Past?")),
        "any_chars": some("tags", lambda tag: fits_wildcard(tag, "Bee*")),
        "regexp": some("tags", lambda tag: fits_regexp(tag, "Bee(f|r)++")),
    }
    return filter_per_request(
        read_table(spark, data_dir, "products"), ["product_id"], requests
    )


def product_bool_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products with nested boolean predicates (AND, OR, NOT and minimum match count)."""
    products = evaluate_once(
        read_text_table(spark, data_dir, "products"),
        named_beer=contains_any_word("name", "beer"),
        described_beer=contains_any_word("description", "beer"),
    )
    name_match = col("named_beer")
    description_match = col("described_beer")
    is_beer, is_alcohol, is_wine = (
        contains_any("tags", [tag]) for tag in ("Beer", "Alcohol", "Wine")
    )
    is_low_stock = in_range("in_stock", through=100)
    requests = {
        "alcohol_not_wine": all_of(is_alcohol, none_of(is_wine)),
        "low_stock_beer": all_of(is_low_stock, any_of(is_beer, name_match)),
        "tagged_beer": all_of(
            is_low_stock, is_beer, any_of(name_match, description_match)
        ),
        "two_of_three": at_least(2, is_beer, name_match, description_match),
        "not_low_stock": none_of(is_low_stock),
    }
    return filter_per_request(products, ["product_id"], requests)


def recipe_nested_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipes with parmesan and any amount >= 100; flag if one ingredient matches both."""
    recipes = read_table(spark, data_dir, "recipes")
    matched_df = recipes.filter(
        some("ingredients", _is_large_amount) & some("ingredients", _is_parmesan)
    )
    same_ingredient = some("ingredients", _is_large_parmesan_amount).alias(
        "same_ingredient"
    )
    return matched_df.select("recipe_id", "title", same_ingredient)


def recipe_inner_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's first ten parmesan ingredients with an amount of at least 100."""
    recipes = read_table(spark, data_dir, "recipes").select("recipe_id", "ingredients")
    hits = nested_hits(recipes, "ingredients", _is_large_parmesan_amount, size=10)
    return hits.selectExpr(
        "recipe_id", "hit_no AS ingredient_no", "hit.*", "total_matches"
    )


def recipe_field_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the servings and ingredients of pasta recipes, excluding ingredient names."""
    pasta_recipes = read_table(spark, data_dir, "recipes").filter(
        contains_any_word("title", "pasta")
    )
    projected_df = select_paths(
        pasta_recipes, ["recipe_id", "ingredients.*", "servings"], ["ingredients.name"]
    )
    return projected_df.select("recipe_id", "ingredients", "servings")


def recipe_sorted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten quickest recipes, the ten newest, and page 2 of the quickest (page size 2)."""
    recipes = read_table(spark, data_dir, "recipes")
    recipes = recipes.select("recipe_id", "preparation_time_minutes", "created")
    recency_order = [desc_nulls_last("created"), "recipe_id"]
    prep_time_order = [asc_nulls_last("preparation_time_minutes"), *recency_order]
    return union_with_labels(
        {
            "quickest": page(recipes, prep_time_order),
            "newest": page(recipes, recency_order),
            "second_page": page(recipes, prep_time_order, size=2, offset=2),
        }
    )


def recipe_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recipes by mean rating, ignoring non-finite ratings."""
    rating_stats = read_table(spark, data_dir, "recipes").select(
        "recipe_id",
        array_mean("ratings").alias("mean_rating"),
        size(filter_finite("ratings")).alias("rating_count"),
    )
    return page(rating_stats, relevance_order("mean_rating", "recipe_id"))


def _is_parmesan(ingredient: Column) -> Column:
    return contains_any_word(ingredient["name"], "parmesan")


def _is_large_amount(ingredient: Column) -> Column:
    return in_range(ingredient["amount"], start=100)


def _is_large_parmesan_amount(ingredient: Column) -> Column:
    return _is_large_amount(ingredient) & _is_parmesan(ingredient)
