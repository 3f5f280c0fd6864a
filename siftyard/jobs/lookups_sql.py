"""DuckDB SQL equivalents of the lookup jobs."""

from siftyard.jobs.shared_sql import has_word


def _build_product_filter_query(columns: str, **conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{request}' AS request, {columns} FROM products WHERE {condition}\n"
        for request, condition in conditions.items()
    )


def _array_exists(array: str, predicate: str) -> str:
    return f"coalesce(len([x FOR x IN {array} IF {predicate}]) > 0, false)"


def _has_tag(tag: str) -> str:
    return _array_exists("tags", f"x = '{tag}'")


PRODUCT_TERM_FILTERS = _build_product_filter_query(
    "product_id",
    tag=_has_tag("Vegetable"),
    tag_any_case=_array_exists("tags", "lower(x) = 'vegetable'"),
    tag_list=_array_exists("tags", "x IN ('Soup', 'Meat')"),
    active="is_active",
    one_left="in_stock = 1",
    instant="created = TIMESTAMPTZ '2007-10-14 12:34:56+00'",
    ids="product_id IN (100, 200, 300)",
    tagged=_array_exists("tags", "x IS NOT NULL"),
    untagged=f"NOT {_array_exists('tags', 'x IS NOT NULL')}",
)

_CREATED_IN_JANUARY = "strftime(created AT TIME ZONE 'UTC', '%Y-%m') = '2020-01'"

PRODUCT_RANGE_FILTERS = _build_product_filter_query(
    "product_id, in_stock, created",
    stock_closed="in_stock BETWEEN 1 AND 5",
    stock_open="in_stock > 1 AND in_stock < 5",
    days=_CREATED_IN_JANUARY,
    seconds=_CREATED_IN_JANUARY,
    zoned=_CREATED_IN_JANUARY,
    day_first=_CREATED_IN_JANUARY,
)

PRODUCT_PATTERN_FILTERS = _build_product_filter_query(
    "product_id",
    prefix="name LIKE 'Past%'",
    prefix_any_case="name ILIKE 'Past%'",
    one_char=_array_exists("tags", "x LIKE 'Past_'"),
    any_chars=_array_exists("tags", "x LIKE 'Bee%'"),
    regexp=_array_exists("tags", "regexp_full_match(x, 'Bee(f|r)+')"),
)

_BEER = _has_tag("Beer")
_LOW = "coalesce(in_stock <= 100, false)"
_NAMED = has_word("name", "beer")
_DESCRIBED = has_word("description", "beer")

PRODUCT_BOOL_FILTERS = _build_product_filter_query(
    "product_id",
    alcohol_not_wine=f"{_has_tag('Alcohol')} AND NOT {_has_tag('Wine')}",
    low_stock_beer=f"{_LOW} AND ({_BEER} OR {_NAMED})",
    tagged_beer=f"{_LOW} AND {_BEER} AND ({_NAMED} OR {_DESCRIBED})",
    two_of_three=f"{_BEER}::INT + {_NAMED}::INT + {_DESCRIBED}::INT >= 2",
    not_low_stock=f"NOT {_LOW}",
)

_INGREDIENTS = f"""
SELECT *, {has_word("name", "parmesan")} AS parmesan, coalesce(amount >= 100, false) AS plenty
FROM (
    SELECT recipe_id, title, generate_subscripts(ingredients, 1)::INT - 1 AS ingredient_no,
           unnest(ingredients, recursive := true)
    FROM recipes
)"""

RECIPE_NESTED_FILTER = f"""
SELECT recipe_id, title, bool_or(parmesan AND plenty) AS same_ingredient
FROM ({_INGREDIENTS}) GROUP BY ALL HAVING bool_or(parmesan) AND bool_or(plenty)
"""

RECIPE_INNER_HITS = f"""
SELECT recipe_id, ingredient_no, name, amount, unit,
       count(*) OVER (PARTITION BY recipe_id)::INT AS total_matches
FROM ({_INGREDIENTS}) WHERE parmesan AND plenty
QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY ingredient_no) <= 10
"""

RECIPE_FIELD_SELECTION = f"""
SELECT recipe_id,
       [if(x IS NULL, NULL, {{'amount': x.amount, 'unit': x.unit}}) FOR x IN recipes.ingredients]
           AS ingredients,
       servings
FROM recipes WHERE {has_word("title", "pasta")}
"""

RECIPE_SORTED_PAGES = " UNION ALL ".join(
    f"""
    SELECT '{request}' AS request, row_number() OVER (ORDER BY {order_by}, recipe_id)::INT AS rank,
           recipe_id, preparation_time_minutes, created
    FROM recipes QUALIFY rank BETWEEN {first_rank} AND {last_rank}"""
    for request, order_by, first_rank, last_rank in [
        ("quickest", "preparation_time_minutes, created DESC", 1, 10),
        ("newest", "created DESC", 1, 10),
        ("second_page", "preparation_time_minutes, created DESC", 3, 4),
    ]
)

RECIPE_TOP_RATED = """
SELECT row_number() OVER (ORDER BY round(list_avg(kept), 6) DESC, recipe_id)::INT AS rank,
       recipe_id, list_avg(kept) AS mean_rating, coalesce(len(kept), 0)::INT AS rating_count
FROM (SELECT recipe_id, [x::DOUBLE FOR x IN ratings IF isfinite(x)] AS kept FROM recipes)
QUALIFY rank <= 10
"""
