"""DuckDB SQL equivalents of the ranked search jobs."""

from siftyard.jobs.shared_sql import bm25, has_word, idf, scored_terms, words
from siftyard.jobs.text_indexing_sql import UPPER_CASE_VOCABULARY

_PRODUCT_SCORES_CTE = f"""
WITH in_name AS ({scored_terms("products", "product_id", "name")}),
in_description AS ({scored_terms("products", "product_id", "description")}),
in_tags AS ({scored_terms("products", "product_id", "array_to_string(tags, ' ')")})"""
_TITLE_SCORES_CTE = (
    f"WITH in_title AS ({scored_terms('recipes', 'recipe_id', 'title')})"
)


def _match_sql(field: str, *terms: str) -> str:
    terms_sql = ", ".join(f"'{term}'" for term in terms)
    return f"""(
    SELECT id, sum(score) AS score, count(*) AS matched
    FROM in_{field} WHERE term IN ({terms_sql}) GROUP BY id)"""


def _top_ten_sql(**requests: str) -> str:
    hits_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS request, id, score FROM {subquery}"
        for name, subquery in requests.items()
    )
    return f"""{_PRODUCT_SCORES_CTE}
    SELECT request,
           row_number() OVER (PARTITION BY request ORDER BY round(score, 6) DESC, id)::INT AS rank,
           id AS product_id, score, count(*) OVER (PARTITION BY request) AS total_hits
    FROM ({hits_sql}) QUALIFY rank - if(request = 'second_page', 10, 0) BETWEEN 1 AND 10"""


def _best_field_sql(
    left_sql: str, right_sql: str, boost: int = 1, tie: float = 0
) -> str:
    return f"""(
    SELECT id, greatest(a, b) + {tie} * least(a, b) AS score
    FROM (SELECT id, {boost} * coalesce(x.score, 0) AS a, coalesce(y.score, 0) AS b
          FROM {left_sql} x FULL JOIN {right_sql} y USING (id)))"""


def _phrase_sql(request: str, field: str, *terms: str) -> str:
    values_sql = ", ".join(f"({offset}, '{term}')" for offset, term in enumerate(terms))
    return f"""
    SELECT '{request}' AS request, id AS product_id, count(*)::INT AS occurrences,
           {bm25("min(weight)", "count(*)")} AS score
    FROM (
        SELECT id, dl, avgdl, sum(idf) AS weight
        FROM (SELECT *, unnest(positions) AS pos FROM in_{field})
        JOIN (VALUES {values_sql}) AS phrase(place, term) USING (term)
        GROUP BY id, dl, avgdl, pos - place HAVING count(*) = {len(terms)}
    ) GROUP BY id, dl, avgdl"""


SEARCH_MATCH = _top_ten_sql(
    one_word=_match_sql("name", "pasta"),
    any_word=_match_sql("name", "pasta", "chicken"),
    all_words=_match_sql("name", "pasta", "chicken") + " WHERE matched = 2",
)

_VEGETABLE_MATCHES = _match_sql("name", "vegetable"), _match_sql("tags", "vegetable")
_BROTH_MATCHES = _match_sql("name", "vegetable", "broth"), _match_sql(
    "description", "vegetable", "broth"
)

SEARCH_MULTI_FIELD = _top_ten_sql(
    best_field=_best_field_sql(*_VEGETABLE_MATCHES),
    boosted=_best_field_sql(*_VEGETABLE_MATCHES, boost=2),
    tie_tags=_best_field_sql(*_VEGETABLE_MATCHES, tie=0.3),
    tie_description=_best_field_sql(*_BROTH_MATCHES, tie=0.3),
)

SEARCH_PHRASE = f"""{_PRODUCT_SCORES_CTE}
{_phrase_sql("mango_juice", "name", "mango", "juice")} UNION ALL
{_phrase_sql("juice_mango", "name", "juice", "mango")} UNION ALL
{_phrase_sql("browse", "description", "browse", "the", "internet")}
"""

_PASTA_SOUP_SCORES = _best_field_sql(
    _match_sql("name", "pasta", "soup"), _match_sql("tags", "pasta", "soup"), boost=2
)

INDEXED_PRODUCT_SEARCH = _top_ten_sql(
    phrase=f"(SELECT product_id AS id, score FROM ({_phrase_sql('', 'name', 'mango', 'juice')}))",
    first_page=_PASTA_SOUP_SCORES,
    second_page=_PASTA_SOUP_SCORES,
)

SEARCH_QUERY_ANALYZER = f"""
SELECT request, coalesce(doc_freq, 0) AS doc_count
FROM (VALUES ('like_field', 'THAT'), ('keyword_lower', 'that'), ('keyword_upper', 'THAT'))
    AS sought(request, term)
LEFT JOIN ({UPPER_CASE_VOCABULARY}) USING (term)
"""

_SPICY_SAUCE_DISTANCES = """
SELECT id, min(abs(q - p - 1)) AS distance, min(spicy.idf + sauce.idf) AS weight
FROM (SELECT id, idf, unnest(positions) AS p FROM in_title WHERE term = 'spicy') spicy
JOIN (SELECT id, idf, unnest(positions) AS q FROM in_title WHERE term = 'sauce') sauce USING (id)
GROUP BY id, p"""

SEARCH_PHRASE_SLOP = f"""{_TITLE_SCORES_CTE}
SELECT unnest(range(min(distance), 3))::INT AS slop, id AS recipe_id, min(distance) AS distance
FROM ({_SPICY_SAUCE_DISTANCES}) GROUP BY id
"""

SEARCH_PROXIMITY_BOOST = f"""{_TITLE_SCORES_CTE},
nearby AS (
    SELECT id, min(weight) AS weight, sum(1 / (1 + distance)) AS frequency
    FROM ({_SPICY_SAUCE_DISTANCES}) WHERE distance <= 5 GROUP BY id
)
SELECT id AS recipe_id, hit.score AS word_score,
       coalesce({bm25("weight", "frequency")}, 0) AS phrase_score,
       word_score + phrase_score AS score
FROM {_match_sql("title", "spicy", "sauce")} hit
JOIN (SELECT DISTINCT id, dl, avgdl FROM in_title) USING (id) LEFT JOIN nearby USING (id)
"""


def _tag_score_sql(tag: str) -> str:
    doc_count_sql = "(SELECT count(*) FROM products WHERE list_count(tags) > 0)"
    doc_freq_sql = f"(SELECT count(*) FROM products WHERE list_contains(tags, '{tag}'))"
    return f"if(list_contains(tags, '{tag}'), {idf(doc_count_sql, doc_freq_sql)}, 0)"


SEARCH_BOOL_SCORED = f"""{_PRODUCT_SCORES_CTE}
SELECT product_id,
       {_tag_score_sql("Alcohol")} + {_tag_score_sql("Beer")} + coalesce(n.score, 0) + coalesce(d.score, 0)
           AS score
FROM products LEFT JOIN {_match_sql("name", "beer")} n ON n.id = product_id
LEFT JOIN {_match_sql("description", "beer")} d ON d.id = product_id
WHERE list_contains(tags, 'Alcohol') AND NOT list_contains(tags, 'Wine') AND in_stock <= 100
"""

INDEXED_SEARCH_FACETS = f"""{_PRODUCT_SCORES_CTE}, matches AS (
    SELECT product_id, tags, price, {_tag_score_sql("Beer")} + coalesce(n.score, 0) AS score
    FROM products LEFT JOIN {_match_sql("name", "beer")} n ON n.id = product_id
    WHERE in_stock <= 100 AND (list_contains(tags, 'Beer') OR n.id IS NOT NULL)
)
SELECT 'hit' AS section, row_number() OVER (ORDER BY round(score, 6) DESC, product_id)::INT AS rank,
       product_id, score, NULL AS tag, count(*) OVER () AS doc_count, NULL AS min_price,
       NULL AS max_price, NULL AS avg_price, NULL AS sum_price
FROM matches QUALIFY rank <= 10
UNION ALL
SELECT 'tag', row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, NULL, NULL, tag,
       count(*), min(price), max(price), avg(price), coalesce(sum(price), 0)::BIGINT
FROM (SELECT unnest(list_distinct(tags)) AS tag, price FROM matches) GROUP BY tag QUALIFY rank <= 10
"""

SEARCH_DEMOTE = f"""{_PRODUCT_SCORES_CTE}
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, product_id)::INT AS rank, product_id,
       score, demoted, count(*) OVER () AS total_hits
FROM (
    SELECT product_id, {has_word("name", "apple")} AS demoted,
           hit.score * if(demoted, 0.5, 1) AS score
    FROM {_match_sql("name", "juice")} hit JOIN products ON id = product_id
) QUALIFY rank <= 20
"""

SEARCH_RECIPE_PREFERENCES = f"""
WITH taste AS (
    SELECT recipe_id, [x.name FOR x IN ingredients] AS names,
           coalesce(list_contains(names, 'Pasta'), false) AS liked,
           coalesce(list_contains(names, 'Bacon'), false) AS disliked
    FROM recipes
), counted AS (
    SELECT *, count(*) FILTER (list_count(names) > 0) OVER () AS n,
           count(*) FILTER (liked) OVER () AS df
    FROM taste
)
SELECT recipe_id, liked, disliked,
       (1 + if(liked, {idf("n", "df")}, 0)) * if(disliked, 0.5, 1) AS score
FROM counted
"""

FACETED_PRODUCT_SEARCH = f"""{_PRODUCT_SCORES_CTE},
hit AS (
    SELECT * FROM {_match_sql("name", "pasta", "chicken")} JOIN products ON id = product_id
    WHERE is_active
)
SELECT 'hit' AS section, row_number() OVER (ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id::VARCHAR AS label, score AS value
FROM hit QUALIFY rank <= 10
UNION ALL
SELECT 'tag', row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag, count(*)
FROM (SELECT unnest(list_distinct(tags)) AS tag FROM hit) GROUP BY tag QUALIFY rank <= 10
UNION ALL
SELECT 'price', row_number() OVER (ORDER BY bucket)::INT, bucket::VARCHAR, count(*)
FROM (SELECT floor(price / 25)::BIGINT * 25 AS bucket FROM hit WHERE price IS NOT NULL)
GROUP BY bucket
"""

INGREDIENT_PRODUCT_SEARCH = f"""{_PRODUCT_SCORES_CTE},
query AS (
    SELECT ingredient, unnest(list_distinct({words("ingredient")})) AS term
    FROM (SELECT DISTINCT unnest([x.name FOR x IN ingredients]) AS ingredient FROM recipes)
)
SELECT ingredient,
       row_number() OVER (PARTITION BY ingredient ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id AS product_id, score
FROM (SELECT ingredient, id, sum(score) AS score FROM query JOIN in_name USING (term) GROUP BY ALL)
QUALIFY rank <= 10
"""
