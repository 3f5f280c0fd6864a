"""Ranked full-text search jobs for products and recipes.

BM25 scores are returned unrounded. Top hits are ordered by score (rounded to six decimal places),
with ties broken by ascending ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, explode, lit, row_number

from siftyard.functions.predicates import all_of, in_range
from siftyard.functions.scoring import bool_score, constant_score, demote
from siftyard.jobs.text_indexing import (
    PRODUCT_FIELDS,
    UPPER_CASE_ANALYZER_SETTINGS,
    build_description_corpus,
    load_product_corpus,
    run_index_build,
)
from siftyard.operators.analysis import KEYWORD, LOWERCASE, STEM, Analyzer, synonyms
from siftyard.operators.batch_search import batch_search
from siftyard.operators.corpus import Corpus, Field
from siftyard.operators.facets import histogram, named_buckets, terms_facet
from siftyard.operators.fuzzy_search import FuzzyQuery, fuzzy_search
from siftyard.operators.ranking import relevance_order, page, top_hits
from siftyard.operators.requests import select_per_request, union_with_labels
from siftyard.operators.search import (
    QueryScorer,
    Operator,
    Query,
    find_candidates,
    highlight,
)
from siftyard.operators.search_requests import (
    FacetedRequest,
    SearchRequest,
    execute_faceted_search,
    execute_search_requests,
)
from siftyard.operators.stored_index import StoredIndex
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import scratch_folder
from siftyard.sources.tables import read_table, read_text_table

WORD_FORMS_ANALYZER = Analyzer(
    [LOWERCASE, synonyms(["firm => company", "love, enjoy"]), STEM]
)
PRICE_BUCKET_WIDTH = 25


def run_product_search(
    products: DataFrame, request: SearchRequest, where: str | None = None
) -> DataFrame:
    """Search the catalogue without an index, in a single scan of the queried fields."""
    corpus = Corpus(products, "product_id", PRODUCT_FIELDS)
    return execute_search_requests(corpus, {"": request}, where).drop("request")


def run_index_search(
    spark: SparkSession, index_dir: str, request: SearchRequest
) -> DataFrame:
    """Search a stored catalogue index, reading only the postings for the query terms."""
    index = StoredIndex.open(spark, index_dir, "product_id", PRODUCT_FIELDS)
    return execute_search_requests(index, {"": request}).drop("request")


def run_index_facets(
    products: DataFrame, index_dir: str, request: FacetedRequest
) -> DataFrame:
    """Run a filtered, faceted search on a stored index without analysing any product text.

    Top products have ``section`` "hit", and each facet has a section named after it.
    ``doc_count`` is the total match count for hit rows and the bucket count for facet rows.
    """
    spark = products.sparkSession
    index = StoredIndex.open(spark, index_dir, "product_id", PRODUCT_FIELDS, products)
    result = execute_faceted_search(index, request)
    hits = result.hits.withColumnRenamed("total_hits", "doc_count")
    return union_with_labels({"hit": hits, **result.facets}, "section")


def run_fuzzy_search(
    products: DataFrame,
    text: str,
    field: str = "name",
    edits: int | None = None,
    swaps: bool = True,
    operator: Operator = "or",
    size: int = 10,
) -> DataFrame:
    """Run a fuzzy search on the catalogue. The default max edit distance grows with term length."""
    query = FuzzyQuery(field, text, edits=edits, swaps=swaps, operator=operator)
    hits = fuzzy_search(Corpus(products, "product_id", PRODUCT_FIELDS), {"": query})
    return page(hits.drop("request"), relevance_order("score", "product_id"), size)


def run_faceted_search(products: DataFrame, text: str) -> DataFrame:
    """Search active products by name and return the hits with facets.

    The sections are the top 10 hits, plus the top 10 tags and a price histogram over all matches.
    """
    corpus = Corpus(products, "product_id", ["name"])
    query = {"query": Query("name", text)}
    candidates = find_candidates(
        corpus, query, keep=["tags", "price"], where=col("is_active")
    )
    matches = _filter_scored_rows(candidates.rows, candidates["query"].match())
    prices = histogram(matches, "price", PRICE_BUCKET_WIDTH, min_count=1)
    prices = prices.withColumn(
        "rank", row_number().over(Window.orderBy("bucket_start"))
    )

    def format_section(df: DataFrame, label: str, value: str) -> DataFrame:
        return df.selectExpr(
            "int(rank) rank", f"string({label}) label", f"double({value}) value"
        )

    sections = {
        "hit": format_section(
            page(matches, relevance_order("score", "product_id")), "product_id", "score"
        ),
        "tag": format_section(
            terms_facet(matches, "tags", many=True), "tags", "doc_count"
        ),
        "price": format_section(prices, "bucket_start", "doc_count"),
    }
    return union_with_labels(sections, "section")


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product name matches for single-term, OR and AND queries."""
    requests = {
        "one_word": SearchRequest("pasta"),
        "any_word": SearchRequest("PASTA CHICKEN"),
        "all_words": SearchRequest("pasta chicken", operator="and"),
    }
    return execute_search_requests(load_product_corpus(spark, data_dir), requests)


def search_multi_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their best-matching field: unweighted, boosted and with a tie breaker."""
    short_fields = ["name", "tags"]
    long_fields = ["name", "description"]
    requests = {
        "best_field": SearchRequest("vegetable", short_fields),
        "boosted": SearchRequest("vegetable", short_fields, boosts=[2, 1]),
        "tie_tags": SearchRequest("vegetable", short_fields, tie_breaker=0.3),
        "tie_description": SearchRequest(
            "vegetable broth", long_fields, tie_breaker=0.3
        ),
    }
    return execute_search_requests(load_product_corpus(spark, data_dir), requests)


def indexed_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index names and tags once, then serve a phrase query and two result pages from the index."""
    fields = {name: PRODUCT_FIELDS[name] for name in ("name", "tags")}
    corpus = Corpus(read_text_table(spark, data_dir, "products"), "product_id", fields)
    requests = {
        "phrase": SearchRequest("mango juice", slop=0),
        "first_page": SearchRequest("pasta soup", list(fields), boosts=[2, 1]),
        "second_page": SearchRequest(
            "pasta soup", list(fields), boosts=[2, 1], offset=10
        ),
    }
    return execute_search_requests(
        StoredIndex.build(corpus, scratch_folder(spark)), requests
    )


def indexed_search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index for beers with at most 100 in stock, with price statistics per tag."""
    index_dir = scratch_folder(spark)
    run_index_build(read_text_table(spark, data_dir, "products"), index_dir)
    request = FacetedRequest(
        should=[Query("tags.keyword", "Beer"), Query("name", "beer")],
        where="in_stock <= 100",
        facets=["tags"],
        measure="price",
    )
    return run_index_facets(
        read_table(spark, data_dir, "products"), index_dir, request
    ).selectExpr(
        "if(section = 'hit', section, 'tag') AS section",
        *("rank", "product_id", "score", "tags AS tag", "doc_count"),
        *("min_price", "max_price", "avg_price", "sum_price"),
    )


def search_query_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for "that" in uppercased descriptions using different query analyzers.

    The lowercase query matches with the field's analyzer; the keyword analyzer requires uppercase.
    """
    products = read_text_table(spark, data_dir, "products")
    corpus = build_description_corpus(
        products, UPPER_CASE_ANALYZER_SETTINGS.build(spark)
    )
    queries = {
        "like_field": Query("description", "that"),
        "keyword_lower": Query("description", "that", KEYWORD),
        "keyword_upper": Query("description", "THAT", KEYWORD),
    }
    candidates = find_candidates(corpus, queries)
    buckets = {name: candidates[name].matches() for name in queries}
    return named_buckets(candidates.rows, buckets, label="request")


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products matching each of three exact phrases, with occurrence counts and scores."""
    queries = {
        "mango_juice": Query("name", "mango juice"),
        "juice_mango": Query("name", "Juice (mango)"),
        "browse": Query("description", "browse the internet"),
    }
    candidates = find_candidates(load_product_corpus(spark, data_dir), queries)
    columns_by_request = {
        name: {
            "occurrences": F.size(candidates[name].phrase_distances()),
            "score": candidates[name].phrase(),
        }
        for name in queries
    }
    return select_per_request(
        candidates.rows, ["product_id"], columns_by_request
    ).filter(col("occurrences") > 0)


def search_phrase_slop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes whose title matches the phrase "spicy sauce" with a slop of 0, 1 and 2."""
    candidates_df, scorer = _search_spicy_sauce(spark, data_dir)
    slops = [0, 1, 2]
    return (
        evaluate_once(
            candidates_df, distance=array_min(scorer.phrase_distances(max(slops)))
        )
        .select(explode(lit(slops)).alias("slop"), "recipe_id", "distance")
        .filter(col("distance") <= col("slop"))
    )


def search_proximity_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recipe titles matching "spicy" or "sauce", with a boost for term proximity."""
    candidates_df, scorer = _search_spicy_sauce(spark, data_dir)
    scored_df = candidates_df.select(
        "recipe_id",
        scorer.match().alias("word_score"),
        coalesce(scorer.phrase(slop=5), lit(0.0)).alias("phrase_score"),
    )
    score = bool_score(must=[col("word_score")], should=[col("phrase_score")])
    return scored_df.withColumn("score", score)


def search_bool_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-wine alcohol products with at most 100 in stock, boosting matches for beer."""
    queries = {tag: Query("tags.keyword", tag) for tag in ("Alcohol", "Wine", "Beer")}
    queries |= {field: Query(field, "beer") for field in ("name", "description")}
    candidates = find_candidates(
        load_product_corpus(spark, data_dir), queries, keep=["in_stock"]
    )
    score = bool_score(
        must=[candidates["Alcohol"].rarity()],
        should=[
            candidates["Beer"].rarity(),
            candidates["name"].match(),
            candidates["description"].match(),
        ],
        filters=[in_range("in_stock", through=100)],
        must_not=[candidates["Wine"].matches()],
    )
    return _filter_scored_rows(candidates.rows, score).select("product_id", "score")


def search_demote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hits for "juice", demoting rather than excluding matches for "apple"."""
    queries = {term: Query("name", term) for term in ("juice", "apple")}
    candidates = find_candidates(load_product_corpus(spark, data_dir), queries)
    flagged_df = candidates.rows.withColumn("demoted", candidates["apple"].matches())
    score = demote(candidates["juice"].match(), col("demoted"), 0.5)
    hits = top_hits(flagged_df, "product_id", score, size=20)
    return hits.select("rank", "product_id", "score", "demoted", "total_hits")


def search_recipe_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every recipe by ingredient preference: pasta boosts the score and bacon halves it."""
    fields = {"ingredient": Field("ingredients.name", KEYWORD, many=True)}
    corpus = Corpus(read_table(spark, data_dir, "recipes"), "recipe_id", fields)
    queries = {name: Query("ingredient", name) for name in ("Pasta", "Bacon")}
    candidates = find_candidates(corpus, queries, every_row=True)
    liked = candidates["Pasta"]
    disliked = candidates["Bacon"]
    preference_score = bool_score(
        must=[constant_score(all_of())], should=[liked.rarity()]
    )
    return candidates.rows.select(
        "recipe_id",
        liked.matches().alias("liked"),
        disliked.matches().alias("disliked"),
        demote(preference_score, disliked.matches(), 0.5).alias("score"),
    )


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fuzzy queries on product names, with and without transpositions."""
    queries = {
        "auto": FuzzyQuery("name", "l0bster"),
        "both": FuzzyQuery("name", "l0bster love", edits=1, operator="and"),
        "swap": FuzzyQuery("name", "lvie", edits=1),
        "no_swap": FuzzyQuery("name", "lvie", edits=1, swaps=False),
        "raw_term": FuzzyQuery("name", "LOBSTER", KEYWORD),
    }
    return fuzzy_search(load_product_corpus(spark, data_dir), queries)


def search_synonyms_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search descriptions for "enjoy work" with synonym expansion and stemming."""
    corpus = build_description_corpus(
        read_text_table(spark, data_dir, "products"), WORD_FORMS_ANALYZER
    )
    candidates = find_candidates(corpus, {"query": Query("description", "enjoy work")})
    return candidates.rows.select(
        "product_id", candidates["query"].match().alias("score")
    )


def search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full descriptions matching "enjoy work", with matched terms highlighted."""
    products = read_text_table(spark, data_dir, "products")
    highlighted_df = highlight(
        products, "description", "enjoy work", WORD_FORMS_ANALYZER
    )
    return highlighted_df.filter(col("hits") > 0).select(
        "product_id", "hits", "highlighted"
    )


def faceted_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for "pasta chicken", with tag and price facets."""
    return run_faceted_search(
        read_text_table(spark, data_dir, "products"), "pasta chicken"
    )


def ingredient_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products for each ingredient name used in the recipes."""
    recipes = read_table(spark, data_dir, "recipes")
    ingredients = recipes.select(explode("ingredients.name").alias("ingredient"))
    return batch_search(
        load_product_corpus(spark, data_dir), "name", ingredients, "ingredient"
    )


def _filter_scored_rows(df: DataFrame, score: Column) -> DataFrame:
    return df.withColumn("score", score).filter(col("score").isNotNull())


def _search_spicy_sauce(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, QueryScorer]:
    corpus = Corpus(read_text_table(spark, data_dir, "recipes"), "recipe_id", ["title"])
    candidates = find_candidates(corpus, {"query": Query("title", "spicy sauce")})
    return candidates.rows, candidates["query"]
