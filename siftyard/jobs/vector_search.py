"""Vector search jobs. Rows without a valid vector are excluded from results and statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftyard.functions.scoring import bool_score
from siftyard.functions.vectors import cosine_score
from siftyard.jobs.document_loads import VECTOR_DIMS
from siftyard.operators.corpus import Corpus
from siftyard.operators.neighbors import (
    find_approximate_neighbors,
    find_nearest_neighbors,
)
from siftyard.operators.ranking import relevance_order, page
from siftyard.operators.search import Query, find_candidates
from siftyard.plans.evaluation import evaluate_once
from siftyard.sources.tables import read_table

QUERY_VECTOR = [0.7] * VECTOR_DIMS


def run_vector_search(
    vectors: DataFrame, vector: Sequence[float], size: int = 5
) -> DataFrame:
    """Find the exact nearest neighbors of a query vector, scored as cosine similarity + 1."""
    hits = find_nearest_neighbors(vectors, "vector_id", "vector", vector, size)
    return hits.select("rank", "vector_id", "name", "score")


def run_hybrid_search(
    vectors: DataFrame, text: str, vector: Sequence[float], size: int = 5
) -> DataFrame:
    """Return the top rows whose name matches ``text``, scored as BM25 + cosine similarity + 1."""
    scored_df = evaluate_once(vectors, vector_score=cosine_score("vector", vector))
    corpus = Corpus(
        scored_df.filter(col("vector_score").isNotNull()), "vector_id", ["name"]
    )
    candidates = find_candidates(
        corpus, {"text": Query("name", text)}, keep=["vector_score"]
    )
    hits = candidates.rows.select(
        "vector_id", candidates["text"].match().alias("text_score"), "vector_score"
    )
    score = bool_score(must=[col("text_score"), col("vector_score")])
    return page(
        hits.withColumn("score", score), relevance_order("score", "vector_id"), size
    )


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of the query vector."""
    return run_vector_search(read_table(spark, data_dir, "named_vectors"), QUERY_VECTOR)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five name matches for "theta" by text relevance plus vector similarity."""
    return run_hybrid_search(
        read_table(spark, data_dir, "named_vectors"), "theta", QUERY_VECTOR
    )


def vector_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors for each vector."""
    vectors = read_table(spark, data_dir, "named_vectors")
    return find_approximate_neighbors(vectors, "vector_id", "vector", VECTOR_DIMS)
