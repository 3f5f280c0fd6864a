"""DuckDB SQL equivalents of the exact vector search jobs."""

from siftyard.jobs.shared_sql import scored_terms

VALID_VECTORS = """
SELECT * FROM named_vectors
WHERE len(vector) = 50 AND len([x FOR x IN vector IF isfinite(x)]) = 50
  AND len([x FOR x IN vector IF x <> 0]) > 0
"""

_SIMILARITY_SCORES = f"""
SELECT vector_id, name,
       1 + list_sum([0.7 * x::DOUBLE FOR x IN vector])
           / sqrt(list_sum([x::DOUBLE * x FOR x IN vector]) * 50 * 0.7 * 0.7) AS similarity
FROM ({VALID_VECTORS})
"""

VECTOR_TOP_K = f"""
SELECT row_number() OVER (ORDER BY round(similarity, 6) DESC, vector_id)::INT AS rank, vector_id,
       name, similarity AS score
FROM ({_SIMILARITY_SCORES}) QUALIFY rank <= 5
"""

HYBRID_SEARCH = f"""
SELECT row_number() OVER (ORDER BY round(word.score + similarity, 6) DESC, vector_id)::INT AS rank,
       vector_id, word.score AS text_score, similarity AS vector_score,
       word.score + similarity AS score
FROM ({scored_terms(f"({VALID_VECTORS})", "vector_id", "name")}) word
JOIN ({_SIMILARITY_SCORES}) ON id = vector_id WHERE term = 'theta' QUALIFY rank <= 5
"""
