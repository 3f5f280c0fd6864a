"""DuckDB reference queries for the load jobs."""

from siftyard.jobs.shared_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    documents,
    iso_time,
    json_field,
    json_id,
    json_object,
    json_string,
    json_typed,
)

STORED_DOCUMENTS = f"""
SELECT max(request_id) AS request_id, index_name, doc_id, count(*) AS version,
       arg_max(body, request_id) AS body
FROM raw_documents WHERE {json_object("body")} IS NOT NULL
GROUP BY index_name, doc_id, if(doc_id IS NULL, request_id, NULL)
"""

VECTOR_STORE_LOAD = """
SELECT vector_id, name, len(vector)::INT AS dims,
       CASE WHEN vector IS NULL THEN 'missing' WHEN dims <> 50 THEN 'wrong_length'
            WHEN len([x FOR x IN vector IF isfinite(x)]) < 50 THEN 'bad_value'
            WHEN len([x FOR x IN vector IF x <> 0]) = 0 THEN 'zero' ELSE 'stored' END AS status
FROM named_vectors
"""

_RATING = f"""try_cast(coalesce(
    {json_typed("doc", "rating", "BIGINT", "UBIGINT", "DOUBLE")},
    regexp_extract({json_string("doc", "rating")}, '^-?[0-9]+([.][0-9]+)?$')) AS DOUBLE)"""

REVIEWS_TYPED_LOAD = f"""
WITH typed AS (
    SELECT request_id, doc, {_RATING} AS rating, {json_id("doc", "product_id")} AS product_id,
           coalesce(epoch_ms({json_id("doc", "created_at")})::TIMESTAMPTZ,
                    {iso_time("(doc ->> 'created_at')", f"{DATE_PATTERN}({TIME_PATTERN})?")}) AS created_at
    FROM ({documents("reviews")})
), judged AS (
    SELECT request_id, CASE WHEN doc IS NULL THEN 'malformed'
        WHEN rating IS NULL AND (doc ->> 'rating') IS NOT NULL THEN 'bad_rating'
        WHEN product_id IS NULL AND (doc ->> 'product_id') IS NOT NULL THEN 'bad_product_id'
        WHEN created_at IS NULL AND (doc ->> 'created_at') IS NOT NULL THEN 'bad_created_at'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT judged.request_id, status,
       status = 'ok' AND {json_string("doc", "rating")} IS NULL
           AND {json_string("doc", "product_id")} IS NULL AS strict_ok,
       rating, product_id, created_at, doc ->> 'content' AS content,
       {json_field("doc", "author.email")} ->> '$' AS author_email
FROM judged LEFT JOIN typed ON typed.request_id = judged.request_id AND status = 'ok'
"""

REVIEWS_REINDEX = f"""
SELECT doc_id, {_RATING} AS rating, doc ->> 'product_id' AS product_id,
       doc ->> 'created_at' AS created_at, doc ->> 'content' AS comment
FROM (
    SELECT doc_id, arg_max(doc, request_id) AS doc FROM ({documents("reviews")})
    WHERE doc IS NOT NULL AND doc_id IS NOT NULL GROUP BY doc_id
) WHERE rating >= 4
"""
