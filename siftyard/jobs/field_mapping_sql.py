"""DuckDB SQL equivalents of the field mapping jobs."""

from siftyard.jobs.shared_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    documents,
    iso_time,
    json_field,
    json_object,
    json_string,
)

_NODES = rf"""
SELECT request_id, index_name, node.type, node.atom ->> '$' AS text,
       regexp_replace(node.fullkey[3:], '\[\d+\]|"', '', 'g') AS path
FROM raw_documents, json_tree({json_object("body")}) AS node WHERE node.fullkey <> '$'
"""
_LEAVES = f"SELECT * FROM ({_NODES}) WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')"

INFER_FIELD_TYPES = f"""
WITH typed AS (
    SELECT *, CASE
        WHEN type = 'BOOLEAN' THEN 'boolean' WHEN type = 'DOUBLE' THEN 'float'
        WHEN type <> 'VARCHAR' THEN 'long'
        WHEN index_name = 'computers' AND regexp_full_match(text, '-?[0-9]+') THEN 'long'
        WHEN index_name = 'computers' AND regexp_full_match(text, '-?[0-9]+[.][0-9]+') THEN 'float'
        WHEN index_name <> 'computers' AND {iso_time("text", f"{DATE_PATTERN}({TIME_PATTERN})?")} IS NOT NULL
            THEN 'date'
        ELSE 'text' END AS leaf_type
    FROM ({_LEAVES})
)
SELECT index_name, path,
       CASE WHEN count(DISTINCT leaf_type) = 1 THEN min(leaf_type)
            WHEN bool_and(leaf_type IN ('long', 'float')) THEN 'float'
            ELSE 'text' END AS field_type,
       count(*) AS value_count, count(DISTINCT request_id) AS doc_count
FROM typed GROUP BY index_name, path
"""

STRICT_MAPPING_CHECK = f"""
WITH prefix AS (
    SELECT request_id, array_to_string(keys[:depth], '.') AS path,
           array_to_string(keys[:depth - 1], '.') AS parent, depth
    FROM (
        SELECT request_id, string_split(path, '.') AS keys, generate_subscripts(keys, 1) AS depth
        FROM ({_NODES}) WHERE index_name = 'computers'
    )
), declared(path) AS (
    VALUES ('name'), ('specifications'), ('specifications.cpu'), ('specifications.cpu.name')
), found AS (
    SELECT request_id,
           string_agg(DISTINCT path, ',' ORDER BY path) FILTER (
               path NOT IN (FROM declared) AND path <> 'specifications.other'
               AND (depth = 1 OR parent IN (FROM declared))) AS unknown,
           count(DISTINCT path) FILTER (parent = 'specifications.other') AS open
    FROM prefix GROUP BY request_id
)
SELECT request_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN unknown IS NULL THEN 'accepted'
            ELSE 'rejected' END AS status,
       if(doc IS NULL, NULL, coalesce(unknown, '')) AS unknown_paths,
       if(doc IS NULL, NULL, coalesce(open, 0))::INT AS open_fields
FROM ({documents("computers")}) LEFT JOIN found USING (request_id)
"""

DYNAMIC_TEMPLATE_MAPPING = f"""
WITH ruled AS (
    SELECT *, string_split(path, '.')[-1] AS name, CASE
        WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integers' WHEN type <> 'VARCHAR' THEN 'other'
        WHEN starts_with(name, 'text_') AND NOT ends_with(name, '_keyword') THEN 'strings_only_text'
        WHEN ends_with(name, '_keyword') THEN 'strings_only_keyword'
        WHEN starts_with(path, 'employer.name.') THEN 'copy_to_full_name'
        WHEN regexp_full_match(name, '[a-zA-Z]+_name') THEN 'names' ELSE 'strings' END AS rule
    FROM ({_LEAVES}) WHERE index_name = 'people'
)
SELECT path, rule,
       CASE WHEN rule = 'integers' THEN 'integer' WHEN type = 'DOUBLE' THEN 'float'
            WHEN type = 'BOOLEAN' THEN 'boolean' WHEN rule = 'strings_only_keyword' THEN 'keyword'
            ELSE 'text' END AS mapped_type,
       count(*) AS value_count,
       count(*) FILTER (rule = 'strings_only_keyword' OR rule = 'strings' AND length(text) <= 512)
           AS exact_count
FROM ruled GROUP BY ALL
"""

_NAME_PARTS = ", ".join(
    json_field("doc", f"employer.name.{part}_name")
    for part in ("first", "middle", "last")
)

PEOPLE_DERIVED_FIELDS = f"""
SELECT request_id,
       list_aggregate([part ->> '$' FOR part IN [{_NAME_PARTS}] IF json_type(part) = 'VARCHAR'],
                      'string_agg', ' ') AS full_name,
       coalesce({json_string("doc", "city")}, 'N/A') AS city,
       {json_string("doc", "text_bio")} AS bio
FROM ({documents("people")}) WHERE doc IS NOT NULL
"""
