"""DuckDB reference queries for validating the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
    WITH lowered AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM lowered WINDOW copies AS (PARTITION BY content)
"""

# The source mix without the seeded sampling step. Sources hit their caps in order of size / weight.
# Each level is the words per unit weight left after capping earlier sources; targets use the max.
SOURCE_TARGETS = r"""
    WITH sized AS (
        SELECT doc_id, source,
               len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT *, (3 * sum(source_size) OVER uncapped - 2 * sum(source_size) OVER ())
                  / sum(weight) OVER uncapped AS level
        FROM sources
        WINDOW uncapped AS (ORDER BY source_size / weight, source
                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
    targets AS (
        SELECT *, least(3 * source_size, weight * max(level) OVER ())::DOUBLE AS target FROM levels)
    SELECT doc_id, size, source_size, target, sized.source
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""
