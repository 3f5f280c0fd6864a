"""DuckDB SQL equivalents of the text analysis and indexing jobs."""

from siftyard.jobs.shared_sql import WORD, scored_terms, tokens, words

_FIELD_TERMS = {
    "name": words("name"),
    "description": words("description"),
    "tags": words("array_to_string(tags, ' ')"),
    "tags.keyword": "tags",
}

PRODUCT_INDEX_BUILD = " UNION ALL ".join(
    f"""
    SELECT id AS product_id, '{field}' AS field, term, count(*)::INT AS tf,
           list(pos ORDER BY pos) AS positions
    FROM ({tokens("products", "product_id", terms)}) WHERE term IS NOT NULL GROUP BY id, term"""
    for field, terms in _FIELD_TERMS.items()
)

PRODUCT_TERM_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_freq,
           (SELECT count(*) FROM products WHERE len({words(field)}) > 0) AS field_docs,
           min(avgdl) AS avg_length, min(idf) AS idf
    FROM ({scored_terms("products", "product_id", field)}) GROUP BY term"""
    for field in ("name", "description")
)

_PLAIN_TEXT = """
replace(replace(replace(replace(replace(replace(regexp_replace(description, '<[^>]*>', ' ', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&')"""
_PLAIN_WORDS = tokens(
    "products", "product_id", f"regexp_extract_all({_PLAIN_TEXT}, '{WORD}')"
)
_ACCENT_FOLDED_TERM = r"""
replace(replace(replace(replace(
    array_to_string([if(regexp_matches(c, '\p{Latin}'), strip_accents(c), c)
                     FOR c IN string_split(lower(term), '')], ''),
    'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ß', 'ss')"""

DESCRIPTION_HTML_ANALYSIS = f"""
SELECT id AS product_id, pos, {_ACCENT_FOLDED_TERM} AS term FROM ({_PLAIN_WORDS}) AS word
WHERE lower(word.term) NOT IN (
    'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it',
    'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they',
    'this', 'to', 'was', 'will', 'with')
"""

UPPER_CASE_VOCABULARY = f"""
SELECT upper({_ACCENT_FOLDED_TERM}) AS term, count(DISTINCT id) AS doc_freq, count(*) AS total_freq
FROM ({_PLAIN_WORDS}) GROUP BY 1
"""

DESCRIPTION_SYNONYM_TOKENS = f"""
SELECT id AS product_id, pos,
       unnest(CASE WHEN word.term = 'awful' THEN ['terrible']
                   WHEN word.term = 'awesome' THEN ['great', 'super']
                   WHEN word.term IN ('weird', 'strange') THEN ['weird', 'strange']
                   ELSE [word.term] END) AS term,
       word.term AS source_word
FROM ({tokens("products", "product_id", words("description"))}) AS word
"""
