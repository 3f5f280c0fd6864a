"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WORD = r"[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"


def days_until_2025(text: str) -> str:
    """Build SQL for the number of days from a valid ``yyyy-MM-dd`` string to 2025-01-01."""
    parsed_date = f"CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}') THEN try_cast({text} AS DATE) END"
    return f"(DATE '2025-01-01' - {parsed_date})::INT"


def iso_time(text: str, pattern: str = DATE_PATTERN + TIME_PATTERN) -> str:
    """Build SQL to parse an ISO 8601 timestamp. Assumes the connection time zone is UTC."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try({text}::TIMESTAMPTZ) END"


def json_object(text: str) -> str:
    """Build SQL to parse a JSON object, yielding null for any other input."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN try({text}::JSON) END"


def json_typed(document: str, path: str, *json_types: str) -> str:
    """Build SQL to extract the value at ``path`` as a string if its type is in ``json_types``."""
    type_list = ", ".join(f"'{name}'" for name in json_types)
    value = f"json_extract_string({document}, '$.{path}')"
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN ({type_list}) THEN {value} END"
    )


def json_string(document: str, path: str) -> str:
    """Build SQL to extract the JSON string at ``path``."""
    return json_typed(document, path, "VARCHAR")


def json_integer(document: str, path: str, sql_type: str = "BIGINT") -> str:
    """Build SQL to extract the JSON integer at ``path``."""
    return f"try_cast({json_typed(document, path, 'BIGINT', 'UBIGINT')} AS {sql_type})"


def json_id(document: str, path: str) -> str:
    """Build SQL to extract the integer or digit string at ``path`` as a BIGINT."""
    digits = f"regexp_extract({json_string(document, path)}, '^[0-9]+$')"
    return f"coalesce({json_integer(document, path)}, try_cast({digits} AS BIGINT))"


def words(text: str) -> str:
    """Build SQL to tokenize text into lowercase words."""
    return f"list_transform(regexp_extract_all({text}, '{WORD}'), lambda w: lower(w))"


def has_word(text: str, word: str) -> str:
    """Build a predicate that checks whether ``text`` contains ``word``; false for null input."""
    return f"coalesce(list_contains({words(text)}, '{word}'), false)"


def tokens(table: str, key: str, terms: str) -> str:
    """Build a query that unnests a list expression into ``(id, pos, term, dl)`` rows."""
    return f"""
    SELECT id, generate_subscripts(terms, 1)::INT - 1 AS pos, unnest(terms) AS term,
           len(terms) AS dl
    FROM (SELECT {key} AS id, {terms} AS terms FROM {table})"""


def idf(doc_count: str, doc_freq: str) -> str:
    """Build SQL for a term's inverse document frequency."""
    return f"ln(1 + ({doc_count} - {doc_freq} + 0.5) / ({doc_freq} + 0.5))"


def bm25(weight: str, term_freq: str) -> str:
    """Build SQL for a BM25 score. Requires ``dl`` and ``avgdl`` columns in scope."""
    return f"({weight}) * 2.2 * {term_freq} / ({term_freq} + 1.2 * (0.25 + 0.75 * dl / avgdl))"


def scored_terms(table: str, key: str, text: str) -> str:
    """Build SQL for ``(id, term, positions, tf, dl, avgdl, idf, score)`` per document and term."""
    return f"""
    WITH token AS ({tokens(table, key, words(text))}),
    text AS (SELECT DISTINCT id, dl FROM token),
    posting AS (
        SELECT id, term, dl, list(pos ORDER BY pos) AS positions, count(*) AS tf
        FROM token GROUP BY ALL
    ), weighted AS (
        SELECT *, (SELECT avg(dl) FROM text) AS avgdl,
               {idf("(SELECT count(*) FROM text)", "count(*) OVER (PARTITION BY term)")} AS idf
        FROM posting
    )
    SELECT *, {bm25("idf", "tf")} AS score FROM weighted"""


def valid_messages(topic: str, *fields: str) -> str:
    """Build a query that extracts payload ``fields``, keeping topic messages where all are strings."""
    projections = ", ".join(
        f'{json_string("body", name)} AS "{name}"' for name in fields
    )
    has_all_fields = " AND ".join(f'"{name}" IS NOT NULL' for name in fields)
    return f"""
    SELECT *, {projections}
    FROM (SELECT *, {json_object("payload")} AS body FROM topic_messages WHERE topic = '{topic}')
    WHERE {has_all_fields}"""


def documents(index_name: str) -> str:
    """Build a query for one index's requests, with JSON object bodies parsed into ``doc``."""
    doc = json_object("body")
    return (
        f"SELECT *, {doc} AS doc FROM raw_documents WHERE index_name = '{index_name}'"
    )


def json_field(document: str, path: str) -> str:
    """Build SQL to extract a JSON value by literal dotted key, falling back to the nested path."""
    dotted_key_value = f"""json_extract({document}, '$."{path}"')"""
    return f"coalesce({dotted_key_value}, json_extract({document}, '$.{path}'))"
