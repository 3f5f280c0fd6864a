"""Strict JSON parsing and value extraction using Spark's VARIANT type.

By default, ``from_json`` coerces the number 7 to the string "7" and accepts single quotes and
trailing content. Validation needs to detect these cases, so these functions preserve each value's
JSON type.
"""

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)

from siftyard.functions.columns import ColumnOrName, as_column, let
from siftyard.functions.dates import from_epoch_millis, parse_date_or_timestamp
from siftyard.session import allow_duplicate_json_keys

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Randomized so that input data cannot spoof the key.
_SENTINEL = f"mark_{uuid.uuid4().hex}"


def parse_object(
    text: ColumnOrName, schema: str = "variant", lenient: bool = False
) -> Column:
    """Parse exactly one JSON object using the DDL ``schema``, returning null for any other input.

    A value that does not match the schema nulls the whole result, or only that value if
    ``lenient``. For duplicate keys, the last value is kept. Spark's parser rejects nesting deeper
    than 1,000 levels.
    """
    allow_duplicate_json_keys(SparkSession.active())
    # The parser stops after the first value, so wrap the input in a map between two sentinel keys.
    # The map has two entries and ends with the sentinel only if the input is a single value that
    # does not close the wrapper early.
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":{{"":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    wrapper_schema = f"{_SENTINEL} map<string, {schema}>, broken string"

    def unwrap_value(parsed: Column) -> Column:
        is_valid = (
            parsed.broken.isNull() | is_object(text)
            if lenient
            else parsed.broken.isNull()
        )
        is_single_value = map_keys(parsed[_SENTINEL]).eqNullSafe(lit(["", _SENTINEL]))
        return when(is_single_value & is_valid, parsed[_SENTINEL][""])

    value = let(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )
    # Struct and map schemas only accept objects, but VARIANT accepts any value and needs a check.
    return (
        when(as_column(text).rlike(r"\A\s*+\{"), value)
        if schema == "variant"
        else value
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object, without materializing its values."""
    return parse_object(text, f"struct<{_SENTINEL}: string>").isNotNull()


def parse_fields(text: ColumnOrName, paths: Iterable[str]) -> Column:
    """Extract dotted paths into a struct of VARIANTs, or null if the text is not one JSON object.

    A path can match dotted keys or nested objects, and dotted keys take precedence. Missing values
    are SQL nulls; JSON nulls are not. The parser skips all other fields.
    """
    key_paths = {path: list(_iter_key_paths(path.split("."))) for path in paths}
    root_keys = dict.fromkeys(
        keys[0] for candidates in key_paths.values() for keys in candidates
    )

    def resolve_path(document: Column, path: str) -> Column:
        return coalesce(
            *(
                get_nested_value(document[root], *rest)
                for root, *rest in key_paths[path]
            )
        )

    parsed = parse_object(
        text, f"struct<{', '.join(f'`{key}`: variant' for key in root_keys)}>"
    )
    return let(
        parsed,
        lambda document: when(
            document.isNotNull(),
            struct(*(resolve_path(document, p).alias(p) for p in key_paths)),
        ),
    )


def get_nested_value(value: ColumnOrName, *keys: str) -> Column:
    """Return the value at the given key path."""
    path = "".join(f'["{key}"]' for key in keys)
    return try_variant_get(value, f"${path}", "variant") if keys else as_column(value)


def elements(value: ColumnOrName) -> Column:
    """Cast a JSON array to ``array<variant>``, returning null for other types."""
    return as_column(value).try_cast("array<variant>")


def is_present(value: ColumnOrName) -> Column:
    """Check that the value is neither missing nor a JSON null."""
    return as_column(value).isNotNull() & ~is_variant_null(value)


def as_text(value: ColumnOrName) -> Column:
    """Return strings unchanged, JSON nulls as null, and other values serialized as JSON."""
    return as_column(value).try_cast("string")


def as_string(value: ColumnOrName) -> Column:
    """Extract a JSON string, returning null for other types."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_long(value: ColumnOrName) -> Column:
    """Extract a JSON integer that fits in 64 bits, returning null for other values."""
    return when(schema_of_variant(value) == "BIGINT", as_column(value).try_cast("long"))


def as_double(value: ColumnOrName) -> Column:
    """Extract any JSON number as a double, returning null for other types."""
    is_number = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, as_column(value).try_cast("double"))


def as_boolean(value: ColumnOrName) -> Column:
    """Extract a JSON boolean, returning null for other types."""
    return when(
        schema_of_variant(value) == "BOOLEAN", as_column(value).try_cast("boolean")
    )


def coerce_long(value: ColumnOrName) -> Column:
    """Coerce an integer or a string of digits to a long, if it fits in 64 bits."""
    return coalesce(
        as_long(value), _string_if_matches(value, "[0-9]+").try_cast("long")
    )


def coerce_double(value: ColumnOrName) -> Column:
    """Coerce a number or a string in plain decimal notation to a double."""
    numeric_str = _string_if_matches(value, r"-?[0-9]+(?:\.[0-9]+)?")
    return coalesce(as_double(value), numeric_str.try_cast("double"))


def coerce_boolean(value: ColumnOrName) -> Column:
    """Coerce a JSON boolean or the string "true" or "false" to a boolean."""
    return coalesce(
        as_boolean(value), _string_if_matches(value, "true|false").try_cast("boolean")
    )


def coerce_time(value: ColumnOrName) -> Column:
    """Coerce epoch milliseconds or an ISO date or datetime string to a timestamp."""
    return coalesce(
        parse_date_or_timestamp(as_text(value)), from_epoch_millis(coerce_long(value))
    )


def _string_if_matches(value: ColumnOrName, pattern: str) -> Column:
    return when(as_string(value).rlike(rf"\A(?:{pattern})\z"), as_text(value))


def _iter_key_paths(segments: list[str]) -> Iterator[list[str]]:
    """Yield every way to group the path segments into nested keys, longest keys first."""
    yield [".".join(segments)]
    for split_index in range(len(segments) - 1, 0, -1):
        for rest in _iter_key_paths(segments[split_index:]):
            yield [".".join(segments[:split_index]), *rest]
