"""Flatten a JSON document with an unknown schema into its leaf values.

Column expressions cannot recurse, so ``aggregate`` expands one level of objects and arrays per
step. The parser returns every value as a string, so JSON strings are prefixed with a marker to
distinguish them from other serialized values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    concat,
    exists,
    flatten,
    from_json,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from siftyard.functions.columns import ColumnOrName, let
from siftyard.functions.json_values import is_object

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# On object keys, this prefix also serves as the path separator.
_MARKER = "."


def leaves(text: ColumnOrName) -> Column:
    """Return a JSON object's leaves in order as ``(path, kind, value)``, or null for other input.

    Paths are dot-separated keys without array indexes. For duplicate keys in an object, the last
    value is kept. ``kind`` is string, boolean, long (a number with no fraction or exponent), float
    or null, which also covers empty objects and arrays. ``value`` is a string.
    """
    top_level_nodes = _get_child_nodes(
        _make_node(lit(""), regexp_replace(text, _STRING_PATTERN, f'"{_MARKER}$1"'))
    )
    depth_steps = array_repeat(lit(0), regexp_count(text, lit(r"[{\[]")) - 1)

    def expand_level(nodes: Column, _: Column) -> Column:
        expanded = flatten(transform(nodes, _contents))
        return when(exists(nodes, _is_container), expanded).otherwise(nodes)

    return when(
        is_object(text),
        transform(aggregate(depth_steps, top_level_nodes, expand_level), _to_leaf),
    )


def _make_node(path: Column, json: Column) -> Column:
    return struct(path.alias("path"), json.alias("json"))


def _first_char(node: Column) -> Column:
    return substring(node.json, 1, 1)


def _is_container(node: Column) -> Column:
    return _first_char(node).isin("{", "[")


def _contents(node: Column) -> Column:
    """Expand a container into its children, or one null node if empty. Leaves pass through."""
    elements = transform(
        from_json(node.json, "array<string>"), lambda e: _make_node(node.path, e)
    )
    children = when(_first_char(node) == "{", _get_child_nodes(node)).otherwise(
        elements
    )
    null_placeholder = array(_make_node(node.path, lit(None).cast("string")))
    expanded = let(
        children, lambda nodes: when(size(nodes) > 0, nodes).otherwise(null_placeholder)
    )
    return when(_is_container(node), expanded).otherwise(array(node))


def _get_child_nodes(node: Column) -> Column:
    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(entries.key, index + 2, size(entries)), entry.key
            )

        has_duplicates = size(array_distinct(entries.key)) < size(entries)
        return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        )

    entries = let(
        map_entries(from_json(node.json, "map<string, string>")), deduplicate_keys
    )
    return transform(
        entries, lambda entry: _make_node(concat(node.path, entry.key), entry.value)
    )


def _to_leaf(node: Column) -> Column:
    is_string = _first_char(node) == _MARKER
    kind = (
        when(node.json.isNull(), "null")
        .when(is_string, "string")
        .when(node.json.isin("true", "false"), "boolean")
        .when(node.json.rlike(r"\A-?[0-9]+\z"), "long")
        .otherwise("float")
    )
    return struct(
        substr(node.path, lit(2)).alias("path"),
        kind.alias("kind"),
        when(is_string, substr(node.json, lit(2))).otherwise(node.json).alias("value"),
    )
