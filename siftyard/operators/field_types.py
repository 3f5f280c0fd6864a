"""Field discovery, type inference and rule-based type mapping for schemaless JSON documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_to_timestamp,
    when,
)

from siftyard.functions.columns import let
from siftyard.functions.dates import parse_date_or_timestamp
from siftyard.functions.json_leaves import leaves
from siftyard.functions.predicates import (
    all_of,
    any_of,
    fits_regexp,
    fits_wildcard,
    holds,
    none_of,
)
from siftyard.plans.evaluation import evaluate_once

UNLIMITED_LENGTH = 2**31 - 1

_JSON_TYPES = ("string", "long", "float", "boolean")
_STORED_TYPES = {
    "integer": "bigint",
    "long": "bigint",
    "float": "double",
    "boolean": "boolean",
}


def infer_types(
    df: DataFrame,
    json_col: str,
    group_cols: Sequence[str] = (),
    *,
    detect_numbers: Column | bool = False,
    detect_dates: Column | bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Infer the type of each path from all of its values.

    Returns ``(*group_cols, path, field_type, value_count, doc_count)``. Strings can be detected as
    numbers, or as dates in ISO format or one of the Spark ``date_formats``. Either detection flag
    can be a condition on the grouping columns. A mix of long and float widens to float, and any
    other mix falls back to text.
    """
    kind, value = col("kind"), col("value")
    dates = [
        parse_date_or_timestamp(value),
        *(try_to_timestamp(value, lit(f)) for f in date_formats),
    ]
    value_type = (
        when(kind != "string", kind)
        .when(lit(detect_numbers) & fits_regexp(value, "-?[0-9]+"), "long")
        .when(lit(detect_numbers) & fits_regexp(value, r"-?[0-9]+\.[0-9]+"), "float")
        .when(lit(detect_dates) & any_of(*(date.isNotNull() for date in dates)), "date")
        .otherwise("text")
    )

    def flag_first_per_path(sorted_leaves: Column) -> Column:
        def flag_leaf(leaf: Column, index: Column) -> Column:
            return leaf.withField(
                "first", ~get(sorted_leaves, index - 1).path.eqNullSafe(leaf.path)
            )

        return transform(sorted_leaves, flag_leaf)

    type_counts_df = (
        df.select(
            *group_cols,
            inline(let(sort_array(_non_null_leaves(json_col)), flag_first_per_path)),
        )
        .withColumn("type", value_type)
        .groupBy(*group_cols, "path", "type")
        .agg(count("*").alias("values"), count_if("first").alias("documents"))
    )
    field_type = (
        when(count("*") == 1, F.min("type"))
        .when(bool_and(col("type").isin("long", "float")), "float")
        .otherwise("text")
    )
    return type_counts_df.groupBy(*group_cols, "path").agg(
        field_type.alias("field_type"),
        F.sum("values").alias("value_count"),
        F.sum("documents").alias("doc_count"),
    )


@dataclass(frozen=True)
class TypeRule:
    """A rule that assigns ``mapped_type`` to JSON leaves matching all of its conditions.

    ``kinds`` are JSON types: string, long, float and boolean. ``match``, ``unmatch`` (wildcards)
    and ``regexp`` apply to the last path segment, and ``path_match`` to the full path. Without a
    ``mapped_type``, the JSON type is preserved. Values of up to ``exact_up_to`` characters support
    exact-match search, and ``copy_to`` names a field that collects the matching values.
    """

    name: str
    mapped_type: str | None = None
    kinds: Sequence[str] = ()
    match: str | None = None
    unmatch: str | None = None
    regexp: str | None = None
    path_match: str | None = None
    exact_up_to: int | None = None
    copy_to: str | None = None

    def verdict(self, leaf: Column) -> Column:
        """Return ``(rule, mapped_type, exact)`` if the rule matches the leaf, otherwise null."""
        field_name = substring_index(leaf.path, ".", -1)
        conditions = []
        if self.kinds:
            conditions.append(leaf.kind.isin(*self.kinds))
        if self.match:
            conditions.append(fits_wildcard(field_name, self.match))
        if self.unmatch:
            conditions.append(~fits_wildcard(field_name, self.unmatch))
        if self.regexp:
            conditions.append(fits_regexp(field_name, self.regexp))
        if self.path_match:
            conditions.append(fits_wildcard(leaf.path, self.path_match))
        verdict = struct(
            lit(self.name).alias("rule"),
            coalesce(lit(self.mapped_type), leaf.kind).alias("mapped_type"),
            holds(length(leaf.value) <= self.exact_up_to).alias("exact"),
        )
        return when(all_of(*conditions), verdict)


def apply_type_rules(
    df: DataFrame, json_col: str, rules: Sequence[TypeRule]
) -> DataFrame:
    """Keep rows where ``json_col`` is a JSON object and add its non-null ``leaves``.

    Each leaf is annotated with the ``verdict`` of the first matching rule.
    """

    def annotate_leaf(leaf: Column) -> Column:
        return leaf.withField(
            "verdict", coalesce(*(rule.verdict(leaf) for rule in rules))
        )

    annotated_leaves = transform(_non_null_leaves(json_col), annotate_leaf)
    return evaluate_once(df, leaves=annotated_leaves).filter(col("leaves").isNotNull())


def summarize_rule_usage(annotated_df: DataFrame) -> DataFrame:
    """Summarize ``apply_type_rules`` output as ``(path, rule, mapped_type, value_count, exact_count)``."""
    leaves_df = annotated_df.select(inline("leaves")).select("path", "verdict.*")
    return leaves_df.groupBy("path", "rule", "mapped_type").agg(
        count("*").alias("value_count"), count_if("exact").alias("exact_count")
    )


def build_typed_table(annotated_df: DataFrame, rules: Sequence[TypeRule]) -> DataFrame:
    """Convert the leaves from ``apply_type_rules`` into one path-to-values map per mapped type.

    The output columns, such as ``integer_fields``, depend only on the rules, regardless of how many
    paths the documents have. A leaf that matches no rule, or cannot be cast to its type, remains a
    string in ``untyped_fields``. Each ``copy_to`` target becomes a column.
    """
    mapped_types = {
        t
        for r in rules
        for t in ([r.mapped_type] if r.mapped_type else r.kinds or _JSON_TYPES)
    }
    spark_types = {
        name: _STORED_TYPES.get(name, "string") for name in sorted(mapped_types)
    }

    def has_type(type_name: str, leaf: Column) -> Column:
        return (leaf.verdict.mapped_type == type_name) & leaf.value.try_cast(
            spark_types[type_name]
        ).isNotNull()

    def build_typed_map(type_name: str) -> Column:
        typed_leaves = F.filter("leaves", lambda leaf: has_type(type_name, leaf))
        return _group_values_by_path(typed_leaves, spark_types[type_name]).alias(
            f"{type_name}_fields"
        )

    def build_copy_to_column(target: str) -> Column:
        rule_names = [rule.name for rule in rules if rule.copy_to == target]
        return F.filter(
            "leaves", lambda leaf: leaf.verdict.rule.isin(rule_names)
        ).value.alias(target)

    untyped_leaves = F.filter(
        "leaves", lambda leaf: none_of(*(has_type(name, leaf) for name in spark_types))
    )
    return annotated_df.select(
        "*",
        *map(build_typed_map, spark_types),
        _group_values_by_path(untyped_leaves, "string").alias("untyped_fields"),
        *map(
            build_copy_to_column,
            sorted({rule.copy_to for rule in rules if rule.copy_to}),
        ),
    ).drop("leaves")


def _non_null_leaves(json_col: str) -> Column:
    return F.filter(leaves(json_col), lambda leaf: leaf.kind != "null")


def _group_values_by_path(leaves_col: Column, spark_type: str) -> Column:
    """Build a map from each leaf path to its values, preserving their order."""

    def build_map(leaf_array: Column) -> Column:
        paths = array_distinct(leaf_array.path)
        grouped = transform(
            paths, lambda path: F.filter(leaf_array, lambda x: x.path == path).value
        )
        singletons = transform(leaf_array, lambda leaf: array(leaf.value))
        values = when(size(paths) < size(leaf_array), grouped).otherwise(singletons)
        return map_from_arrays(paths, values.cast(f"array<array<{spark_type}>>"))

    return let(leaves_col, build_map)
