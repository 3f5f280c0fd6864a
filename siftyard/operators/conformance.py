"""Validate raw JSON documents against a declared schema.

A mapping associates dotted paths with type names. Within a document, dotted keys and nested objects
resolve to the same path.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from siftyard.functions import json_values as json
from siftyard.functions.dates import parse_timestamp
from siftyard.functions.json_leaves import leaves
from siftyard.functions.predicates import all_of
from siftyard.operators.projection import nest_columns
from siftyard.plans.evaluation import evaluate_once

# Type name -> (coercing parser, strict parser that accepts only the native JSON type).
_TYPE_PARSERS = {
    "text": (json.as_text, None),
    "long": (json.coerce_long, json.as_long),
    "double": (json.coerce_double, json.as_double),
    "boolean": (json.coerce_boolean, json.as_boolean),
    "date": (json.coerce_time, None),
    "iso_time": (lambda value: parse_timestamp(json.as_text(value)), None),
}

Policy = Literal["reject", "set_aside", "admit"]


def require_strings(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Extract the given top-level fields and set ``error`` unless all of them are JSON strings."""
    parsed_df = evaluate_once(df, _document=json.parse_fields(json_col, fields))
    values = {name: json.as_string(col("_document")[name]) for name in fields}
    error = when(col("_document").isNull(), "not a JSON object")
    for name in fields:
        error = error.when(col(name).isNull(), f"{name} must be a string")
    return (
        evaluate_once(parsed_df, **values).withColumn("error", error).drop("_document")
    )


def coerce(
    df: DataFrame,
    json_col: str,
    mapping: Mapping[str, str],
    required: Collection[str] = (),
) -> DataFrame:
    """Coerce JSON to the mapped types, adding ``status``, ``strict_ok`` and a nested ``document``.

    Supported types are text, long, double, boolean, date (epoch millis, ISO date or ISO timestamp)
    and iso_time. Numbers and booleans may be encoded as strings; ``strict_ok`` marks valid documents
    that needed no such coercion. Missing and null fields become null unless ``required``, and
    unknown fields are ignored. ``status`` is "malformed", "bad_<path>" for the first invalid field,
    or "ok". ``document`` is null unless the status is "ok".
    """
    raw_values = {path: col("_document")[path] for path in mapping}
    typed_cols = {path: f"_typed_{index}" for index, path in enumerate(mapping)}
    parsed_df = evaluate_once(df, _document=json.parse_fields(json_col, mapping))
    parsers = {path: _TYPE_PARSERS[type_name] for path, type_name in mapping.items()}
    typed_df = evaluate_once(
        parsed_df, **{typed_cols[p]: parsers[p][0](raw_values[p]) for p in mapping}
    )

    status = when(col("_document").isNull(), "malformed")
    strict_checks = []
    for path, (_, strict_parser) in parsers.items():
        is_present = json.is_present(raw_values[path])
        if mapping[path] != "text" or path in required:
            is_invalid = col(typed_cols[path]).isNull() & (
                is_present | lit(path in required)
            )
            status = status.when(is_invalid, f"bad_{path}")
        if strict_parser:
            strict_checks.append(
                ~is_present | strict_parser(raw_values[path]).isNotNull()
            )
    is_ok = col("status") == "ok"
    return typed_df.withColumn("status", status.otherwise("ok")).select(
        *df.columns,
        "status",
        all_of(is_ok, *strict_checks).alias("strict_ok"),
        when(is_ok, struct(*nest_columns(typed_cols))).alias("document"),
    )


@dataclass(frozen=True)
class DeclaredFields:
    """A collection's declared dotted paths and its per-object policies for undeclared fields.

    ``policies`` is keyed by object path, with "" for the document root. An object without a policy
    inherits its parent's. An undeclared field either rejects the document ("reject"), stays in the
    raw JSON without being extracted ("set_aside") or is accepted as a field ("admit").
    """

    paths: Collection[str]
    policies: Mapping[str, Policy] = field(default_factory=dict)

    def with_parents(self) -> set[str]:
        """Return all declared paths and their ancestors."""
        split_paths = [
            path.split(".") for path in (*self.paths, *self.policies) if path
        ]
        return {
            ".".join(keys[:end])
            for keys in split_paths
            for end in range(1, len(keys) + 1)
        }

    def policy_of(self, path: str) -> Policy:
        """Return the policy for undeclared fields directly under the path."""
        if path in self.policies or not path:
            return self.policies.get(path, "admit")
        return self.policy_of(path.rpartition(".")[0])


def validate_declared_fields(
    df: DataFrame, json_col: str, declared: DeclaredFields
) -> DataFrame:
    """Apply the undeclared-field policies to each document.

    Types are not checked, and the policies also apply to fields with null values.

    Adds ``status`` (malformed, rejected or accepted), the accepted ``fields`` as ``(path, value)``
    pairs, and three sorted arrays of undeclared paths, each truncated after its first undeclared
    key: ``rejected_paths``, ``set_aside_paths`` and ``admitted_paths``.
    """
    known_paths = declared.with_parents()

    def build_verdict(path: Column, parent: str) -> Column:
        undeclared = substring_index(path, ".", parent.count(".") + 2 if parent else 1)
        return struct(
            lit(declared.policy_of(parent)).alias("policy"), undeclared.alias("cut")
        )

    def apply_policy(leaf: Column) -> Column:
        verdict = when(leaf.path.isin(*known_paths), None)
        for parent in sorted(known_paths, key=len, reverse=True):
            verdict = verdict.when(
                leaf.path.startswith(f"{parent}."), build_verdict(leaf.path, parent)
            )
        return leaf.withField(
            "verdict", verdict.otherwise(build_verdict(leaf.path, ""))
        )

    def get_paths_for_policy(policy: Policy) -> Column:
        matching_leaves = F.filter(
            "_leaves", lambda leaf: leaf.verdict.policy == policy
        )
        return sort_array(array_distinct(matching_leaves.verdict.cut))

    def is_accepted(leaf: Column) -> Column:
        return leaf.value.isNotNull() & (
            leaf.verdict.isNull() | (leaf.verdict.policy == "admit")
        )

    accepted_leaves = F.filter("_leaves", is_accepted)
    fields = transform(accepted_leaves, lambda leaf: leaf.dropFields("kind", "verdict"))
    validated_df = evaluate_once(
        df, _leaves=transform(leaves(json_col), apply_policy)
    ).select(
        *df.columns,
        fields.alias("fields"),
        get_paths_for_policy("reject").alias("rejected_paths"),
        get_paths_for_policy("set_aside").alias("set_aside_paths"),
        get_paths_for_policy("admit").alias("admitted_paths"),
    )
    rejected_count = size("rejected_paths")
    status = when(rejected_count > 0, "rejected").when(rejected_count == 0, "accepted")
    return validated_df.withColumn("status", status.otherwise("malformed"))
