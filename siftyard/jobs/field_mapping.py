"""Schema inference, validation and type mapping jobs for the raw document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    size,
    when,
)

from siftyard.functions.json_values import as_string, parse_fields
from siftyard.operators.conformance import DeclaredFields, validate_declared_fields
from siftyard.operators.field_types import (
    UNLIMITED_LENGTH,
    TypeRule,
    apply_type_rules,
    infer_types,
    summarize_rule_usage,
    build_typed_table,
)
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize, scratch_folder
from siftyard.sources.tables import read_collection, read_text_table
from siftyard.sources.versions import write_version

MISSING_CITY = "N/A"

# Computer documents have a strict schema; only specifications.other allows dynamic fields.
COMPUTER_FIELDS = DeclaredFields(
    paths=["name", "specifications.cpu.name"],
    policies={"": "reject", "specifications.other": "admit"},
)

# Type mapping rules for undeclared fields in the people collection; the first match applies.
PEOPLE_RULES = (
    TypeRule("integers", "integer", kinds=["long"]),
    TypeRule("other", kinds=["float", "boolean"]),
    TypeRule("strings_only_text", "text", match="text_*", unmatch="*_keyword"),
    TypeRule(
        "strings_only_keyword",
        "keyword",
        match="*_keyword",
        exact_up_to=UNLIMITED_LENGTH,
    ),
    TypeRule(
        "copy_to_full_name", "text", path_match="employer.name.*", copy_to="full_name"
    ),
    TypeRule("names", "text", regexp="[a-zA-Z]+_name"),
    TypeRule("strings", "text", exact_up_to=512),
)


def run_strict_load(
    requests: DataFrame, output_dir: str, schema: DeclaredFields = COMPUTER_FIELDS
) -> DataFrame:
    """Validate each request's ``body`` against the schema and write it partitioned by status.

    The ``status=accepted`` partition holds valid documents with their declared and dynamic fields.
    Rejected and malformed documents are written to separate partitions, with the offending paths.
    """
    validated_df = validate_declared_fields(
        requests.select("request_id", "doc_id", "body"), "body", schema
    )
    return write_version(validated_df, output_dir, partition_by=["status"])


def run_rule_typing(
    requests: DataFrame, output_dir: str, rules: tuple[TypeRule, ...] = PEOPLE_RULES
) -> DataFrame:
    """Apply the type rules, write the documents as a typed table and return rule usage counts."""
    mapped_df = apply_type_rules(
        requests.select("request_id", "doc_id", "body"), "body", rules
    )
    mapped_df = materialize(mapped_df.drop("body"))
    write_version(build_typed_table(mapped_df, rules), output_dir)
    return summarize_rule_usage(mapped_df)


def with_search_fields(requests: DataFrame) -> DataFrame:
    """Add the employer's ``full_name``, ``city`` (default ``MISSING_CITY``) and the alias ``bio``.

    Non-string JSON values are treated as missing. Requests whose body is not a JSON object are
    dropped.
    """
    name_paths = [f"employer.name.{part}_name" for part in ("first", "middle", "last")]
    fields = parse_fields("body", [*name_paths, "city", "text_bio"])
    people = evaluate_once(requests, person=fields).filter("person IS NOT NULL")
    name_parts = array_compact(
        array(*(as_string(col("person")[path]) for path in name_paths))
    )
    return evaluate_once(people, parts=name_parts).select(
        *requests.columns,
        when(size("parts") > 0, array_join("parts", " ")).alias("full_name"),
        coalesce(as_string("person.city"), lit(MISSING_CITY)).alias("city"),
        as_string("person.text_bio").alias("bio"),
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in each collection.

    String values use numeric detection in the computers collection and date detection elsewhere.
    """
    is_computer = col("index_name") == "computers"
    requests = read_text_table(spark, data_dir, "raw_documents")
    return infer_types(
        requests,
        "body",
        ["index_name"],
        detect_numbers=is_computer,
        detect_dates=~is_computer,
    )


def strict_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each computer document's validation status, rejected paths and dynamic field count."""
    requests = read_collection(spark, data_dir, "computers")
    return run_strict_load(requests, scratch_folder(spark)).select(
        "request_id",
        "status",
        array_join("rejected_paths", ",").alias("unknown_paths"),
        array_size("admitted_paths").alias("open_fields"),
    )


def dynamic_template_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched rules and mapped types for each field path in the people collection."""
    return run_rule_typing(
        read_collection(spark, data_dir, "people"), scratch_folder(spark)
    )


def people_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived search fields for each person."""
    people = with_search_fields(read_collection(spark, data_dir, "people"))
    return people.select("request_id", "full_name", "city", "bio")
