"""JSON envelopes that batch multiple employee records into one message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    from_json,
    posexplode,
    struct,
    to_json,
    transform,
    unix_millis,
    uuid,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from siftyard.functions.columns import let
from siftyard.functions.json_values import elements, parse_fields, parse_object
from siftyard.operators.packing import pack_json
from siftyard.plans.evaluation import evaluate_once
from siftyard.sources.tables import SCHEMAS, as_struct_type

RECORDS_PER_ENVELOPE = 1_000

# Maps each of a record's six nested objects to its employee columns.
RECORD_LAYOUT = {
    "metadata": "record_id timestamp version data_center",
    "employee": "employee_id name email phone department position experience_level"
    " employment_status",
    "compensation": "salary bonus_eligible stock_options",
    "location": "office timezone country remote_work_eligible",
    "dates": "join_date last_promotion_date last_review_date",
    "performance": "last_rating rating_date projects_completed",
}
RECORD_COLUMNS = [
    column for columns in RECORD_LAYOUT.values() for column in columns.split()
]
_JSON_KEYS = {column: column for column in RECORD_COLUMNS} | {"employee_id": "id"}


def pack_envelopes(employees: DataFrame, size: int = RECORDS_PER_ENVELOPE) -> DataFrame:
    """Serialize employee rows into publishable messages, including each row exactly once."""
    record = struct(
        *(
            struct(
                *(col(name).alias(_JSON_KEYS[name]) for name in names.split())
            ).alias(section)
            for section, names in RECORD_LAYOUT.items()
        )
    )
    packed_df = pack_json(
        employees, to_json(record, {"ignoreNullFields": "false"}), size
    )
    payload = format_string(
        '{"batch_id":"%s","batch_timestamp":%d,"record_count":%d,"records":%s}',
        "batch_id",
        unix_millis(current_timestamp()),
        "row_count",
        "packed",
    )
    return packed_df.withColumn("batch_id", uuid()).select(
        xxhash64("batch_id").alias("message_id"),
        col("batch_id").alias("msg_key"),
        payload.alias("payload"),
    )


def unpack_envelopes(
    messages: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Explode a batch or streaming DataFrame of messages into one flat row per record.

    Rows contain ``message_id``, ``record_no``, ``sent_at``, the envelope's ``batch_id``,
    ``batch_timestamp`` and declared ``record_count``, and the requested employee columns. The
    parser skips other columns, so request only those needed. A payload that is not a JSON object
    with an array of records produces no rows. Missing fields and type mismatches become null.
    """
    record_schema = _record_schema(columns)
    envelope_schema = f"""struct<batch_id:string, batch_timestamp:bigint, record_count:int,
                          records:array<{record_schema.simpleString()}>>"""

    def with_records_fallback(envelope: Column) -> Column:
        return envelope.withField(
            "records",
            coalesce(envelope.records, _parse_records_individually(record_schema)),
        )

    parsed = let(
        parse_object("payload", envelope_schema, lenient=True), with_records_fallback
    )
    section_by_column = {
        name: section
        for section, names in RECORD_LAYOUT.items()
        for name in names.split()
    }
    header_columns = ["batch_id", "batch_timestamp", "record_count"]
    return (
        evaluate_once(messages, parsed=parsed)
        .select(
            "message_id",
            "sent_at",
            *(f"parsed.{name}" for name in header_columns),
            posexplode("parsed.records").alias("record_no", "record"),
        )
        .selectExpr(
            "message_id",
            "record_no",
            "sent_at",
            *header_columns,
            *(
                f"record.{section_by_column[name]}.{_JSON_KEYS[name]} AS {name}"
                for name in columns
            ),
        )
    )


def _parse_records_individually(record_schema: StructType) -> Column:
    """Parse each record separately: a slower fallback when a bad element fails the typed parse."""
    raw_records = elements(parse_fields("payload", ["records"]).records)
    return transform(
        raw_records, lambda element: from_json(to_json(element), record_schema)
    )


def _record_schema(columns: Sequence[str]) -> StructType:
    flat_schema = as_struct_type(SCHEMAS["employee_records"])
    nested_schema = StructType()
    for section, names in RECORD_LAYOUT.items():
        selected = [name for name in names.split() if name in columns]
        if selected:
            fields = [
                StructField(_JSON_KEYS[name], flat_schema[name].dataType)
                for name in selected
            ]
            nested_schema.add(section, StructType(fields))
    return nested_schema
