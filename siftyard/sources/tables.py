"""Table schemas and Parquet read and write helpers.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``. Explicit
schemas avoid a pass over the file footers and allow the same tables to be read as streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from siftyard.plans.sizes import repartition_if_small

# Readers load thousands of rows per batch, but a batch never spans row groups. Small row groups
# therefore prevent out-of-memory errors when individual rows can reach megabytes.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
}

SCHEMAS = {
    "employee_records": """
        record_id string, timestamp string, version string, data_center string,
        employee_id string, name string, email string, phone string, department string,
        position string, experience_level string, employment_status string,
        salary int, bonus_eligible boolean, stock_options int,
        office string, timezone string, country string, remote_work_eligible boolean,
        join_date string, last_promotion_date string, last_review_date string,
        last_rating string, rating_date string, projects_completed int""",
    "employee_envelopes": "message_id bigint, partition_no int, sent_at timestamp, payload string",
    "topic_messages": """
        message_id bigint, topic string, partition_no int, sent_at timestamp,
        received_at timestamp, msg_key string, payload string""",
    "raw_documents": """
        request_id bigint, index_name string, doc_id string, received_at timestamp, body string""",
    "products": """
        product_id bigint, name string, description string, price int, in_stock bigint,
        is_active boolean, tags array<string>, created timestamp, seq_no bigint""",
    "bulk_lines": "file_name string, line_no bigint, line string",
    "recipes": """
        recipe_id bigint, title string, description string, preparation_time_minutes int,
        steps string, created timestamp, ratings array<float>, servings struct<min:int, max:int>,
        ingredients array<struct<name:string, amount:int, unit:string>>""",
    "shop_orders": """
        order_id bigint, purchased_at timestamp,
        lines array<struct<product_id:bigint, amount:double, quantity:smallint>>,
        total_amount double, status string, sales_channel string,
        salesman struct<id:bigint, name:string>""",
    "org_nodes": """
        node_id string, name string, join_field struct<name:string, parent:string>,
        registration_number string, founded_date date, location struct<lat:double, lon:double>,
        budget double, floor_number int, contract_type string, supply_categories array<string>,
        first_name string, age int, gender string, position string, salary double,
        hire_date date, skills array<string>""",
    "members": "user_id bigint, name string, following array<bigint>",
    "stories": "story_id bigint, user_id bigint, content string",
    "named_vectors": """
        vector_id bigint, name string, vector array<float>, dataset string, label string""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path within the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for parsing or text analysis, repartitioning it for parallelism if small."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, df.columns[0])


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the messages for one topic."""
    return read_text_table(spark, data_dir, "topic_messages").filter(
        col("topic") == topic
    )


def read_collection(spark: SparkSession, data_dir: str, index_name: str) -> DataFrame:
    """Read the document indexing requests for one collection."""
    return read_text_table(spark, data_dir, "raw_documents").filter(
        col("index_name") == index_name
    )


def write_table(
    rows: DataFrame,
    folder: str,
    *,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    large_rows: bool = False,
) -> DataFrame:
    """Write the DataFrame as Parquet and read the stored table back."""
    writer = rows.write.options(**(_LARGE_ROW_PARQUET_OPTIONS if large_rows else {}))
    writer.mode(mode).partitionBy(*partition_by).parquet(folder)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return stored_df.select(rows.columns) if partition_by else stored_df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct_type(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


def as_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing one unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
