"""Jobs that ingest web access logs into monthly partitions with a shared template schema.

A line is valid if it is a JSON object with an ISO ``@timestamp``. Lines are partitioned by the UTC
month of their event time, even if they arrive late.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from siftyard.functions.dates import utc_month_text
from siftyard.functions.predicates import in_range
from siftyard.operators.conformance import coerce
from siftyard.operators.projection import nest_columns, select_paths
from siftyard.plans.scratch import materialize, scratch_folder
from siftyard.sources.files import glob_paths
from siftyard.sources.tables import SCHEMAS, empty_table, read_collection, table_path
from siftyard.streaming.runner import (
    StreamSettings,
    append_batch,
    for_each_batch,
    persisted,
    read_output,
    read_table_stream,
)

COLLECTION = "access-logs"

# String fields shared by all monthly tables.
TEMPLATE_FIELDS = """
    url.original url.path url.scheme url.domain
    client.geo.continent_name client.geo.country_name client.geo.region_name client.geo.city_name
    user_agent.original user_agent.name user_agent.version user_agent.device.name
    user_agent.os.name user_agent.os.version
""".split()
# Fields added through schema evolution, mapped to the month they were introduced.
ADDED_FIELDS = {"url.query": "2023-02"}


def parse_log_lines(requests: DataFrame, fields: list[str]) -> DataFrame:
    """Parse requests into ``event_time``, ``month`` and the given nested fields.

    Invalid rows get a rejection ``reason`` and retain their raw ``body``.
    """
    field_types = {"@timestamp": "iso_time"} | dict.fromkeys(fields, "text")
    coerced = coerce(
        requests.select("request_id", "body"), "body", field_types, ["@timestamp"]
    )
    is_rejected = col("status") != "ok"
    lines = coerced.select(
        "request_id",
        "document.*",
        when(is_rejected, col("status")).alias("reason"),
        when(is_rejected, col("body")).alias("body"),
    ).withColumnRenamed("@timestamp", "event_time")
    return lines.withColumn("month", utc_month_text("event_time"))


def start_log_ingest(
    spark: SparkSession,
    requests_dir: str,
    table_dir: str,
    rejects_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Stream log lines into a table partitioned by month, routing rejects to ``rejects_dir``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as lines:
            append_batch(
                _filter_valid_lines(lines), table_dir, batch_id, partition_by=["month"]
            )
            rejects = lines.filter("reason IS NOT NULL").select(
                "request_id", "body", "reason"
            )
            append_batch(rejects, rejects_dir, batch_id)

    requests = read_table_stream(
        spark, requests_dir, SCHEMAS["raw_documents"], settings
    )
    lines = parse_log_lines(
        requests.filter(col("index_name") == COLLECTION), TEMPLATE_FIELDS
    )
    return for_each_batch(lines, process_batch, settings)


def read_log_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table written by ``start_log_ingest``."""
    return read_output(
        spark, table_dir, _build_log_schema(spark, TEMPLATE_FIELDS, "month")
    )


def run_monthly_split(
    requests: DataFrame, tables_dir: str, added_fields: Mapping[str, str] = ADDED_FIELDS
) -> None:
    """Append log lines to monthly ``access-logs-yyyy-MM`` tables, using each month's schema.

    Existing data is never rewritten, and previously ingested lines are skipped. Performs one write
    per schema version rather than one per month.
    """
    existing = read_monthly_tables(requests.sparkSession, tables_dir)
    new_requests = requests.join(existing, "request_id", "left_anti")
    lines = materialize(
        _filter_valid_lines(
            parse_log_lines(new_requests, [*TEMPLATE_FIELDS, *added_fields])
        )
    )
    for start, end in pairwise([None, *sorted(set(added_fields.values())), None]):
        excluded_fields = [
            path for path, month in added_fields.items() if month > (start or "")
        ]
        tables = (
            select_paths(lines, excludes=excluded_fields)
            .filter(in_range("month", start=start, below=end))
            .withColumn("table_name", concat(lit(f"{COLLECTION}-"), "month"))
        )
        tables.drop("month").write.mode("append").partitionBy("table_name").parquet(
            tables_dir
        )


def read_monthly_tables(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = f"{COLLECTION}-*",
    added_fields: Mapping[str, str] = ADDED_FIELDS,
) -> DataFrame:
    """Read the union of the monthly tables matching a glob pattern. Missing fields are null."""
    schema = _build_log_schema(spark, [*TEMPLATE_FIELDS, *added_fields], "table_name")
    paths = glob_paths(spark, f"{tables_dir}/table_name={pattern}")
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", tables_dir).parquet(*paths)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest and return the main fields of every stored log line."""
    scratch_dir = scratch_folder(spark)
    requests_dir = table_path(data_dir, "raw_documents")
    table_dir = f"{scratch_dir}/log"
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    query = start_log_ingest(
        spark, requests_dir, table_dir, f"{scratch_dir}/rejects", settings
    )
    query.awaitTermination()
    return read_log_table(spark, table_dir).selectExpr(
        "request_id",
        "event_time",
        "month",
        "url.path AS url_path",
        "url.domain AS url_domain",
        "client.geo.country_name",
        "client.geo.city_name",
        "user_agent.name AS agent_name",
        "user_agent.os.name AS os_name",
    )


def access_log_monthly_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, hits with a query string and distinct countries per monthly table and domain."""
    tables_dir = scratch_folder(spark)
    run_monthly_split(read_collection(spark, data_dir, COLLECTION), tables_dir)
    logs = read_monthly_tables(spark, tables_dir)
    return logs.groupBy("table_name", col("url.domain").alias("url_domain")).agg(
        count("*").alias("hits"),
        count("url.query").alias("hits_with_query"),
        count_distinct("client.geo.country_name").alias("countries"),
    )


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NULL").drop("reason", "body")


def _build_log_schema(
    spark: SparkSession, fields: list[str], partition_col: str
) -> StructType:
    string_cols = dict.fromkeys([*fields, partition_col], lit(None).cast("string"))
    base_table = empty_table(spark, "request_id bigint, event_time timestamp")
    return base_table.select("*", *nest_columns(string_cols)).schema
