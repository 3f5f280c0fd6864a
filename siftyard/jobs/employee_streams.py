"""Streaming jobs for the employee topic, whose messages are JSON envelopes of records.

Redelivered records are not deduplicated. Grouping keys are compared exactly, null keys form their
own group, and values are not rounded. Final results are independent of arrival order, batching
and restarts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from siftyard.functions.columns import alias_columns
from siftyard.functions.dates import days_until
from siftyard.functions.numbers import percentage
from siftyard.jobs.staff_reports import AS_OF
from siftyard.operators.changes import latest_per_key
from siftyard.operators.ordering import add_row_number
from siftyard.plans.concurrency import run_in_parallel
from siftyard.plans.scratch import scratch_folder
from siftyard.sources.tables import SCHEMAS, read_table, read_text_table, table_path
from siftyard.streaming.backlog import run_append_stream, run_aggregation_stream
from siftyard.streaming.envelopes import (
    RECORD_COLUMNS,
    pack_envelopes,
    unpack_envelopes,
)
from siftyard.streaming.merged_table import MergedTable
from siftyard.streaming.runner import (
    StreamSettings,
    append_batch,
    append_to_table,
    for_each_batch,
    persisted,
    publish_aggregates,
    read_output,
)
from siftyard.streaming.topics import FolderTopic, Topic

HIGH_SALARY_THRESHOLD = 100_000

_SUMMARY_TOTALS_SCHEMA = """
    total_records bigint, salary_count bigint, total_salary bigint, remote_count bigint,
    bonus_count bigint"""
_CURRENT_SCHEMA = (
    f"{SCHEMAS['employee_records']}, origin string, message_id bigint, record_no int"
)


@dataclass(frozen=True)
class Analysis:
    """A grouped aggregation that can run on a single micro-batch or an entire stream."""

    groups: Sequence[str]
    measured: Sequence[str]
    measures: Callable[[], dict[str, Column]]
    ranked_by: str | None = None

    def of_batch(self, records: DataFrame) -> DataFrame:
        """Aggregate a batch of records and rank the result if ``ranked_by`` is set."""
        return self.ranked(self._totals(records))

    def of_envelopes(self, messages: DataFrame) -> DataFrame:
        """Aggregate a stream of messages, parsing only the required columns."""
        return self._totals(unpack_envelopes(messages, [*self.groups, *self.measured]))

    def ranked(self, report: DataFrame) -> DataFrame:
        """Add a ``rank`` column in descending order of ``ranked_by``, if it is set."""
        if self.ranked_by is None:
            return report
        order_by = [desc_nulls_last(self.ranked_by), *map(asc_nulls_last, self.groups)]
        return add_row_number(report, "rank", order_by).withColumn(
            "rank", col("rank").cast("int")
        )

    def _totals(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.groups).agg(*alias_columns(self.measures()))


ANALYSES = {
    "salary_by_role": Analysis(
        ["department", "position"],
        ["salary"],
        lambda: {
            "avg_salary": avg("salary"),
            "employee_count": count("*"),
            "max_salary": F.max("salary"),
            "min_salary": F.min("salary"),
        },
        ranked_by="avg_salary",
    ),
    "remote_share": Analysis(
        ["country", "office"],
        ["remote_work_eligible"],
        lambda: {
            "total_employees": count("*"),
            "remote_eligible_count": count_if("remote_work_eligible"),
            "remote_eligible_percentage": percentage("remote_work_eligible"),
        },
        ranked_by="total_employees",
    ),
    "rating_breakdown": Analysis(
        ["department", "experience_level", "last_rating"],
        ["projects_completed", "salary"],
        lambda: {
            "employee_count": count("*"),
            "avg_projects_completed": avg("projects_completed"),
            "avg_salary": avg("salary"),
        },
    ),
    "compensation_mix": Analysis(
        ["department", "experience_level"],
        ["salary", "bonus_eligible", "stock_options"],
        lambda: {
            "avg_salary": avg("salary"),
            "bonus_eligible_count": count_if("bonus_eligible"),
            "avg_stock_options": avg("stock_options"),
            "min_salary": F.min("salary"),
            "max_salary": F.max("salary"),
        },
    ),
    "department_stats": Analysis(
        ["department"],
        ["salary"],
        lambda: {
            "employee_count": count("*"),
            "total_salary": F.sum("salary"),
            "avg_salary": avg("salary"),
            "min_salary": F.min("salary"),
            "max_salary": F.max("salary"),
        },
    ),
    "status_distribution": Analysis(
        ["employment_status"], [], lambda: {"employee_count": count("*")}
    ),
}
PER_BATCH_ANALYSES = (
    "salary_by_role",
    "remote_share",
    "rating_breakdown",
    "compensation_mix",
)
_TENURE_COLUMNS = "department position experience_level last_rating salary join_date last_promotion_date".split()


def tenure_listing(records: DataFrame, as_of: date) -> DataFrame:
    """Compute days since each record's join date and last promotion; null for invalid dates."""
    return records.select(
        "message_id",
        "record_no",
        "department",
        "position",
        "experience_level",
        days_until(as_of, "join_date").alias("tenure_days"),
        days_until(as_of, "last_promotion_date").alias("days_since_last_promotion"),
        "last_rating",
        "salary",
    )


def rank_by_tenure(tenure_df: DataFrame) -> DataFrame:
    """Add ``tenure_rank``: 1 plus the number of rows with longer tenure, or null if tenure is null.

    Ranks are derived from per-day counts to avoid sorting or shuffling the records. Four-digit
    years bound the size of the window and the broadcast, at one small row per calendar day.
    """
    window = Window.orderBy(desc("tenure_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(window), lit(0)) + 1
    tenure_counts = (
        tenure_df.filter(col("tenure_days").isNotNull()).groupBy("tenure_days").count()
    )
    ranks = tenure_counts.select("tenure_days", rank.alias("tenure_rank"))
    ranked_df = tenure_df.join(broadcast(ranks), "tenure_days", "left")
    return ranked_df.select(*tenure_df.columns, "tenure_rank")


def batch_summary(records: DataFrame) -> DataFrame:
    """Return one row of summary metrics, plus the totals needed to combine batches."""
    totals = records.agg(
        count("*").alias("total_records"),
        count("salary").alias("salary_count"),
        F.sum("salary").alias("total_salary"),
        count_if("remote_work_eligible").alias("remote_count"),
        count_if("bonus_eligible").alias("bonus_count"),
    )
    return totals.withColumns(_summary_metrics())


def read_overall_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Aggregate the batch summaries written by ``start_microbatch_reports`` into one row."""
    summaries = read_output(spark, f"{output_dir}/summary", _SUMMARY_TOTALS_SCHEMA)
    sums = {name: coalesce(F.sum(name), lit(0)) for name in summaries.columns}
    return summaries.agg(*alias_columns(sums)).select(
        "total_records", *alias_columns(_summary_metrics())
    )


def flat_records(messages: DataFrame) -> DataFrame:
    """Flatten messages to one row per record, including message and envelope IDs and timestamps."""
    records = unpack_envelopes(messages).drop("record_count")
    return records.withColumnRenamed("timestamp", "record_timestamp")


def high_earners(
    messages: DataFrame, threshold: int = HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return records with a salary above the threshold."""
    columns = ["employee_id", "name", "department", "salary"]
    records = unpack_envelopes(messages, columns).filter(col("salary") > threshold)
    return records.select("message_id", "record_no", *columns)


def get_current_employees_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """Return the table that holds the latest record for each employee.

    Unparseable timestamps sort as oldest. Ties are broken by preferring the stream over the export,
    then by the highest ``message_id``, ``record_no`` and ``record_id``, in that order.
    """
    timestamp = col("timestamp")
    millis = when(
        timestamp.rlike(r"\A-?[0-9]+\z"), timestamp.try_cast("decimal(38, 0)")
    )
    order_by = [millis, "message_id", "record_no", "record_id"]
    return MergedTable(
        spark,
        table_dir,
        _CURRENT_SCHEMA,
        lambda df: latest_per_key(df, ["employee_id"], order_by),
    )


def run_envelope_publish(employees: DataFrame, sink: Topic) -> None:
    """Publish the employee table as envelopes of up to 1,000 nested records."""
    sink.publish(pack_envelopes(employees))


def start_microbatch_reports(
    spark: SparkSession,
    source: Topic,
    output_dir: str,
    as_of: date,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write five analyses and a summary, computed independently for each micro-batch.

    Each output is written to its own table under ``output_dir``, partitioned by ``batch_no``.
    Batches with no parseable records are skipped.
    """
    analyses = {name: ANALYSES[name] for name in PER_BATCH_ANALYSES}
    columns = {
        name for spec in analyses.values() for name in (*spec.groups, *spec.measured)
    }
    transforms = {name: analysis.of_batch for name, analysis in analyses.items()}
    transforms["tenure_listing"] = lambda records: rank_by_tenure(
        tenure_listing(records, as_of)
    )
    transforms["summary"] = batch_summary

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        records = unpack_envelopes(batch_df, sorted({*columns, *_TENURE_COLUMNS}))

        def write_report(name: str) -> None:
            append_batch(transforms[name](records), f"{output_dir}/{name}", batch_no)

        with persisted(records):
            if records.count() > 0:
                run_in_parallel(batch_df.sparkSession, write_report, transforms)

    return for_each_batch(source.subscribe(spark, settings), process_batch, settings)


def start_running_analysis(
    spark: SparkSession,
    source: Topic,
    analysis: str,
    output_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Run the named analysis as a streaming aggregation, publishing after each micro-batch."""
    if analysis not in ANALYSES:
        raise ValueError(
            f"there is no analysis {analysis!r}, only {', '.join(ANALYSES)}"
        )
    aggregates = ANALYSES[analysis].of_envelopes(source.subscribe(spark, settings))
    return publish_aggregates(aggregates, output_dir, settings)


def start_unpacking(
    spark: SparkSession, source: Topic, table_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append every streamed employee record to a flat table."""
    return append_to_table(
        flat_records(source.subscribe(spark, settings)), table_dir, settings
    )


def start_high_earners(
    spark: SparkSession,
    source: Topic,
    table_dir: str,
    settings: StreamSettings,
    threshold: int = HIGH_SALARY_THRESHOLD,
) -> StreamingQuery:
    """Append the streamed records with a salary above the threshold to a table."""
    high_earners_df = high_earners(source.subscribe(spark, settings), threshold)
    return append_to_table(high_earners_df, table_dir, settings)


def start_employee_upsert(
    spark: SparkSession,
    export: DataFrame,
    source: Topic,
    table_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Seed the table from the export, then upsert streamed records by ``employee_id``."""
    has_employee_id = col("employee_id").isNotNull()
    table = get_current_employees_table(spark, table_dir)
    table.initialise(
        export.filter(has_employee_id).selectExpr(
            *RECORD_COLUMNS,
            "'export' origin",
            "bigint(null) message_id",
            "int(null) record_no",
        )
    )
    records = unpack_envelopes(source.subscribe(spark, settings)).filter(
        has_employee_id
    )
    changes = records.selectExpr(
        *RECORD_COLUMNS, "'stream' origin", "message_id", "record_no"
    )
    return for_each_batch(changes, table.merge, settings)


def employee_envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employee table and return the records read back from the topic."""
    topic = FolderTopic(scratch_folder(spark))
    run_envelope_publish(read_text_table(spark, data_dir, "employee_records"), topic)
    columns = [
        "record_id",
        "employee_id",
        "name",
        "salary",
        "office",
        "join_date",
        "last_rating",
    ]
    return unpack_envelopes(topic.read(spark), columns).select(
        "batch_id", "record_count", *columns
    )


def stream_microbatch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports for every micro-batch and return the combined summary."""
    output_dir = scratch_folder(spark)
    settings = StreamSettings(scratch_folder(spark))
    query = start_microbatch_reports(
        spark, _get_envelope_topic(data_dir), output_dir, AS_OF, settings
    )
    query.awaitTermination()
    return read_overall_summary(spark, output_dir)


def stream_unpack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed records as a flat table."""
    return run_append_stream(spark, _get_envelope_topic(data_dir), flat_records)


def stream_salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by department and position, ranked by average salary."""
    return _compute_final_totals(spark, data_dir, "salary_by_role")


def stream_remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate remote-work eligibility by country and office, ranked by headcount."""
    return _compute_final_totals(spark, data_dir, "remote_share")


def stream_rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount, projects and salary by department, experience level and rating."""
    return _compute_final_totals(spark, data_dir, "rating_breakdown")


def stream_compensation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salary, bonus eligibility and stock options by department and experience level."""
    return _compute_final_totals(spark, data_dir, "compensation_mix")


def stream_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the running salary statistics per department."""
    return _compute_final_totals(spark, data_dir, "department_stats")


def stream_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the running count per employment status."""
    return _compute_final_totals(spark, data_dir, "status_distribution")


def stream_tenure_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tenure as of the start of 2025, ranked across the entire stream."""

    def compute_tenure(messages: DataFrame) -> DataFrame:
        return tenure_listing(unpack_envelopes(messages, _TENURE_COLUMNS), AS_OF)

    return rank_by_tenure(
        run_append_stream(spark, _get_envelope_topic(data_dir), compute_tenure)
    )


def stream_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed records with a salary above 100,000."""
    return run_append_stream(spark, _get_envelope_topic(data_dir), high_earners)


def stream_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest record after upserting the stream into the exported data."""
    table_dir = scratch_folder(spark)
    settings = StreamSettings(scratch_folder(spark))
    export = read_table(spark, data_dir, "employee_records")
    query = start_employee_upsert(
        spark, export, _get_envelope_topic(data_dir), table_dir, settings
    )
    query.awaitTermination()
    latest_df = get_current_employees_table(spark, table_dir).read()
    return latest_df.select(
        "employee_id", "record_id", "department", "position", "salary", "origin"
    )


def _summary_metrics() -> dict[str, Column]:
    return {
        "avg_salary": try_divide("total_salary", "salary_count"),
        "remote_percentage": try_divide(col("remote_count") * 100, "total_records"),
        "bonus_percentage": try_divide(col("bonus_count") * 100, "total_records"),
    }


def _get_envelope_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "employee_envelopes"))


def _compute_final_totals(
    spark: SparkSession, data_dir: str, analysis_name: str
) -> DataFrame:
    analysis = ANALYSES[analysis_name]
    return analysis.ranked(
        run_aggregation_stream(
            spark, _get_envelope_topic(data_dir), analysis.of_envelopes
        )
    )
