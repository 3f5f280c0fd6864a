"""Batch reports on the employee export.

Grouping keys are matched exactly and nulls form their own group. Rows are not deduplicated. Mean,
sum, min and max ignore nulls. Means are rounded half up to 2 decimals and ratios to 3.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from siftyard.functions.columns import ColumnOrName
from siftyard.functions.dates import days_until
from siftyard.functions.numbers import share
from siftyard.operators.quantiles import add_ntile, quantile_bins
from siftyard.operators.ranking import top_per_group
from siftyard.plans.concurrency import run_in_parallel
from siftyard.plans.evaluation import union_all
from siftyard.plans.scratch import materialize
from siftyard.sources.csv_files import read_csv, write_csv
from siftyard.sources.tables import SCHEMAS, read_table

AS_OF = date(2025, 1, 1)
ADULT_AGE_THRESHOLD = 18
SALARY_TIERS = 4
TOP_SALARY_COUNT = 10
# Ratings that qualify an employee as a high performer.
HIGH_RATINGS = ("Exceptional", "Exceeds Expectations")

_PERFORMANCE_FIELDS = [
    "department",
    "salary",
    "last_rating",
    "projects_completed",
    "remote_work_eligible",
    "bonus_eligible",
]
_REPORTED_FIELDS = [
    *_PERFORMANCE_FIELDS,
    "record_id",
    "experience_level",
    "stock_options",
    "country",
    "office",
    "join_date",
]


def salary_report(employees: DataFrame) -> DataFrame:
    """Compute salary count, mean, sample stddev, min and max by department and experience level."""
    return employees.groupBy("department", "experience_level").agg(
        count("salary").alias("salary_count"),
        _rounded_mean("salary").alias("mean_salary"),
        F.round(stddev_samp("salary"), 2).alias("std_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def retention_report(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute tenure, headcount and mean salary by department. Invalid dates give null tenure."""
    tenure_df = employees.withColumn("tenure_days", days_until(as_of, "join_date"))
    return tenure_df.groupBy("department").agg(
        _rounded_mean("tenure_days").alias("mean_tenure_days"),
        F.min("tenure_days").alias("min_tenure_days"),
        F.max("tenure_days").alias("max_tenure_days"),
        count("*").alias("employee_count"),
        _rounded_mean("salary").alias("mean_salary"),
    )


def salary_tile_report(employees: DataFrame) -> DataFrame:
    """Compute performance metrics by department and company-wide, equal-count salary ntile."""
    performance_df = employees.select("record_id", *_PERFORMANCE_FIELDS)
    binned_df = add_ntile(
        performance_df, "salary_tile", ["salary", "record_id"], SALARY_TIERS
    )
    return binned_df.groupBy("department", "salary_tile").agg(
        count("*").alias("employee_count"),
        F.round(share(_is_high_performer()), 3).alias("high_performer_ratio"),
        _rounded_mean("projects_completed").alias("avg_projects"),
        F.sum("projects_completed").alias("total_projects"),
        F.round(share("remote_work_eligible"), 3).alias("remote_work_ratio"),
        F.round(share("bonus_eligible"), 3).alias("bonus_eligible_ratio"),
    )


def salary_quartile_report(employees: DataFrame) -> DataFrame:
    """Compute performance metrics by department and salary quartile. Equal salaries share a tier.

    Every non-null department gets all four tiers, including empty ones. Eligibility ratios
    exclude rows where the flag is null.
    """
    binned_df = employees.withColumn(
        "tier", quantile_bins(employees, "salary", SALARY_TIERS)
    )
    metrics = struct(
        F.round(share(_is_high_performer()), 3).alias("high_performer_ratio"),
        _rounded_mean("projects_completed", 3).alias("avg_projects"),
        F.sum("projects_completed").alias("total_projects"),
        _rounded_mean(col("remote_work_eligible").cast("int"), 3).alias(
            "remote_work_ratio"
        ),
        _rounded_mean(col("bonus_eligible").cast("int"), 3).alias(
            "bonus_eligible_ratio"
        ),
    )
    by_department = (
        binned_df.filter(col("department").isNotNull())
        # Placeholder tier 0 retains departments whose salaries are all null.
        .groupBy("department", coalesce("tier", lit(0)).alias("tier"))
        .agg(metrics.alias("measures"))
        .groupBy("department")
        .agg(
            map_from_entries(collect_list(struct("tier", "measures"))).alias("by_tier")
        )
    )
    return (
        by_department.withColumn("tier", explode(sequence(lit(1), lit(SALARY_TIERS))))
        .withColumn("measures", try_element_at("by_tier", "tier"))
        .select(
            "department",
            format_string("Q%d", "tier").alias("salary_tier"),
            "measures.*",
        )
        .fillna({"total_projects": 0})
    )


def location_report(employees: DataFrame) -> DataFrame:
    """Aggregate salary, headcount, stock options and bonus eligibility by country and office."""
    return employees.groupBy("country", "office").agg(
        _rounded_mean("salary").alias("mean_salary"),
        F.round(stddev_samp("salary"), 2).alias("std_salary"),
        count("*").alias("employee_count"),
        _rounded_mean("stock_options").alias("mean_stock_options"),
        F.sum("stock_options").alias("total_stock_options"),
        F.round(share("bonus_eligible"), 3).alias("bonus_eligible_ratio"),
    )


def top_performer_report(employees: DataFrame) -> DataFrame:
    """Summarize high performers who earn one of their department's top 10 distinct salaries.

    Salaries are ranked across all employees before filtering by rating. Rows are pre-aggregated
    by department and salary, which avoids sorting all of a department's employees.
    """
    projects = when(_is_high_performer(), col("projects_completed"))
    by_salary = employees.groupBy("department", "salary").agg(
        count_if(_is_high_performer()).alias("people"),
        F.sum(projects).alias("projects"),
        count(projects).alias("people_with_projects"),
    )
    top_salaries = top_per_group(
        by_salary, ["department"], [desc("salary")], TOP_SALARY_COUNT
    )
    salary = col("salary")
    headcount = col("people")
    mean_salary = F.sum(salary.cast("double") * headcount) / F.sum(
        when(salary.isNotNull(), headcount)
    )
    mean_projects = try_divide(F.sum("projects"), F.sum("people_with_projects"))
    return (
        top_salaries.filter(headcount > 0)
        .groupBy("department")
        .agg(
            F.sum(headcount).alias("employee_count"),
            F.round(mean_salary, 2).alias("mean_salary"),
            F.max(salary).alias("max_salary"),
            F.round(mean_projects, 2).alias("mean_projects"),
            F.sum("projects").alias("total_projects"),
        )
    )


def run_report_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    multiline: bool | None = None,
) -> DataFrame:
    """Read the employee CSV files and write the five staff reports, one CSV directory each.

    Reruns overwrite the reports. Returns the headcount for each output row as
    ``(report, group_1, group_2, headcount)``, for reconciling the run against its input.
    """
    raw_df = read_csv(
        spark, input_dir, SCHEMAS["employee_records"], multiline=multiline
    )
    employees = materialize(raw_df.select(_REPORTED_FIELDS))
    # Report name -> (report function, number of grouping columns, headcount column).
    reports = {
        "dept_exp_salary": (salary_report, 2, "salary_count"),
        "retention_analysis": (
            partial(retention_report, as_of=as_of),
            1,
            "employee_count",
        ),
        "performance_metrics": (salary_tile_report, 2, "employee_count"),
        "location_comp": (location_report, 2, "employee_count"),
        "top_performers": (top_performer_report, 1, "employee_count"),
    }

    def write_report(name: str) -> DataFrame:
        build_report, num_group_columns, headcount_column = reports[name]
        report_df = write_csv(
            build_report(employees), f"{output_dir}/{name}", mode="overwrite"
        )
        group_columns = enumerate(report_df.columns[:num_group_columns], 1)
        return report_df.select(
            lit(name).alias("report"),
            *(
                col(column).cast("string").alias(f"group_{i}")
                for i, column in group_columns
            ),
            col(headcount_column).alias("headcount"),
        )

    return union_all(run_in_parallel(spark, write_report, reports))


def run_adult_count(
    spark: SparkSession, input_dir: str, output_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Count people over 18 by gender, reading CSV with a header and writing headerless CSV.

    Overwrites the output directory.
    """
    people = read_csv(spark, input_dir, multiline=multiline)
    counts = (
        people.filter(col("age").try_cast("double") > ADULT_AGE_THRESHOLD)
        .groupBy(col("gender").cast("string").alias("gender"))
        .agg(count("*").alias("people"))
    )
    return write_csv(counts, output_dir, header=False, mode="overwrite")


def salary_by_department_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics by department and experience level."""
    return salary_report(read_table(spark, data_dir, "employee_records"))


def retention_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenure, headcount and mean salary by department as of 2025-01-01."""
    return retention_report(read_table(spark, data_dir, "employee_records"), AS_OF)


def performance_by_salary_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by department and equal-count salary ntile."""
    report_df = salary_tile_report(read_table(spark, data_dir, "employee_records"))
    return report_df.drop("employee_count")


def performance_by_salary_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by department and salary quartile."""
    return salary_quartile_report(read_table(spark, data_dir, "employee_records"))


def compensation_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary, stock option and bonus eligibility metrics by country and office."""
    return location_report(read_table(spark, data_dir, "employee_records"))


def top_performers_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the high performers among each department's top earners."""
    return top_performer_report(read_table(spark, data_dir, "employee_records"))


def _is_high_performer() -> Column:
    return col("last_rating").isin(*HIGH_RATINGS)


def _rounded_mean(column: ColumnOrName, decimals: int = 2) -> Column:
    return F.round(avg(column), decimals)
