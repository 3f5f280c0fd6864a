"""DuckDB SQL equivalents of the staff reports."""

from siftyard.jobs.shared_sql import days_until_2025


def _rounded_mean(expr: str, decimals: int) -> str:
    """Build SQL for the mean of an integer expression, rounded half up using exact arithmetic."""
    total = f"sum({expr})"
    count = f"count({expr})"
    scale = 10**decimals
    return f"sign({total}) * ((2 * abs({total}) * {scale} + {count}) // (2 * {count})) / {scale}"


_IS_HIGH_PERFORMER = (
    "coalesce(last_rating IN ('Exceptional', 'Exceeds Expectations'), false)"
)

SALARY_TILES = """
SELECT *, ntile(4) OVER (ORDER BY salary NULLS FIRST, record_id)::INT AS salary_tile
FROM employee_records
"""

SALARY_BY_DEPARTMENT_LEVEL = f"""
SELECT department, experience_level, count(salary) AS salary_count,
       {_rounded_mean("salary", 2)} AS mean_salary, round(stddev_samp(salary), 2) AS std_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM employee_records GROUP BY ALL
"""

RETENTION_BY_DEPARTMENT = f"""
SELECT department, {_rounded_mean("days", 2)} AS mean_tenure_days, min(days) AS min_tenure_days,
       max(days) AS max_tenure_days, count(*) AS employee_count,
       {_rounded_mean("salary", 2)} AS mean_salary
FROM (SELECT *, {days_until_2025("join_date")} AS days FROM employee_records) GROUP BY ALL
"""

PERFORMANCE_BY_SALARY_TILE = f"""
SELECT department, salary_tile, {_rounded_mean(f"{_IS_HIGH_PERFORMER}::INT", 3)} AS high_performer_ratio,
       {_rounded_mean("projects_completed", 2)} AS avg_projects,
       sum(projects_completed)::BIGINT AS total_projects,
       {_rounded_mean("(remote_work_eligible IS TRUE)::INT", 3)} AS remote_work_ratio,
       {_rounded_mean("(bonus_eligible IS TRUE)::INT", 3)} AS bonus_eligible_ratio
FROM ({SALARY_TILES}) GROUP BY ALL
"""

PERFORMANCE_BY_SALARY_QUARTILE = f"""
WITH tiered AS (
    SELECT *, quantile_cont(salary, [0.25, 0.5, 0.75]) OVER () AS edges,
           CASE WHEN salary <= edges[1] THEN 'Q1' WHEN salary <= edges[2] THEN 'Q2'
                WHEN salary <= edges[3] THEN 'Q3' WHEN salary > edges[3] THEN 'Q4'
           END AS salary_tier,
           {_IS_HIGH_PERFORMER}::INT AS high
    FROM employee_records
), grid AS (
    SELECT department, unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS salary_tier
    FROM (SELECT DISTINCT department FROM employee_records WHERE department IS NOT NULL)
)
SELECT department, salary_tier, {_rounded_mean("high", 3)} AS high_performer_ratio,
       {_rounded_mean("projects_completed", 3)} AS avg_projects,
       coalesce(sum(projects_completed), 0)::BIGINT AS total_projects,
       {_rounded_mean("remote_work_eligible::INT", 3)} AS remote_work_ratio,
       {_rounded_mean("bonus_eligible::INT", 3)} AS bonus_eligible_ratio
FROM grid LEFT JOIN tiered USING (department, salary_tier) GROUP BY ALL
"""

COMPENSATION_BY_LOCATION = f"""
SELECT country, office, {_rounded_mean("salary", 2)} AS mean_salary,
       round(stddev_samp(salary), 2) AS std_salary, count(*) AS employee_count,
       {_rounded_mean("stock_options", 2)} AS mean_stock_options,
       sum(stock_options)::BIGINT AS total_stock_options,
       {_rounded_mean("(bonus_eligible IS TRUE)::INT", 3)} AS bonus_eligible_ratio
FROM employee_records GROUP BY ALL
"""

TOP_PERFORMERS_BY_DEPARTMENT = f"""
SELECT department, count(*) AS employee_count, {_rounded_mean("salary", 2)} AS mean_salary,
       max(salary) AS max_salary, {_rounded_mean("projects_completed", 2)} AS mean_projects,
       sum(projects_completed)::BIGINT AS total_projects
FROM (
    SELECT * FROM employee_records
    QUALIFY dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) <= 10
) WHERE {_IS_HIGH_PERFORMER} GROUP BY ALL
"""
