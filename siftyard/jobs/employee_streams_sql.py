"""DuckDB SQL equivalents of the employee streaming jobs' final results."""

from siftyard.jobs.shared_sql import (
    days_until_2025,
    json_object,
    json_typed,
    json_integer,
)


def _json_text_columns(parent: str, fields: str) -> str:
    return ", ".join(
        f"r ->> '$.{parent}.{field}' AS \"{field}\"" for field in fields.split()
    )


def _json_boolean(path: str) -> str:
    return f"({json_typed('r', path, 'BOOLEAN')})::BOOLEAN"


STREAM_UNPACK_ENVELOPES = f"""
WITH envelope AS (
    SELECT *, {json_object("payload")} AS body, json_extract(body, '$.records[*]') AS records,
           body ->> '$.batch_id' AS batch_id,
           {json_integer("body", "batch_timestamp")} AS batch_timestamp
    FROM employee_envelopes
), record AS (
    SELECT message_id, generate_subscripts(records, 1)::INT - 1 AS record_no, sent_at, batch_id,
           batch_timestamp, unnest(records) AS r
    FROM envelope
)
SELECT * EXCLUDE (r), {_json_text_columns("metadata", "record_id")},
       r ->> '$.metadata.timestamp' AS record_timestamp,
       {_json_text_columns("metadata", "version data_center")}, r ->> '$.employee.id' AS employee_id,
       {_json_text_columns("employee", "name email phone department position")},
       {_json_text_columns("employee", "experience_level employment_status")},
       {json_integer("r", "compensation.salary", "INT")} AS salary,
       {_json_boolean("compensation.bonus_eligible")} AS bonus_eligible,
       {json_integer("r", "compensation.stock_options", "INT")} AS stock_options,
       {_json_text_columns("location", "office timezone country")},
       {_json_boolean("location.remote_work_eligible")} AS remote_work_eligible,
       {_json_text_columns("dates", "join_date last_promotion_date last_review_date")},
       {_json_text_columns("performance", "last_rating rating_date")},
       {json_integer("r", "performance.projects_completed", "INT")} AS projects_completed
FROM record
"""
_RECORDS = f"({STREAM_UNPACK_ENVELOPES})"

STREAM_MICROBATCH_REPORTS = f"""
SELECT count(*) AS total_records, avg(salary) AS avg_salary,
       100 * avg((remote_work_eligible IS TRUE)::INT) AS remote_percentage,
       100 * avg((bonus_eligible IS TRUE)::INT) AS bonus_percentage
FROM {_RECORDS}
"""

STREAM_SALARY_BY_ROLE = f"""
SELECT department, position, avg(salary) AS avg_salary, count(*) AS employee_count,
       max(salary) AS max_salary, min(salary) AS min_salary,
       row_number() OVER (ORDER BY avg(salary) DESC, department, position)::INT AS rank
FROM {_RECORDS} GROUP BY department, position
"""

STREAM_REMOTE_SHARE = f"""
SELECT country, office, count(*) AS total_employees,
       count(*) FILTER (remote_work_eligible) AS remote_eligible_count,
       100 * remote_eligible_count / total_employees AS remote_eligible_percentage,
       row_number() OVER (ORDER BY count(*) DESC, country, office)::INT AS rank
FROM {_RECORDS} GROUP BY country, office
"""

STREAM_RATING_BREAKDOWN = f"""
SELECT department, experience_level, last_rating, count(*) AS employee_count,
       avg(projects_completed) AS avg_projects_completed, avg(salary) AS avg_salary
FROM {_RECORDS} GROUP BY ALL
"""

STREAM_COMPENSATION_MIX = f"""
SELECT department, experience_level, avg(salary) AS avg_salary,
       count(*) FILTER (bonus_eligible) AS bonus_eligible_count,
       avg(stock_options) AS avg_stock_options, min(salary) AS min_salary,
       max(salary) AS max_salary
FROM {_RECORDS} GROUP BY ALL
"""

STREAM_TENURE_LISTING = f"""
SELECT *, CASE WHEN tenure_days IS NOT NULL THEN rank() OVER (ORDER BY tenure_days DESC) END
          AS tenure_rank
FROM (
    SELECT message_id, record_no, department, position, experience_level,
           {days_until_2025("join_date")} AS tenure_days,
           {days_until_2025("last_promotion_date")} AS days_since_last_promotion,
           last_rating, salary
    FROM {_RECORDS}
)
"""

STREAM_DEPARTMENT_STATS = f"""
SELECT department, count(*) AS employee_count, sum(salary)::BIGINT AS total_salary,
       avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM {_RECORDS} GROUP BY ALL
"""

STREAM_HIGH_EARNERS = f"""
SELECT message_id, record_no, employee_id, name, department, salary
FROM {_RECORDS} WHERE salary > 100000
"""

STREAM_STATUS_DISTRIBUTION = f"""
SELECT employment_status, count(*) AS employee_count FROM {_RECORDS} GROUP BY ALL
"""

STREAM_EMPLOYEE_UPSERT = f"""
SELECT employee_id, record_id, department, position, salary, origin
FROM (
    SELECT *, "timestamp" AS record_timestamp, 'export' AS origin FROM employee_records
    UNION ALL BY NAME
    SELECT *, 'stream' AS origin FROM {_RECORDS}
)
WHERE employee_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_id
    ORDER BY try_cast(regexp_extract(record_timestamp, '^-?[0-9]+$') AS HUGEINT) DESC,
             origin DESC, message_id DESC, record_no DESC, record_id DESC
)
"""
