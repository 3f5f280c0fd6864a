"""DuckDB reference queries for the access log jobs."""

from siftyard.jobs.shared_sql import documents, iso_time, json_field


def _json_text(path: str) -> str:
    return f"({json_field('doc', path)} ->> '$')"


_VALID_LOG_LINES = f"""
SELECT *, {iso_time("(doc ->> '@timestamp')")} AS event_time,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM ({documents("access-logs")}) WHERE event_time IS NOT NULL
"""

ACCESS_LOG_INGEST = f"""
SELECT request_id, event_time, month, {_json_text("url.path")} AS url_path,
       {_json_text("url.domain")} AS url_domain, {_json_text("client.geo.country_name")} AS country_name,
       {_json_text("client.geo.city_name")} AS city_name, {_json_text("user_agent.name")} AS agent_name,
       {_json_text("user_agent.os.name")} AS os_name
FROM ({_VALID_LOG_LINES})
"""

ACCESS_LOG_MONTHLY_UNION = f"""
SELECT 'access-logs-' || month AS table_name, {_json_text("url.domain")} AS url_domain,
       count(*) AS hits, count({_json_text("url.query")}) FILTER (month >= '2023-02') AS hits_with_query,
       count(DISTINCT {_json_text("client.geo.country_name")}) AS countries
FROM ({_VALID_LOG_LINES}) GROUP BY 1, 2
"""
