"""DuckDB SQL equivalents of the messaging jobs' final results."""

from siftyard.jobs.shared_sql import iso_time, valid_messages

NOTIFICATION_RELAY = f"""
SELECT message_id, message, lower(priority) AS priority,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stamped_at
FROM ({valid_messages("notification-requests", "message", "priority")})
"""

INFERENCE_RESULTS_FEED = f"""
SELECT message_id,
       CASE WHEN {iso_time('"time"')} IS NOT NULL THEN "time"[15:19]
            ELSE 'Invalid ISO time format. Please provide a valid ISO 8601 string.'
       END AS minute_second,
       query, response
FROM ({valid_messages("inference-results", "time", "query", "response")})
"""

TOPIC_THROUGHPUT = """
SELECT topic, n AS total_messages,
       sign(waited) * ((abs(waited) + 5 * n) // (10 * n)) / 100 AS avg_handling_ms,
       ((span + 5000) // 10000) / 100 AS runtime_seconds,
       CASE WHEN span = 0 THEN 0 ELSE n / (span / 1e6) END AS messages_per_second
FROM (
    SELECT topic, count(*) AS n, sum(epoch_us(received_at) - epoch_us(sent_at)) AS waited,
           epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span
    FROM topic_messages GROUP BY topic
)
"""
