"""DuckDB SQL equivalent of the feedback report."""

from siftyard.jobs.shared_sql import valid_messages

VALID_ENTRIES = f"""
SELECT message_id, query, response, feedback
FROM ({valid_messages("feedback", "query", "response", "feedback")})
"""

_PREDICTION_PATTERN = r"\{''label'': ''([^'']*)'', ''score'': ([-+.0-9eE]+)\}"

FEEDBACK_BY_SENTIMENT = rf"""
WITH parsed AS (
    SELECT feedback,
           CASE WHEN regexp_full_match(response, '\[\[{_PREDICTION_PATTERN}(, {_PREDICTION_PATTERN})*\]\]')
                THEN response END AS readable,
           regexp_extract_all(readable, '{_PREDICTION_PATTERN}', 1) AS labels,
           regexp_extract_all(readable, '{_PREDICTION_PATTERN}', 2)::DOUBLE[] AS scores
    FROM ({VALID_ENTRIES})
)
SELECT labels[list_position(scores, list_max(scores))] AS top_label, count(*) AS entries,
       count(*) FILTER (feedback = 'Good') AS good, count(*) FILTER (feedback = 'Bad') AS bad,
       good / nullif(good + bad, 0) AS good_share, avg(list_max(scores)) AS mean_top_score
FROM parsed GROUP BY top_label
"""
