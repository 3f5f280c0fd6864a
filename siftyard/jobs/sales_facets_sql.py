"""DuckDB SQL equivalents of the sales facet jobs."""

from siftyard.jobs.shared_sql import has_word

_SALES_CTE = """
WITH sale AS (
    SELECT *, if(isfinite(total_amount), total_amount, NULL) AS amount,
           date_trunc('month', purchased_at AT TIME ZONE 'UTC')::DATE AS month_start,
           floor(amount / 25)::BIGINT * 25 AS bucket_start
    FROM shop_orders
)"""
_AMOUNT_AGGREGATES = """min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount,
              coalesce(sum(amount), 0) AS sum_amount"""


def _build_bucket_query(label_column: str, conditions: dict[str, str]) -> str:
    return _SALES_CTE + " UNION ALL ".join(f"""
        SELECT '{name}' AS {label_column}, count(*) AS doc_count, count(amount) AS value_count, {_AMOUNT_AGGREGATES}
        FROM sale WHERE {condition}""" for name, condition in conditions.items())


ORDER_AMOUNT_METRICS = _build_bucket_query(
    "scope",
    {
        "all": "true",
        "expensive": "amount >= 100",
        "low_value": "amount < 50",
        "no_status": "status IS NULL",
    },
)

ORDER_RANGE_BUCKETS = _build_bucket_query(
    "bucket",
    {
        "under_50": "amount < 50",
        "50_to_100": "amount >= 50 AND amount < 100",
        "from_100": "amount >= 100",
        "first_half": "month_start BETWEEN '2016-01-01' AND '2016-06-01'",
        "second_half": "month_start BETWEEN '2016-07-01' AND '2016-12-01'",
    },
)

ORDER_STATUS_FACET = f"""{_SALES_CTE}
SELECT 'top' AS request, row_number() OVER (ORDER BY count(*) DESC, status)::INT AS rank, status,
       count(*) AS doc_count
FROM sale WHERE status IS NOT NULL GROUP BY status QUALIFY rank <= 10
UNION ALL
SELECT 'labelled', row_number() OVER (ORDER BY label)::INT AS rank, label,
       count(*) FILTER (amount >= 100)
FROM (SELECT coalesce(status, 'N/A') AS label, amount FROM sale) GROUP BY label QUALIFY rank <= 20
"""

ORDER_STATUS_STATS = f"""{_SALES_CTE}
SELECT status, row_number() OVER (ORDER BY count(*) DESC, status)::INT AS rank,
       count(*) AS doc_count, {_AMOUNT_AGGREGATES}
FROM sale WHERE status IS NOT NULL AND amount >= 100 GROUP BY status QUALIFY rank <= 10
"""

ORDER_AMOUNT_HISTOGRAM = f"""{_SALES_CTE},
expensive AS (SELECT * FROM sale WHERE amount >= 100)
SELECT 'non_empty' AS request, bucket_start, count(*) AS doc_count
FROM sale WHERE amount IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'filled', bucket_start, count(amount)
FROM (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), 25)) AS bucket_start
      FROM sale)
LEFT JOIN sale USING (bucket_start) GROUP BY ALL
UNION ALL
SELECT 'padded', bucket_start, count(amount)
FROM (SELECT unnest(generate_series(0, greatest(max(bucket_start), 500), 25)) AS bucket_start
      FROM expensive)
LEFT JOIN expensive USING (bucket_start) GROUP BY ALL
"""

ORDER_MONTHLY_HISTOGRAM = f"""{_SALES_CTE}
SELECT month_start, count(order_id) AS doc_count
FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
             AS month_start
      FROM sale)
LEFT JOIN sale USING (month_start) GROUP BY ALL
"""

ORDER_LINE_METRICS = """
SELECT line.product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       min(line.amount) FILTER (isfinite(line.amount)) AS min_amount,
       sum(line.amount) FILTER (isfinite(line.amount)) AS sum_amount,
       sum(line.quantity)::BIGINT AS total_quantity
FROM (SELECT order_id, unnest(lines) AS line FROM shop_orders) WHERE line IS NOT NULL GROUP BY ALL
"""

EXACT_DISTINCT_SALESMEN = """
SELECT if(grouping(sales_channel) = 1, 'all', 'channel') AS scope, sales_channel,
       count(*) AS order_count, count(DISTINCT salesman.id) AS salesmen
FROM shop_orders GROUP BY ROLLUP (sales_channel)
"""

RECIPE_NAMED_BUCKETS = " UNION ALL ".join(f"""
    SELECT '{word}' AS bucket, count(*) AS doc_count,
           coalesce(sum(len(votes)), 0)::BIGINT AS rating_count,
           sum(list_sum(votes)) / rating_count AS avg_rating
    FROM (SELECT title, [x::DOUBLE FOR x IN ratings IF isfinite(x)] AS votes FROM recipes)
    WHERE {has_word("title", word)}""" for word in ("pasta", "spaghetti"))
