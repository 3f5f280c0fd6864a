"""DuckDB reference queries for the catalogue jobs."""

from siftyard.jobs.shared_sql import json_id, json_object, json_integer

_BULK_LINE_PAIRS = rf"""
WITH line AS (
    SELECT *, row_number() OVER file AS place, lead(line) OVER file AS second
    FROM bulk_lines WHERE regexp_matches(line, '[^\s\p{{Z}}]')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
), parsed AS (
    SELECT *, {json_object("line")} AS action, json_keys(action) AS verbs,
           json_extract(action, '$.*')[1] AS spec
    FROM line WHERE place % 2 = 1
)
SELECT *, {json_id("spec", "_id")} AS id, coalesce(spec ->> '$._index', 'products') AS target,
       CASE WHEN second IS NULL THEN 'unpaired'
            WHEN (len(verbs) = 1 AND verbs[1] IN ('index', 'create', 'update', 'delete')
                  AND id IS NOT NULL) IS NOT TRUE THEN 'bad_action'
            WHEN {json_object("second")} IS NULL THEN 'bad_document'
            ELSE 'ok' END AS status
FROM parsed
"""

BULK_FILE_ACTIONS = f"""
SELECT file_name, line_no, (place + 1) // 2 AS action_no, status,
       if(status = 'ok', verbs[1], NULL) AS op, if(status = 'ok', target, NULL) AS target_table,
       if(status = 'ok', id, NULL) AS product_id, if(status = 'ok', second, NULL) AS document
FROM ({_BULK_LINE_PAIRS})
"""

_VERSIONED_UPDATES = f"""
SELECT file_name, line_no, id AS product_id, {json_integer("spec", "if_seq_no")} AS expected, second
FROM ({_BULK_LINE_PAIRS})
WHERE status = 'ok' AND verbs[1] = 'update' AND target = 'products' AND expected IS NOT NULL
"""

VERSIONED_PRODUCT_UPDATES = f"""
WITH versioned AS ({_VERSIONED_UPDATES}), replayed AS (
    SELECT *, list(expected) OVER (
                  PARTITION BY product_id ORDER BY file_name, line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM versioned LEFT JOIN products USING (product_id)
)
SELECT file_name, line_no, product_id,
       CASE WHEN seq_no IS NULL THEN 'missing' WHEN expected = met THEN 'applied'
            ELSE 'conflict' END AS outcome,
       met + (expected = met)::BIGINT AS seq_no_after
FROM (
    SELECT *, list_reduce(list_concat([seq_no], earlier), lambda v, e: v + (v = e)::BIGINT) AS met
    FROM replayed
)
"""

_ORDER_LINES = "(SELECT status, unnest(lines, recursive := true) FROM shop_orders)"

STOCK_SUBTRACT_SOLD = f"""
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
       any_value(in_stock) - quantity_sold AS in_stock
FROM products LEFT JOIN {_ORDER_LINES} USING (product_id) GROUP BY product_id
"""

STOCK_GUARDED_DECREMENT = f"""
SELECT product_id, requests,
       CASE WHEN requests > 0 AND stock < 0 THEN 'deleted'
            WHEN requests > 0 AND stock > 0 THEN 'updated' ELSE 'unchanged' END AS outcome,
       (CASE outcome WHEN 'updated' THEN greatest(stock - requests, 0)
                     WHEN 'unchanged' THEN stock END)::INT AS in_stock
FROM (
    SELECT p.product_id, in_stock AS stock, count(l.product_id) AS requests
    FROM products p LEFT JOIN {_ORDER_LINES} l ON l.product_id = p.product_id GROUP BY ALL
)
"""

VERSIONED_STOCK_UPKEEP = f"""
WITH decremented AS (
    SELECT product_id, outcome = 'deleted' AS deleted, changed.in_stock,
           coalesce(products.in_stock - changed.in_stock, 0)::BIGINT AS decrements,
           if(deleted, NULL, seq_no + decrements) AS seq_no
    FROM ({STOCK_GUARDED_DECREMENT}) changed JOIN products USING (product_id)
), replayed AS (
    SELECT product_id, expected, second,
           expected = list_reduce(list_concat([seq_no], list(expected) OVER (
               PARTITION BY product_id ORDER BY file_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ), lambda v, e: v + (v = e)::BIGINT) AS fits
    FROM ({_VERSIONED_UPDATES}) JOIN decremented USING (product_id) WHERE NOT deleted
), updates AS (
    SELECT product_id, count(*) FILTER (fits) AS applied, count(*) FILTER (NOT fits) AS conflicts,
           arg_max([{json_integer("second", "in_stock", "INT")}], expected)
               FILTER (fits AND json_exists(second, '$.in_stock')) AS stated
    FROM replayed GROUP BY ALL
)
SELECT product_id, deleted, decrements, coalesce(updates.applied, 0) AS applied,
       coalesce(conflicts, 0) AS conflicts, if(stated IS NULL, in_stock, stated[1]) AS in_stock,
       seq_no + coalesce(updates.applied, 0) AS seq_no
FROM decremented LEFT JOIN updates USING (product_id)
"""

STOCK_UPSERT_RETURNS = f"""
WITH returned AS (
    SELECT product_id, count(*) AS requests FROM {_ORDER_LINES}
    WHERE status IN ('cancelled', 'returned') AND product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, name, price, in_stock + coalesce(requests, 0) AS in_stock,
       if(requests IS NULL, 'unchanged', 'updated') AS outcome
FROM products LEFT JOIN returned USING (product_id)
UNION ALL
SELECT product_id, 'Blender', 399, 4 + requests, 'inserted'
FROM returned ANTI JOIN products USING (product_id)
"""

PRODUCTS_CHANGE_BY_QUERY = """
SELECT product_id, name, is_active, in_stock::BIGINT - 1 AS in_stock, seq_no + 1 AS seq_no
FROM products WHERE is_active IS NOT FALSE
"""

PRODUCTS_PATCH_SALES = """
WITH sold AS (
    SELECT product_id, true AS ordered, max(purchased_at) AS last_sold
    FROM (SELECT purchased_at, unnest(lines, recursive := true) FROM shop_orders) GROUP BY ALL
)
SELECT product_id, name, coalesce(ordered, is_active) AS is_active, last_sold
FROM products LEFT JOIN sold USING (product_id)
"""

PRODUCTS_DELETE_RETURNED = f"""
SELECT product_id, name, in_stock::BIGINT AS in_stock
FROM products ANTI JOIN (FROM {_ORDER_LINES} WHERE status = 'returned') USING (product_id)
"""
