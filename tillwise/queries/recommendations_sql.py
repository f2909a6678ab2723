"""DuckDB SQL for the purchase matrix and the best-seller fallback."""

from tillwise.queries.products_sql import ITEM_POPULARITY, PURCHASES

INCREMENTAL_INTERACTIONS = f"""
SELECT customer_id, stock_code, sum(quantity)::BIGINT AS quantity, count(*) AS line_count,
       max(loaded_on) AS last_loaded_on
FROM ({PURCHASES})
GROUP BY customer_id, stock_code
"""

INTERACTION_MATRIX = f"""
SELECT customer_id, stock_code,
       dense_rank() OVER (ORDER BY customer_id) - 1 AS customer_index,
       dense_rank() OVER (ORDER BY stock_code) - 1 AS item_index,
       quantity
FROM ({INCREMENTAL_INTERACTIONS})
"""

COLD_START_RECOMMENDATIONS = f"""
WITH cold AS (
    SELECT split_part(customer_id, '.', 1) AS customer_id
    FROM (SELECT customer_id FROM invoice_lines UNION SELECT customer_id FROM discount_feedback)
    WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM ({PURCHASES})
)
SELECT customer_id, rank::INT AS rank, stock_code, description, 0::DOUBLE AS score,
       'popular' AS type
FROM (SELECT customer_id, unnest([1, 2, 3, 4, 5]) AS rank FROM cold)
JOIN ({ITEM_POPULARITY}) USING (rank)
"""
