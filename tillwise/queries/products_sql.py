"""DuckDB SQL for the product catalog, popularity, co-purchases and prices."""

from tillwise.queries.ingest_sql import CLEAN_LINES

PURCHASES = f"""
SELECT * REPLACE (split_part(customer_id, '.', 1) AS customer_id) FROM ({CLEAN_LINES})
"""

PRODUCT_CATALOG = """
SELECT split_part(stock_code, '.', 1) AS stock_code, arg_max(description, row_no) AS description
FROM products
WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY 1
"""

CATALOG_FROM_LINES = """
WITH numbered AS (
    SELECT stock_code, coalesce(description, 'Unknown') AS wording,
           row_number() OVER (
               ORDER BY split_part(customer_id, '.', 1), invoice_ts NULLS LAST,
                        invoice_no NULLS LAST, coalesce(description, 'Unknown')
           ) AS line_no
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
)
SELECT stock_code, arg_max(wording, first_line) AS description, count(*) AS variants
FROM (SELECT stock_code, wording, min(line_no) AS first_line FROM numbered GROUP BY ALL)
GROUP BY stock_code
"""

CATALOG_UPSERT = f"""
SELECT stock_code,
       coalesce(listed.description, sold.description) AS description,
       sold.description AS previous_description,
       CASE
           WHEN sold.description IS NULL THEN 'inserted'
           WHEN listed.description IS NULL THEN 'kept'
           WHEN listed.description = sold.description THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM ({CATALOG_FROM_LINES}) AS sold FULL JOIN ({PRODUCT_CATALOG}) AS listed USING (stock_code)
"""

ITEM_POPULARITY = f"""
SELECT stock_code, row_number() OVER (ORDER BY line_count DESC, stock_code) AS rank, line_count,
       coalesce(description, 'Unknown') AS description
FROM (SELECT stock_code, count(*) AS line_count FROM ({CLEAN_LINES}) GROUP BY stock_code)
LEFT JOIN ({PRODUCT_CATALOG}) USING (stock_code)
"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS own_baskets
    FROM (
        SELECT DISTINCT invoice_no, customer_id, stock_code FROM ({PURCHASES})
        WHERE NOT starts_with(invoice_no, 'C')
    )
)
SELECT one.stock_code,
       row_number() OVER (PARTITION BY one.stock_code ORDER BY count(*) DESC, other.stock_code)::INT
           AS rank,
       other.stock_code AS partner_code,
       count(*) AS baskets,
       count(*) / one.own_baskets AS confidence
FROM contents AS one JOIN contents AS other USING (invoice_no, customer_id)
WHERE one.stock_code <> other.stock_code
GROUP BY one.stock_code, one.own_baskets, other.stock_code
QUALIFY rank <= 5
"""

DISCOUNTED_PRICE_LIST = f"""
SELECT stock_code, discount, price IS NOT NULL AS listed,
       round(coalesce(price, 10), 2)::DECIMAL(18, 2) AS original_price,
       round(coalesce(price, 10)::DECIMAL(24, 4) * (100 - discount) * 0.01, 2)::DECIMAL(18, 2)
           AS discounted_price
FROM (SELECT DISTINCT stock_code, unnest([0, 5, 10]) AS discount FROM ({CLEAN_LINES}))
LEFT JOIN prices USING (stock_code)
"""
