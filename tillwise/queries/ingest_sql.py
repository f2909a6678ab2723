"""DuckDB reference SQL for the cleaning and data quality queries."""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"

CLEAN_LINES = """
SELECT * FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND regexp_full_match(stock_code, '[a-zA-Z0-9]{5,6}')
"""

CLEANING_REPORT = """
WITH judged AS (
    SELECT CASE
        WHEN customer_id IS NULL THEN 'customer'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
        WHEN NOT regexp_full_match(coalesce(stock_code, ''), '[a-zA-Z0-9]{5,6}') THEN 'code'
    END AS broken
    FROM invoice_lines
)
SELECT count(*) AS original_rows,
       count(*) FILTER (broken = 'customer') AS no_customer,
       count(*) FILTER (broken = 'quantity') AS bad_quantity,
       count(*) FILTER (broken = 'code') AS bad_code,
       count(broken) AS removed_rows,
       count(*) - count(broken) AS final_rows
FROM judged
"""

PROBLEM_ROWS = f"""
SELECT {LINE_COLUMNS},
       customer_id IS NULL AS missing_customer,
       stock_code IS NULL AS missing_code,
       coalesce(quantity <= 0, false) AS invalid_quantity
FROM invoice_lines
WHERE customer_id IS NULL OR stock_code IS NULL OR quantity <= 0
"""

DAILY_QUALITY_REPORT = f"""
SELECT loaded_on,
       count(*) AS total_rows,
       count(*) - count(customer_id) AS missing_customer,
       count(*) - count(stock_code) AS missing_code,
       count(*) FILTER (quantity <= 0) AS invalid_quantity,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (loaded_on - invoice_ts::DATE > 1) AS late_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY {LINE_COLUMNS}, loaded_on) AS copy_no
    FROM invoice_lines
)
GROUP BY loaded_on
"""
