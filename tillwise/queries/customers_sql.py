"""DuckDB reference SQL for sessions, labels and features, computed per line instead of per slot."""

from tillwise.queries.ingest_sql import LINE_COLUMNS
from tillwise.queries.requests_sql import ACCEPTED_REQUESTS

_AS_OF = "TIMESTAMP '2025-01-01'"


def _days_between_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def _timeline_sql(
    source: str = "invoice_lines", as_of: str = _AS_OF, gap: int = 15
) -> str:
    return f"""
    WITH identified AS (
        SELECT * REPLACE (split_part(customer_id, '.', 1) AS customer_id),
               {as_of} AS as_of,
               coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled,
               coalesce(quantity > 0, false) AND NOT is_cancelled AS is_purchase
        FROM {source} WHERE customer_id IS NOT NULL
    ), gaps AS (
        SELECT *, row_number() OVER in_order AS line_no,
               (epoch_us(invoice_ts) - epoch_us(lag(invoice_ts) OVER in_order)) / 6e7 AS gap_minutes
        FROM identified
        WINDOW in_order AS (
            PARTITION BY as_of, customer_id
            ORDER BY invoice_ts NULLS LAST, invoice_no NULLS LAST, stock_code NULLS LAST
        )
    )
    SELECT *, coalesce(gap_minutes > {gap}, true) AS new_session,
           sum(new_session::INT) OVER (PARTITION BY as_of, customer_id ORDER BY line_no)::BIGINT
               AS session_id
    FROM gaps
    """


def _labels_sql(timeline_query: str, inactive_days: int = 60) -> str:
    return f"""
    WITH judged AS (
        SELECT *,
               count(DISTINCT stock_code) FILTER (is_purchase)
                   OVER (PARTITION BY as_of, customer_id, session_id) >= 2 AS completed,
               max(invoice_ts) FILTER (is_purchase)
                   OVER (PARTITION BY as_of, customer_id) AS last_purchase_ts,
               max(invoice_ts) OVER (PARTITION BY as_of) AS horizon
        FROM ({timeline_query})
    )
    SELECT *, {_days_between_sql("last_purchase_ts", "horizon")} AS idle_days,
           coalesce(idle_days > {inactive_days}, false) AS inactive,
           NOT completed OR inactive AS abandoned
    FROM judged
    """


def _features_sql(labels_query: str) -> str:
    return f"""
    SELECT as_of::DATE AS as_of, customer_id,
           count(DISTINCT invoice_no) AS total_purchases,
           avg(least(greatest(quantity, 0), 100)) FILTER (quantity IS NOT NULL) AS avg_basket_size,
           avg(is_cancelled::INT) AS cancellation_rate,
           {_days_between_sql("max(invoice_ts)", "labelled.as_of")} AS last_purchase_days,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(38, 4) AS total_spent,
           avg(abandoned::INT) AS abandonment_rate,
           (abandonment_rate > 0.5)::INT AS target,
           max(loaded_on) AS last_loaded_on
    FROM ({labels_query}) AS labelled
    GROUP BY labelled.as_of, customer_id
    """


_LABELLED_LINES = _labels_sql(_timeline_sql())

CUSTOMER_TIMELINE = f"""
SELECT customer_id, line_no, invoice_ts, invoice_no, stock_code, gap_minutes, new_session,
       session_id
FROM ({_timeline_sql()})
"""

CUSTOMER_SESSIONS = f"""
SELECT customer_id, session_id, min(invoice_ts) AS started, max(invoice_ts) AS ended,
       count(*) AS line_count,
       count(DISTINCT stock_code) FILTER (is_purchase) AS item_count,
       coalesce(sum(quantity) FILTER (is_purchase), 0)::BIGINT AS total_quantity,
       item_count >= 2 AS completed
FROM ({_timeline_sql()})
WHERE invoice_ts IS NOT NULL
GROUP BY customer_id, session_id
"""

INACTIVE_CUSTOMERS = f"""
SELECT DISTINCT customer_id, last_purchase_ts, horizon, idle_days FROM ({_LABELLED_LINES}) WHERE inactive
"""

LABEL_ABANDONMENT = f"""
SELECT {LINE_COLUMNS}, is_cancelled, completed, inactive, abandoned FROM ({_LABELLED_LINES})
"""

ABANDONMENT_SUMMARY = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (is_cancelled) AS cancelled_rows,
       count(*) FILTER (NOT completed) AS incomplete_rows,
       count(DISTINCT customer_id) FILTER (inactive) AS inactive_customers,
       count(*) FILTER (abandoned) AS abandoned_rows,
       100 * avg(abandoned::INT) AS abandoned_percent
FROM ({_LABELLED_LINES})
"""

ABANDONMENT_BY_COUNTRY_MONTH = f"""
SELECT coalesce(country, 'Unknown') AS country,
       coalesce(strftime(invoice_ts, '%Y-%m'), 'Unknown') AS invoice_month,
       count(*) AS line_count,
       count(*) FILTER (abandoned) AS abandoned_lines,
       avg(abandoned::INT) AS abandonment_rate,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity * unit_price) FILTER (abandoned), 0)::DECIMAL(38, 4) AS abandoned_value
FROM ({_LABELLED_LINES})
GROUP BY 1, 2
"""

ABANDONMENT_BY_PRODUCT = f"""
SELECT stock_code, count(*) AS line_count,
       count(*) FILTER (is_cancelled) / count(*) AS cancellation_rate,
       count(*) FILTER (NOT completed) / count(*) AS incomplete_rate,
       count(*) FILTER (abandoned) / count(*) AS abandonment_rate
FROM ({_LABELLED_LINES})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
"""

ABANDONED_CART_RECOVERY = f"""
WITH sessions AS (
    SELECT * FROM ({CUSTOMER_SESSIONS}) JOIN (
        SELECT customer_id, session_id,
               list(DISTINCT stock_code) FILTER (is_purchase AND stock_code IS NOT NULL) AS codes
        FROM ({_timeline_sql()}) GROUP BY ALL
    ) USING (customer_id, session_id)
)
SELECT cart.customer_id, cart.session_id, cart.ended, cart.codes[1] AS stock_code,
       CASE WHEN count(later.started) > 0 THEN 'recovered'
            WHEN (SELECT max(ended) FROM sessions) < cart.ended + INTERVAL 1440 HOUR THEN 'open'
            ELSE 'lost' END AS status,
       min(later.started) AS recovered_ts,
       count(*) FILTER (list_contains(later.codes, cart.codes[1])) > 0 AS same_product
FROM sessions AS cart
LEFT JOIN sessions AS later
    ON later.customer_id = cart.customer_id AND later.completed
    AND later.started BETWEEN cart.ended AND cart.ended + INTERVAL 1440 HOUR
WHERE cart.item_count = 1
GROUP BY 1, 2, 3, 4
"""

MATCH_CANCELLATIONS = """
WITH lines AS (
    SELECT * REPLACE (split_part(customer_id, '.', 1) AS customer_id)
    FROM invoice_lines WHERE customer_id IS NOT NULL
), sales AS (
    SELECT customer_id AS buyer, stock_code AS code, min(invoice_no) AS purchase_invoice_no,
           invoice_ts AS purchase_ts, sum(quantity)::BIGINT AS purchased_quantity
    FROM lines WHERE quantity > 0 AND coalesce(invoice_no, '') NOT LIKE 'C%' GROUP BY ALL
)
SELECT customer_id, invoice_no, stock_code, quantity, invoice_ts,
       purchase_invoice_no, purchase_ts, purchased_quantity,
       (epoch_us(invoice_ts) - epoch_us(purchase_ts)) // 1000000 AS delay_seconds
FROM lines
ASOF LEFT JOIN sales ON customer_id = buyer AND stock_code = code AND invoice_ts >= purchase_ts
WHERE invoice_no LIKE 'C%'
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT customer_id, invoice_ts,
           date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM ({_timeline_sql()})
    WHERE is_purchase AND invoice_ts IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS members FROM sales GROUP BY cohort
)
SELECT sizes.cohort, later::INT AS months_later, count(DISTINCT customer_id) AS customers,
       customers / max(members) AS retention
FROM (
    SELECT *, unnest(range(date_diff('month', cohort, (
        SELECT max(invoice_ts)::DATE FROM invoice_lines WHERE customer_id IS NOT NULL
    )) + 1)) AS later
    FROM sizes
) AS sizes
LEFT JOIN sales
    ON sales.cohort = sizes.cohort AND date_diff('month', sales.cohort, invoice_ts::DATE) = later
GROUP BY 1, 2
"""

LABEL_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_minutes, {days} AS inactive_days,
           coalesce(sum(opened), 0)::BIGINT AS sessions,
           coalesce(sum(finished), 0)::BIGINT AS completed_sessions,
           coalesce(sum(lost), 0)::BIGINT AS abandoned_lines,
           count(*) FILTER (2 * lost > line_count) AS positive_customers
    FROM (
        SELECT max(session_id) AS opened, count(DISTINCT session_id) FILTER (completed) AS finished,
               count(*) FILTER (abandoned) AS lost, count(*) AS line_count
        FROM ({_labels_sql(_timeline_sql(gap=gap), days)})
        GROUP BY customer_id
    )
    """ for gap in (5, 15, 30) for days in (30, 60, 90))

INCREMENTAL_CUSTOMER_FEATURES = (
    f"SELECT * EXCLUDE (as_of) FROM ({_features_sql(_LABELLED_LINES)})"
)

CUSTOMER_FEATURES = (
    f"SELECT * EXCLUDE (last_loaded_on) FROM ({INCREMENTAL_CUSTOMER_FEATURES})"
)

_POINT_IN_TIME_LINES = """(
    SELECT * FROM invoice_lines
    JOIN (SELECT DISTINCT date_trunc('month', loaded_on)::TIMESTAMP AS first_day FROM invoice_lines)
        ON loaded_on <= first_day AND invoice_ts < first_day
)"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
SELECT * EXCLUDE (last_loaded_on)
FROM ({_features_sql(_labels_sql(_timeline_sql(_POINT_IN_TIME_LINES, as_of="first_day")))})
"""

CLASS_BALANCE = f"""
SELECT target, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       avg(total_purchases) AS mean_total_purchases,
       avg(avg_basket_size) AS mean_avg_basket_size,
       avg(cancellation_rate) AS mean_cancellation_rate,
       avg(last_purchase_days) AS mean_last_purchase_days,
       avg(total_spent)::DOUBLE AS mean_total_spent
FROM ({CUSTOMER_FEATURES})
GROUP BY target
"""

LOOKUP_CUSTOMER_FEATURES = f"""
SELECT * FROM ({CUSTOMER_FEATURES})
WHERE customer_id IN (SELECT user_id FROM ({ACCEPTED_REQUESTS}))
"""

RETARGETING_SEGMENTS = f"""
WITH ranked AS (
    SELECT customer_id, target, count(*) OVER () AS n,
           rank() OVER (ORDER BY last_purchase_days DESC NULLS FIRST) - 1 AS staler,
           rank() OVER (ORDER BY total_purchases) - 1 AS rarer,
           rank() OVER (ORDER BY total_spent) - 1 AS poorer
    FROM ({CUSTOMER_FEATURES})
)
SELECT customer_id,
       (1 + 5 * staler // n)::INT AS recency_score,
       (1 + 5 * rarer // n)::INT AS frequency_score,
       (1 + 5 * poorer // n)::INT AS spend_score,
       concat(recency_score, frequency_score, spend_score) AS segment,
       target
FROM ranked
"""

_DRIFT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS requests, avg(sent.{name}) AS mean_sent,
           avg(kept.{name}) AS mean_stored, avg(abs(sent.{name} - kept.{name})) AS mean_abs_diff
    FROM sent JOIN kept ON user_id = customer_id
    WHERE kept.{name} IS NOT NULL
    """
    for name in (
        "total_purchases",
        "avg_basket_size",
        "cancellation_rate",
        "last_purchase_days",
        "abandonment_rate",
    )
)

REQUEST_FEATURE_DRIFT = f"""
WITH sent AS ({ACCEPTED_REQUESTS}), kept AS ({CUSTOMER_FEATURES}) {_DRIFT}
"""
