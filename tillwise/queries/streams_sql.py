"""DuckDB SQL for the expected streaming output once all input has been processed."""

from tillwise.queries.customers_sql import CUSTOMER_SESSIONS
from tillwise.queries.discounts_sql import BANDIT_STATE_FROM_FEEDBACK
from tillwise.queries.ingest_sql import CLEAN_LINES
from tillwise.queries.products_sql import ITEM_POPULARITY
from tillwise.queries.requests_sql import REQUEST_TIMES, VALIDATE_REQUESTS

STREAM_CLEAN_LINES = CLEAN_LINES

STREAM_SESSIONS = (
    f"SELECT * EXCLUDE (session_id, total_quantity) FROM ({CUSTOMER_SESSIONS})"
)

STREAM_ITEM_POPULARITY = f"""
SELECT stock_code, line_count, CASE WHEN rank <= 5 THEN rank::INT END AS popular_rank
FROM ({ITEM_POPULARITY})
"""

STREAM_REQUEST_ERRORS = f"""
SELECT date_trunc('hour', received_ts) AS hour_start, coalesce(error, 'accepted') AS status,
       count(*) AS requests
FROM ({VALIDATE_REQUESTS}) JOIN ({REQUEST_TIMES}) USING (request_id)
GROUP BY ALL
"""

STREAM_BANDIT_STATE = BANDIT_STATE_FROM_FEEDBACK

STREAM_OFFER_OUTCOMES = """
SELECT DISTINCT feedback_id, request_id, received_ts, outcome_ts,
       (epoch_us(outcome_ts) - epoch_us(received_ts)) // 1000000 AS delay_seconds,
       given_discount, purchased
FROM discount_feedback JOIN offer_requests USING (request_id)
WHERE outcome_ts BETWEEN received_ts AND received_ts + INTERVAL 24 HOURS
"""
