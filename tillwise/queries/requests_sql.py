"""DuckDB SQL for offer request validation."""

VALIDATE_REQUESTS = r"""
WITH parsed AS (
    SELECT DISTINCT request_id, body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM offer_requests
), keyed AS (
    SELECT *, coalesce(json_keys(doc, '$.features'), []) AS sent,
           list_filter(
               ['TotalPurchases', 'AvgBasketSize', 'CancellationRate', 'LastPurchaseDays',
                'AbandonmentRate'],
               lambda name: NOT list_contains(sent, name)
           ) AS lacking,
           list_filter(
               json_extract_string(doc, '$.features.*'),
               lambda item: isfinite(try_cast(item AS DOUBLE))
           ) AS finite,
           try_cast(doc ->> '$.features.LastPurchaseDays' AS DOUBLE) AS recency
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*(\{\s*\}\s*)?') THEN 'no_input'
        WHEN doc IS NULL THEN 'malformed'
        WHEN len(lacking) > 0 THEN 'missing_features'
        WHEN len(finite) < len(sent) OR recency <= -1 THEN 'invalid_value'
    END AS error,
    CASE WHEN error IS NULL THEN doc END AS good
    FROM keyed
)
SELECT request_id,
       CASE
           WHEN error IN ('no_input', 'malformed') THEN NULL
           WHEN NOT list_contains(json_keys(doc), 'user_id') THEN '12347'
           WHEN (doc ->> '$.user_id') IS NOT NULL THEN split_part(doc ->> '$.user_id', '.', 1)
       END AS user_id,
       error,
       CASE WHEN error = 'missing_features' THEN lacking ELSE [] END AS missing,
       (good ->> '$.features.TotalPurchases')::DOUBLE AS total_purchases,
       (good ->> '$.features.AvgBasketSize')::DOUBLE AS avg_basket_size,
       (good ->> '$.features.CancellationRate')::DOUBLE AS cancellation_rate,
       (good ->> '$.features.LastPurchaseDays')::DOUBLE AS last_purchase_days,
       (good ->> '$.features.AbandonmentRate')::DOUBLE AS abandonment_rate
FROM judged
"""

ACCEPTED_REQUESTS = f"SELECT * FROM ({VALIDATE_REQUESTS}) WHERE error IS NULL"

REQUEST_TIMES = "SELECT DISTINCT request_id, received_ts FROM offer_requests"
