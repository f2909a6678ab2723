"""DuckDB SQL for the recency-only baseline that the classifier must outperform."""

from tillwise.queries.customers_sql import CUSTOMER_FEATURES

RECENCY_RULE_METRICS = f"""
WITH guesses AS (
    SELECT *, coalesce(last_purchase_days > cutoff_days, false) AS guess
    FROM (SELECT *, unnest([30, 60, 90]) AS cutoff_days FROM ({CUSTOMER_FEATURES}))
)
SELECT cutoff_days,
       count(*) FILTER (guess AND target = 1) AS tp,
       count(*) FILTER (guess AND target = 0) AS fp,
       count(*) FILTER (NOT guess AND target = 1) AS fn,
       count(*) FILTER (NOT guess AND target = 0) AS tn,
       (tp + tn) / greatest(count(*), 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT unnest([30, 60, 90]) AS cutoff_days) LEFT JOIN guesses USING (cutoff_days)
GROUP BY cutoff_days
"""
