"""DuckDB reference SQL for bandit state and conversion per discount."""

LOAD_LATEST_BANDIT_STATE = """
SELECT customer_id::BIGINT::VARCHAR AS customer_id, model_version, alpha, discount_actions, a, b
FROM bandit_states JOIN bandit_versions USING (model_version)
WHERE model_version = (SELECT max(model_version) FROM bandit_versions)
"""

VALID_FEEDBACK = """
SELECT DISTINCT * REPLACE (split_part(customer_id, '.', 1) AS customer_id),
       [total_purchases / 100, avg_basket_size / 50, cancellation_rate, ln(last_purchase_days + 1),
        abandonment_rate] AS x
FROM discount_feedback
WHERE customer_id IS NOT NULL AND purchased IN (0, 1) AND last_purchase_days >= 0
  AND total_purchases IS NOT NULL
  AND isfinite(avg_basket_size) AND isfinite(cancellation_rate) AND isfinite(abandonment_rate)
"""

_CONTEXT_INDICES = range(1, 6)
_OUTER_PRODUCT_SUMS = ", ".join(
    f"sum(x[{i}] * x[{j}])" for i in _CONTEXT_INDICES for j in _CONTEXT_INDICES
)
_REWARD_SUMS = ", ".join(f"sum(purchased * x[{i}])" for i in _CONTEXT_INDICES)
_FEEDBACK_SUMS = f"""
SELECT customer_id, count(*) AS updates, [{_OUTER_PRODUCT_SUMS}] AS outer_sum, [{_REWARD_SUMS}] AS reward_sum
FROM ({VALID_FEEDBACK})
GROUP BY customer_id
"""

BANDIT_STATE_FROM_FEEDBACK = f"""
SELECT customer_id, updates,
       [outer_sum[i] + (i % 6 = 1)::INT FOR i IN range(1, 26)] AS a,
       reward_sum AS b
FROM ({_FEEDBACK_SUMS})
"""

MERGE_BANDIT_STATE = f"""
SELECT customer_id,
       CASE WHEN saved.a IS NULL THEN 'inserted' WHEN updates > 0 THEN 'updated' ELSE 'unchanged'
       END AS outcome,
       coalesce(updates, 0) AS new_updates,
       [coalesce(saved.a[i], (i % 6 = 1)::INT) + coalesce(outer_sum[i], 0) FOR i IN range(1, 26)]
           AS a,
       [coalesce(saved.b[i], 0) + coalesce(reward_sum[i], 0) FOR i IN range(1, 6)] AS b
FROM ({LOAD_LATEST_BANDIT_STATE}) AS saved FULL JOIN ({_FEEDBACK_SUMS}) USING (customer_id)
"""

DISCOUNT_CONVERSION = """
WITH rates AS (
    SELECT abandonment_rate > 0.5 AS abandoner, given_discount, count(*) AS outcomes,
           sum(purchased)::BIGINT AS purchases, avg(purchased) AS conversion
    FROM (SELECT DISTINCT * FROM discount_feedback)
    WHERE given_discount IS NOT NULL AND purchased IN (0, 1) AND isfinite(abandonment_rate)
    GROUP BY ALL
)
SELECT rates.*, rates.conversion - plain.conversion AS uplift
FROM rates LEFT JOIN (SELECT * FROM rates WHERE given_discount = 0) AS plain USING (abandoner)
"""

# The Wilson score interval bounds are the roots p of (conversion - p)^2 = z^2 p (1 - p) / outcomes.
DISCOUNT_UPLIFT_SIGNIFICANCE = f"""
WITH arms AS (
    SELECT *, pow(1.959964, 2) / outcomes AS t,
           sqrt(pow(2 * conversion + t, 2) - 4 * (1 + t) * conversion * conversion) AS root,
           (2 * conversion + t - root) / (2 + 2 * t) AS low,
           (2 * conversion + t + root) / (2 + 2 * t) AS high
    FROM ({DISCOUNT_CONVERSION})
)
SELECT abandoner, arms.given_discount, arms.outcomes, arms.uplift,
       arms.uplift
           - sqrt(pow(arms.conversion - arms.low, 2) + pow(plain.high - plain.conversion, 2))
           AS uplift_low,
       arms.uplift
           + sqrt(pow(arms.high - arms.conversion, 2) + pow(plain.conversion - plain.low, 2))
           AS uplift_high,
       uplift_low > 0 OR uplift_high < 0 AS significant,
       arms.conversion * (1 - arms.given_discount / 100) - plain.conversion AS revenue_uplift
FROM arms LEFT JOIN (SELECT * FROM arms WHERE given_discount = 0) AS plain USING (abandoner)
WHERE arms.given_discount <> 0
"""
