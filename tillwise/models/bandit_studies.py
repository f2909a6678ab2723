"""Offline bandit evaluation: feedback replay, exploration weight sweeps and discount uplift."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import is_finite
from tillwise.models.bandit import (
    UPDATE_TERMS,
    Bandit,
    apply_state_updates,
    score_to_discount,
    get_valid_feedback,
    with_context,
    with_decision,
)
from tillwise.operators.labels import DEFAULT_RULES
from tillwise.operators.pricing import DISCOUNTS
from tillwise.plans.scratch import materialize
from tillwise.plans.skew import salted_join, with_preceding_totals
from tillwise.plans.summaries import build_summary_rows


def _replay_decisions(feedback: DataFrame) -> DataFrame:
    outcome_cols = ["given_discount", "purchased"]
    outcomes = get_valid_feedback(feedback).select(
        "feedback_id", "customer_id", "outcome_ts", "x", *outcome_cols
    )
    order_by = [F.asc_nulls_last("outcome_ts"), "feedback_id"]
    prior_totals = with_preceding_totals(
        materialize(outcomes), "customer_id", order_by, UPDATE_TERMS
    )
    return with_decision(apply_state_updates(prior_totals), alpha=1.0)


def replay_feedback(feedback: DataFrame) -> DataFrame:
    """Replay the decision for each valid outcome using only that customer's earlier outcomes.

    The state before a step is a running sum, so even one customer's steps are scored in parallel.
    """
    step_cols = "feedback_id", "customer_id", "updates + 1 AS step"
    return _replay_decisions(feedback).selectExpr(
        *step_cols, "score", "discount", "given_discount", "purchased"
    )


def conversion_by_alpha(
    feedback: DataFrame, alphas: Sequence[float]
) -> list[float | None]:
    """Return the conversion rate per alpha where the replayed discount matches the logged one."""

    def conversion_rate(alpha: float) -> Column:
        matches = score_to_discount(f"expected + {float(alpha)!r}D * bonus") == F.col(
            "given_discount"
        )
        return F.avg(F.when(matches, F.col("purchased")))

    return list(_replay_decisions(feedback).agg(*map(conversion_rate, alphas)).first())


def compare_bandit_discounts(
    old_bandit: Bandit, new_bandit: Bandit, requests: DataFrame
) -> DataFrame:
    """Score materialized, validated requests with a bandit before and after further training.

    ``new_updates`` counts the user's outcomes between the two. Rejected requests get nulls.
    """
    request_cols = ["request_id", "user_id", "error", "missing"]
    old_state = old_bandit.state.selectExpr(
        "customer_id", "struct(a, b, total_updates) AS old"
    )
    new_state = new_bandit.state.selectExpr(
        "customer_id", "struct(a, b, total_updates) AS new"
    )
    states = new_state.join(old_state, "customer_id", "left").withColumnRenamed(
        "customer_id", "user_id"
    )
    joined = salted_join(
        requests.where("error IS NULL"), states, "user_id", "request_id"
    )

    def score_requests(df: DataFrame, state_col: str, bandit: Bandit) -> DataFrame:
        df = with_context(df.select("*", f"{state_col}.a", f"{state_col}.b"))
        return with_decision(df, bandit.alpha, bandit.discounts)

    previous_discount = "discount AS previous_discount"
    old_decisions = score_requests(joined, "old", old_bandit).selectExpr(
        *joined.columns, previous_discount
    )
    updates = (
        "coalesce(new.total_updates, 0) - coalesce(old.total_updates, 0) AS new_updates"
    )
    decisions = score_requests(
        materialize(old_decisions), "new", new_bandit
    ).selectExpr(*request_cols, "previous_discount", updates, "score", "discount")
    rejected = requests.where("error IS NOT NULL").select(request_cols)
    return decisions.unionByName(rejected, allowMissingColumns=True)


def compute_point_in_time_discounts(
    bandit: Bandit, requests: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Compute each accepted request's discount as if trained on all feedback logged before it.

    Requests and outcomes are unioned into one timeline per user, with requests first on timestamp
    ties. This replaces a many-to-many join with a running sum.
    """
    request_events = with_context(requests).selectExpr(
        "user_id", "received_ts AS time", "request_id", "x"
    )
    feedback_events = get_valid_feedback(feedback).selectExpr(
        "customer_id AS user_id", "logged_ts AS time", "feedback_id", "x", "purchased"
    )
    timeline = materialize(
        request_events.unionByName(feedback_events, allowMissingColumns=True)
    )
    terms = {
        name: f"IF(request_id IS NULL, {term}, 0)"
        for name, term in UPDATE_TERMS.items()
    }
    order_by = ["time", F.asc_nulls_first("feedback_id"), "request_id"]
    prior_totals = with_preceding_totals(timeline, "user_id", order_by, terms).where(
        "request_id IS NOT NULL"
    )
    states = apply_state_updates(
        bandit.with_state(prior_totals, "user_id", spread_by="request_id")
    )
    return with_decision(states, bandit.alpha, bandit.discounts).selectExpr(
        "request_id", "user_id", "updates AS known_outcomes", "score", "discount"
    )


def evaluate_policies(
    replayed: DataFrame, discounts: Sequence[int] = DISCOUNTS
) -> DataFrame:
    """Estimate conversion for the bandit and each fixed-discount policy from the outcomes where
    the randomly assigned discount matches the policy's choice (Li et al., 2011)."""

    def build_metrics(policy: str, action: str | int) -> dict[str, str]:
        matches = f"given_discount = {action}"
        return {
            "policy": f"'{policy}'",
            "matched": f"count_if({matches})",
            "purchases": f"count_if({matches} AND purchased = 1)",
            "conversion": f"avg(IF({matches}, purchased, NULL))",
            "mean_discount": f"avg(IF({matches}, given_discount, NULL))",
        }

    baselines = (
        build_metrics(f"always_{discount}", discount) for discount in discounts
    )
    return build_summary_rows(
        replayed, [build_metrics("bandit", "discount"), *baselines]
    )


def sweep_alphas(
    bandit: Bandit,
    requests: DataFrame,
    alphas: Sequence[float] = (0.0, 0.25, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Count the accepted requests that get each discount under each exploration weight.

    Each request's linear system is solved once, since alpha only scales the exploration bonus.
    """
    alpha_values = [float(alpha) for alpha in alphas]
    scored = replace(bandit, alpha=1.0).decide(requests, "user_id", "request_id")
    exploded = scored.select(
        "expected", "bonus", F.explode(F.lit(alpha_values)).alias("alpha")
    )
    counts = (
        exploded.withColumn("score", F.expr("expected + alpha * bonus"))
        .groupBy(
            "alpha", score_to_discount("score", bandit.discounts).alias("discount")
        )
        .agg(F.count("*").alias("requests"), F.avg("score").alias("mean_score"))
    )
    grid_values = ", ".join(
        f"({alpha!r}D, {d})" for alpha in alpha_values for d in bandit.discounts
    )
    grid = requests.sparkSession.sql(f"VALUES {grid_values}").toDF("alpha", "discount")
    return grid.join(materialize(counts), ["alpha", "discount"], "left").fillna(
        0, "requests"
    )


def discount_conversion(feedback: DataFrame) -> DataFrame:
    """Compute conversion and ``uplift`` per discount, for frequent abandoners and other customers."""
    is_valid = F.expr("given_discount IS NOT NULL AND purchased IN (0, 1)")
    abandoner = f"abandonment_rate > {DEFAULT_RULES.target_share} AS abandoner"
    outcomes = (
        feedback.where(is_valid & is_finite("abandonment_rate"))
        .selectExpr("feedback_id", abandoner, "given_discount", "purchased")
        .distinct()
    )
    groups = outcomes.groupBy("abandoner", "given_discount").agg(
        F.count("*").alias("outcomes"),
        F.sum("purchased").alias("purchases"),
        F.avg("purchased").alias("conversion"),
    )
    return groups.withColumn(
        "uplift", F.col("conversion") - _control_value("conversion")
    )


def _control_value(column: str) -> Column:
    """Return ``column`` for the control group (discount 0) of the same customer segment."""
    value = F.expr(f"max(IF(given_discount = 0, {column}, NULL))")
    return value.over(Window.partitionBy("abandoner"))


def compute_uplift_significance(
    conversion: DataFrame, z_critical: float = 1.959964
) -> DataFrame:
    """Analyze the randomly assigned discounts as an A/B test against no discount.

    Takes the output of ``discount_conversion`` and returns each uplift's confidence interval (95%
    by default), whether it excludes zero, and the revenue uplift net of the discount. The interval
    combines the Wilson bounds of both conversion rates (Newcombe, 1998), so it stays wide for small
    samples even at 0% or 100% conversion.
    """
    z_squared = f"{z_critical**2}D"
    centre = f"(purchases + {z_squared} / 2) / (outcomes + {z_squared})"
    adjusted_stddev = f"sqrt(purchases * (1 - conversion) + {z_squared} / 4)"
    half_width = f"{z_critical}D * {adjusted_stddev} / (outcomes + {z_squared})"
    with_margins = conversion.selectExpr(
        "*",
        f"conversion - {centre} + {half_width} AS below",
        f"{centre} + {half_width} - conversion AS above",
    )
    interval = {
        "uplift_low": F.col("uplift") - F.hypot("below", _control_value("above")),
        "uplift_high": F.col("uplift") + F.hypot("above", _control_value("below")),
    }
    return (
        with_margins.withColumns(interval)
        .where("given_discount != 0")
        .selectExpr(
            "abandoner",
            "given_discount",
            "outcomes",
            "uplift",
            *interval,
            "uplift_low > 0 OR uplift_high < 0 AS significant",
            "uplift - conversion * given_discount / 100 AS revenue_uplift",
        )
    )
