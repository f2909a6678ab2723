"""Descriptive statistics of customers and products, and segments for retargeting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_VALID_PURCHASE
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.features import MEASURES
from tillwise.operators.interactions import purchases
from tillwise.operators.labels import DEFAULT_RULES
from tillwise.operators.requests import REQUIRED_FEATURE_COLUMNS
from tillwise.plans.scratch import materialize
from tillwise.plans.skew import salted_join, with_preceding_totals
from tillwise.plans.summaries import build_summary_rows

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14

# SQL expressions for the RFM measures. Higher is better, and nulls rank lowest.
SEGMENT_MEASURES = {
    "recency": "-last_purchase_days",
    "frequency": "total_purchases",
    "spend": "total_spent",
}


def class_balance(training: DataFrame) -> DataFrame:
    """Return the customer count, customer share and feature means for each target class."""
    feature_cols = [name for name in training.columns if name in MEASURES]
    means = [
        F.expr(f"double(sum({name})) / nullif(count({name}), 0)")
        for name in feature_cols
    ]
    aggregated = training.groupBy("target").agg(F.count("*"), *means)
    class_stats = aggregated.toDF(
        "target", "customers", *(f"mean_{name}" for name in feature_cols)
    )
    with_total = class_stats.selectExpr(
        "sum(customers) AS everyone", "collect_list(struct(*)) AS classes"
    )
    return with_total.selectExpr("everyone", "inline(classes)").selectExpr(
        "target", "customers", "customers / everyone AS share", *class_stats.columns[2:]
    )


def compute_feature_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each measure's percentiles in one pass, with relative rank error <= 1/accuracy."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    aggregations = (
        {
            "feature": f"'{name}'",
            "customers": f"count({name})",
            "quantiles": f"percentile_approx(double({name}), array({probabilities}), {accuracy})",
        }
        for name in MEASURES
    )
    return (
        build_summary_rows(features, aggregations)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .selectExpr(
            "feature", "percentile", "customers", "quantiles[place] AS quantile"
        )
    )


def _customer_sketch() -> Column:
    """Build an HLL sketch of customer ids, hashed first because it ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS)


def estimate_item_buyers(lines: DataFrame) -> DataFrame:
    """Return the valid purchase line count and approximate distinct buyers per stock code."""
    estimate = F.hll_sketch_estimate(_customer_sketch())
    return (
        purchases(lines)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.least(estimate, F.count("*")).alias("buyers"),
        )
    )


def active_customers(
    lines: DataFrame, lookback_days: int = DEFAULT_RULES.inactive_days
) -> DataFrame:
    """Return the purchase line count and approximate active customers per trading day.

    A customer is active if they bought on that day or in the preceding ``lookback_days``. Lines
    are aggregated into daily sketches, and only the sketches are exploded over the rolling window.
    """
    purchase_lines = filter_identified_lines(lines).where(
        f"{IS_VALID_PURCHASE} AND invoice_ts IS NOT NULL"
    )
    daily = purchase_lines.groupBy(F.to_date("invoice_ts").alias("day")).agg(
        F.count("*").alias("lines"), _customer_sketch().alias("buyers")
    )
    return (
        daily.withColumn("age", F.expr(f"explode(sequence(0, {lookback_days}))"))
        .groupBy(F.expr("date_add(day, age) AS sale_date"))
        .agg(
            F.expr("sum(IF(age = 0, lines, 0)) AS purchase_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
        )
        .where("purchase_lines > 0")
    )


def retargeting_segments(features: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_buckets`` by the share of customers ranked strictly lower.

    Exact bucket thresholds are derived from cumulative counts over distinct values. Customers are
    then scored against those few thresholds, which avoids a sort and a join.
    """
    measures = {
        name: f"CAST({expr} AS DECIMAL(38,4))"
        for name, expr in SEGMENT_MEASURES.items()
    }
    customers = materialize(
        features.selectExpr(
            "customer_id", "target", *(f"{v} AS {k}" for k, v in measures.items())
        )
    )
    grouped = customers.unpivot([], list(measures), "measure", "value").groupBy(
        "measure", "value"
    )
    ranked = with_preceding_totals(
        grouped.count(), "measure", ["value"], {"worse": "count"}
    )
    with_total = ranked.withColumn("everyone", customers.agg(F.count("*")).scalar())
    thresholds = (
        with_total.groupBy(
            "measure", F.expr(f"1 + ({num_buckets} * worse) DIV everyone AS grade")
        )
        .agg(F.min("value").alias("start"))
        .where("grade > 1")
        .collect()
    )

    def build_score_expr(name: str) -> str:
        measure_thresholds = (row for row in thresholds if row.measure == name)
        bucket_exprs = (
            f"IF({name} >= {row.start:f}BD, {row.grade}, 1)"
            for row in measure_thresholds
        )
        return f"array_max(array({', '.join(['1', *bucket_exprs])})) AS {name}_score"

    score_cols = [f"{name}_score" for name in measures]
    return customers.selectExpr(
        "customer_id", "target", *map(build_score_expr, measures)
    ).select(
        "customer_id",
        *score_cols,
        F.concat_ws("", *score_cols).alias("segment"),
        "target",
    )


def compute_feature_drift(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Compare each feature's values in accepted requests with those stored for the same users."""
    stored = features.selectExpr(
        "customer_id AS user_id",
        *(f"double({name}) AS stored_{name}" for name in REQUIRED_FEATURE_COLUMNS),
    )
    joined = salted_join(
        requests, stored, "user_id", spread_by="request_id", how="inner"
    )
    aggregations = (
        {
            "feature": f"'{name}'",
            "requests": f"count(stored_{name})",
            "mean_sent": f"avg(IF(stored_{name} IS NULL, NULL, {name}))",
            "mean_stored": f"avg(stored_{name})",
            "mean_abs_diff": f"avg(abs({name} - stored_{name}))",
        }
        for name in REQUIRED_FEATURE_COLUMNS
    )
    return build_summary_rows(joined, aggregations)
