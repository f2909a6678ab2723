"""Customer behaviour metrics: product abandonment rates and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_VALID_PURCHASE
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.plans.scratch import materialize


def compute_product_abandonment(labelled_lines: DataFrame) -> DataFrame:
    """Compute the line count and cancellation, incomplete and abandonment rates per stock code."""
    return (
        labelled_lines.dropna(subset="stock_code")
        .groupBy("stock_code")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("avg(int(is_cancelled)) AS cancellation_rate"),
            F.expr("avg(int(NOT completed)) AS incomplete_rate"),
            F.expr("avg(int(abandoned)) AS abandonment_rate"),
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Every month up to the end of the data has a row, even if the cohort's retention is zero.
    """
    customer_months = (
        filter_identified_lines(lines)
        .where("invoice_ts IS NOT NULL")
        .groupBy(
            "customer_id", F.expr("trunc(CAST(invoice_ts AS DATE), 'MM') AS month")
        )
        .agg(F.expr(f"bool_or({IS_VALID_PURCHASE}) AS bought"))
    )
    cohort_month = F.min(F.expr("IF(bought, month, NULL)")).over(
        Window.partitionBy("customer_id")
    )
    buyer_count = F.count_if("bought").alias("customers")
    counts = materialize(
        customer_months.withColumn("cohort", cohort_month)
        .groupBy("cohort", "month")
        .agg(buyer_count)
    )
    last_month = counts.agg(F.max("month")).scalar()
    month_range = F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))
    month_spine = (
        counts.where("cohort = month")
        .withColumn("last", last_month)
        .select(
            "cohort",
            F.col("customers").alias("members"),
            F.explode(month_range).alias("month"),
        )
    )
    return month_spine.join(counts, ["cohort", "month"], "left").selectExpr(
        "cohort",
        "int(months_between(month, cohort)) AS months_later",
        "coalesce(customers, 0) AS customers",
        "coalesce(customers, 0) / members AS retention",
    )
