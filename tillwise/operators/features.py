"""Build six features and a target per customer for the risk and discount models."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillwise.functions.ids import clean_id
from tillwise.functions.lines import IS_VALID_PURCHASE
from tillwise.functions.times import elapsed_days, timestamp_ntz_lit, period_conditions
from tillwise.operators.activity import aggregate_activity, build_measure_aggregates
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.labels import (
    DEFAULT_RULES,
    LabelRules,
    abandoned_lines,
    horizon,
    is_inactive,
    merged_profiles,
)
from tillwise.operators.sessions import SLOT_KEY, session_number
from tillwise.plans.scratch import materialize
from tillwise.schemas import AMOUNT, CUSTOMER_FEATURES, TRAINING_SET

MEASURES = tuple(CUSTOMER_FEATURES.names[1:-1])

# Every feature can still be derived from activity aggregated to this grain.
INVOICE_GRAIN = [*SLOT_KEY, "invoice_no"]

# Snapshots partition each customer into periods of this many slots: 30 days at the default gap.
PERIOD_SLOTS = 2880


def build_purchase_profiles(activity: DataFrame, rules: LabelRules) -> DataFrame:
    """Aggregate activity per customer, with a distinct invoice count and ``incomplete_lines``.

    Grouping sets aggregate by slot and by invoice in one scan. A second shuffle collects each
    customer's slots, whose number is bounded by the date range, and only counts their invoices.
    """
    measures = build_measure_aggregates(activity.drop("purchased_units"))
    by_slot = F.expr("grouping(slot) = 0 AS by_slot")
    grouped = activity.groupingSets(
        [SLOT_KEY, ["customer_id", "invoice_no"]], *INVOICE_GRAIN
    )
    customers = (
        grouped.agg(*measures.values(), by_slot)
        .groupBy("customer_id")
        .agg(
            F.expr("count(invoice_no) AS total_purchases"),
            F.expr(
                f"collect_list(IF(by_slot, struct({', '.join(measures)}), NULL)) AS slots"
            ),
        )
    )
    slots = customers.select("customer_id", "total_purchases", F.inline("slots"))
    return merged_profiles(slots, rules, ["customer_id", "total_purchases"])


def with_features(
    profiles: DataFrame, as_of: Column, end_of_data: Column, rules: LabelRules
) -> DataFrame:
    """Derive the features from purchase profiles.

    Recency is measured from the latest line of any kind to ``as_of``. Inactivity is measured from
    the last valid purchase to the end of the data.
    """
    abandoned_count = abandoned_lines(is_inactive(end_of_data, rules.inactive_days))
    feature_exprs = {
        "avg_basket_size": F.try_divide("basket_units", "sized_lines"),
        "cancellation_rate": F.expr("cancelled_lines / line_count"),
        "last_purchase_days": elapsed_days(F.col("ended"), as_of),
        "total_spent": F.zeroifnull("spent").cast(AMOUNT),
        "abandonment_rate": abandoned_count / F.col("line_count"),
    }
    target = F.expr(f"int(abandonment_rate > {rules.target_share})")
    return profiles.withColumns(feature_exprs).withColumn("target", target)


def customer_features(
    lines: DataFrame, as_of: datetime, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Build one feature row per customer in a single scan of the raw lines."""
    profiles = materialize(
        build_purchase_profiles(rules.activity(lines.drop("loaded_on")), rules)
    )
    features = with_features(
        profiles, timestamp_ntz_lit(as_of), horizon(profiles), rules
    )
    return features.select(CUSTOMER_FEATURES.names)


def training_set(features: DataFrame) -> DataFrame:
    """Select the training columns, excluding the abandonment rate to avoid target leakage."""
    return features.select(TRAINING_SET.names)


def lookup_customers(
    features: DataFrame, customers: DataFrame, id_col: str
) -> DataFrame:
    """Return the feature rows for the distinct customer ids in ``customers[id_col]``."""
    ids = customers.select(clean_id(id_col).alias("customer_id")).distinct()
    return features.join(ids, "customer_id", "left_semi")


def _build_point_in_time_sessions(activity: DataFrame, rules: LabelRules) -> DataFrame:
    """Aggregate customer activity into rows with the validity interval ``[known_from, until)``.

    Omitting lines can split a session but never merge two, so a session's label is final once all
    its lines are known. Finalized sessions are aggregated by that date, with ``incomplete_lines``
    and a null ``until``. Activity known earlier is also returned per slot, valid until that date.
    """
    # These tasks use far more memory than their shuffle size suggests, so prevent AQE coalescing.
    conf = activity.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    partition_keys = ["customer_id", "period"]
    sessionized = (
        aggregate_activity(activity, [*SLOT_KEY, "known_from"])
        .withColumn("period", F.floor(F.col("slot") / PERIOD_SLOTS))
        .repartition(num_partitions, *partition_keys)
        .withColumn("session_id", session_number(rules.gap_minutes, partition_keys))
    )
    # A session in a period's first or last slot may cross the boundary, so it is never finalized.
    at_boundary = f"pmod(slot, {PERIOD_SLOTS}) IN (0, {PERIOD_SLOTS - 1})"
    max_known_from = F.expr(f"max(IF({at_boundary}, DATE '9999-12-31', known_from))")
    finalized_on = max_known_from.over(
        Window.partitionBy(*partition_keys, "session_id")
    )
    final_fields = "NULL, whole_from, NULL"
    partial_fields = "slot, known_from, whole_from"
    versions = sessionized.withColumn("whole_from", finalized_on).selectExpr(
        "* EXCEPT (slot, known_from)",
        f"stack(2, {final_fields}, {partial_fields}) AS (slot, known_from, until)",
    )
    valid_versions = versions.where("until IS NULL OR known_from < until")
    grain = [*partition_keys, "slot", "known_from", "until"]
    incomplete_count = F.expr(
        f"sum(IF({rules.completed}, 0, line_count)) AS incomplete_lines"
    )
    return aggregate_activity(
        aggregate_activity(valid_versions, [*grain, "session_id"]),
        grain,
        incomplete_count,
    )


def _count_new_invoices(dated_lines: DataFrame) -> DataFrame:
    """Count each customer's distinct ``invoices`` by their earliest ``known_from`` date."""
    invoice_lines = filter_identified_lines(dated_lines).dropna(subset="invoice_no")
    first_seen = invoice_lines.groupBy("customer_id", "invoice_no").agg(
        F.min("known_from").alias("known_from")
    )
    return first_seen.groupBy("customer_id", "known_from").agg(
        F.count("*").alias("invoices")
    )


def build_monthly_snapshots(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Build point-in-time features as of the first of each month in which lines were loaded.

    A line is known from the first month start by which it was both sold and loaded. Finalized
    sessions are labelled once, and only monthly customer totals are replicated to later months.
    Partially known sessions are labelled per affected month, with months spread across tasks.
    """
    day_before_known = "greatest(date_sub(loaded_on, 1), CAST(invoice_ts AS DATE))"
    known_from = F.expr(f"date_add(last_day({day_before_known}), 1)")

    def with_known_from(df: DataFrame) -> DataFrame:
        return df.where("invoice_ts IS NOT NULL").withColumn("known_from", known_from)

    # Observe load dates before filtering: undated and anonymous lines also add snapshot months.
    load_observation = Observation()
    observed_lines = lines.drop("description", "country").observe(
        load_observation,
        F.expr("collect_set(loaded_on) AS days"),
        F.expr("any(loaded_on IS NULL) AS unknown"),
    )
    activity = rules.activity(with_known_from(observed_lines)).drop(
        "purchased_units", "loaded_on"
    )
    history = materialize(_build_point_in_time_sessions(activity, rules))
    if load_observation.get.get("unknown"):
        raise ValueError("Snapshots need the loaded_on date of every line")
    month_starts = sorted(
        {day.replace(day=1) for day in load_observation.get.get("days", [])}
    )
    snapshot_dates = F.array([timestamp_ntz_lit(day) for day in month_starts]).cast(
        "array<date>"
    )
    snapshot_keys = ["customer_id", "as_of"]

    def explode_snapshots(df: DataFrame) -> DataFrame:
        is_effective = "as_of >= known_from AND (until IS NULL OR as_of < until)"
        return df.withColumn("as_of", F.explode(snapshot_dates)).where(is_effective)

    partial_profiles = merged_profiles(
        explode_snapshots(history.where("until IS NOT NULL")), rules, snapshot_keys
    )
    one_month_validity = {
        "known_from": F.col("as_of"),
        "until": F.add_months("as_of", 1),
    }
    increments = (
        history.where("until IS NULL")
        .unionByName(
            partial_profiles.withColumns(one_month_validity), allowMissingColumns=True
        )
        .unionByName(
            _count_new_invoices(with_known_from(lines)), allowMissingColumns=True
        )
        .repartition("customer_id")
    )
    profiles = aggregate_activity(
        explode_snapshots(increments),
        snapshot_keys,
        F.expr("coalesce(sum(invoices), 0) AS total_purchases"),
        F.expr("sum(incomplete_lines) AS incomplete_lines"),
    )

    snapshot_totals = aggregate_activity(
        explode_snapshots(aggregate_activity(history, ["known_from", "until"])),
        ["as_of"],
    )
    horizons = snapshot_totals.selectExpr(
        "map_from_entries(collect_list(struct(as_of, ended)))"
    ).scalar()
    as_of = F.col("as_of")
    features = with_features(
        profiles, as_of.cast("timestamp_ntz"), horizons[as_of], rules
    )
    return features.select("as_of", *CUSTOMER_FEATURES.names)


def build_churn_examples(
    lines: DataFrame, cutoff: datetime, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Build customer features as of ``cutoff``, with the churn label ``lapsed``.

    A customer has lapsed if they make no valid purchase in the next ``rules.inactive_days`` days.
    """
    label_window_end = cutoff + timedelta(days=rules.inactive_days)
    feature_lines, outcome_lines, _ = map(
        lines.where, period_conditions("invoice_ts", [cutoff, label_window_end])
    )
    buyers = (
        filter_identified_lines(outcome_lines)
        .where(IS_VALID_PURCHASE)
        .select("customer_id")
        .distinct()
    )
    retained = buyers.withColumn("lapsed", F.lit(0))
    features = customer_features(feature_lines, cutoff, rules)
    return features.join(retained, "customer_id", "left").fillna(1, "lapsed")
