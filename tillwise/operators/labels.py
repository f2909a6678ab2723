"""Abandonment labels.

A line is abandoned if its session was not completed or its customer has gone inactive. Labels are
derived from raw lines: cancellations and charges are part of the behaviour being labelled, and a
cancellation in an active customer's completed session is not abandoned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_CANCELLED
from tillwise.functions.times import elapsed_days
from tillwise.operators.activity import (
    GAP_MINUTES,
    MIN_ITEMS,
    has_min_items,
    compute_line_activity,
    aggregate_activity,
    assign_time_slots,
)
from tillwise.operators.sessions import (
    CUSTOMER_KEY,
    SLOT_KEY,
    session_number,
    sessionize_slots,
)
from tillwise.plans.scratch import materialize
from tillwise.schemas import AMOUNT, LINE

# Measures that are not needed to label sessions or customers.
_NON_LABEL_MEASURES = (
    "cancelled_lines",
    "sized_lines",
    "basket_units",
    "purchased_units",
    "loaded_on",
)


@dataclass(frozen=True)
class LabelRules:
    """Thresholds for the gap that ends a session, the idle days that make a customer inactive, and
    the abandonment rate that makes one a positive example; each must be strictly exceeded. A
    session is completed when at least ``min_items`` distinct stock codes are bought."""

    gap_minutes: int = GAP_MINUTES
    inactive_days: int = 60
    target_share: float = 0.5
    min_items: int = MIN_ITEMS

    def __post_init__(self):
        if self.min_items < 1:
            raise ValueError(
                f"Completion takes at least one item, not {self.min_items}"
            )

    def activity(self, lines: DataFrame) -> DataFrame:
        """Compute the line-level activity measures that these rules need."""
        return compute_line_activity(lines, self.gap_minutes, self.min_items)

    @property
    def completed(self) -> str:
        """SQL predicate for completion, over a session's aggregated measures. The null slot holds
        undated lines, each a separate session, and is never completed."""
        return (
            f"coalesce(started IS NOT NULL AND {has_min_items(self.min_items)}, false)"
        )


DEFAULT_RULES = LabelRules()


def horizon(activity: DataFrame) -> Column:
    """Return the latest timestamp in all customers' materialized activity as a scalar subquery."""
    return activity.agg(F.max("ended")).scalar()


def is_inactive(end_of_data: Column, inactive_days: Column | int) -> Column:
    """Flag inactivity since ``last_purchase_ts``. Non-buyers are incomplete but not inactive."""
    idle_days = elapsed_days(F.col("last_purchase_ts"), end_of_data)
    return F.coalesce(idle_days > inactive_days, F.lit(False))


def abandoned_lines(inactive: Column) -> Column:
    """Return the number of abandoned lines in a customer profile."""
    return F.when(inactive, F.col("line_count")).otherwise(F.col("incomplete_lines"))


def _aggregate_profiles(
    slots: DataFrame, rules: LabelRules, owner: Sequence[str]
) -> DataFrame:
    sessions = aggregate_activity(slots, [*owner, "session_id"])
    return aggregate_activity(
        sessions,
        owner,
        F.expr("sum(IF(started IS NULL, line_count, 1)) AS sessions"),
        F.expr(f"count_if({rules.completed}) AS completed_sessions"),
        F.expr(f"sum(IF({rules.completed}, 0, line_count)) AS incomplete_lines"),
    )


def merged_profiles(
    slots: DataFrame, rules: LabelRules, owner: Sequence[str]
) -> DataFrame:
    """Build one profile per ``owner`` key from activity aggregated to slot grain or finer."""
    sessionized = slots.withColumn(
        "session_id", session_number(rules.gap_minutes, owner)
    )
    return _aggregate_profiles(sessionized, rules, owner)


def build_customer_profiles(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate activity per customer, with counts of sessions and of lines in incomplete ones."""
    return merged_profiles(
        aggregate_activity(rules.activity(lines), SLOT_KEY), rules, CUSTOMER_KEY
    )


def label_sessions(lines: DataFrame, rules: LabelRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate timestamped lines into sessions and add the ``completed`` flag."""
    slots = sessionize_slots(
        rules.activity(lines.where("invoice_ts IS NOT NULL")), rules.gap_minutes
    )
    sessions = aggregate_activity(slots, ["customer_id", "session_id"])
    return sessions.withColumn("completed", F.expr(rules.completed))


def inactive_customers(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return customers whose last valid purchase is over ``rules.inactive_days`` before the horizon."""
    customer_activity = aggregate_activity(compute_line_activity(lines), CUSTOMER_KEY)
    customers = materialize(
        customer_activity.select("customer_id", "last_purchase_ts", "ended")
    )
    return (
        customers.select(
            "customer_id", "last_purchase_ts", horizon(customers).alias("horizon")
        )
        .withColumn(
            "idle_days", elapsed_days(F.col("last_purchase_ts"), F.col("horizon"))
        )
        .where(f"idle_days > {rules.inactive_days}")
    )


def _with_labels(
    df: DataFrame, slot_activity: DataFrame, rules: LabelRules
) -> DataFrame:
    """Derive labels from materialized activity and join them to ``df`` on customer and slot.

    Including the slot in the join key spreads high-volume customers across partitions. If a single
    slot is still skewed, AQE can split it, since both join inputs come directly from a shuffle.
    """
    slots = sessionize_slots(slot_activity, rules.gap_minutes)
    session_slots = F.expr("collect_list(struct(slot AS _slot)) AS slots")
    sessions = aggregate_activity(
        slots, ["customer_id", "session_id"], session_slots
    ).withColumn(
        "last_purchase_ts",
        F.max("last_purchase_ts").over(Window.partitionBy("customer_id")),
    )
    labels = sessions.select(
        F.col("customer_id").alias("_customer"),
        F.expr(rules.completed).alias("completed"),
        is_inactive(horizon(slot_activity), rules.inactive_days).alias("inactive"),
        "slots",
    ).selectExpr("* EXCEPT (slots)", "inline(slots)")
    joined = df.join(
        labels, F.expr("customer_id = _customer AND slot <=> _slot"), "left"
    )
    return joined.withColumn("abandoned", F.expr("NOT completed OR inactive"))


def label_lines(lines: DataFrame, rules: LabelRules = DEFAULT_RULES) -> DataFrame:
    """Return every identified line with its ``abandoned`` label and three supporting flags.

    The lines are scanned twice: with pruned columns to compute labels, and in full to join them.
    """
    slots = aggregate_activity(
        rules.activity(lines).drop("spent", *_NON_LABEL_MEASURES), SLOT_KEY
    )
    labelled_lines = _with_labels(
        assign_time_slots(lines, rules.gap_minutes), materialize(slots), rules
    )
    flags = f"{IS_CANCELLED} AS is_cancelled", "completed", "inactive", "abandoned"
    return labelled_lines.selectExpr(*LINE.names, *flags)


def abandonment_summary(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Compute one row of summary counts from customer profiles, without labelling each line."""
    required_cols = (
        "line_count",
        "cancelled_lines",
        "incomplete_lines",
        "last_purchase_ts",
        "ended",
    )
    profiles = materialize(build_customer_profiles(lines, rules).select(*required_cols))
    labelled_profiles = profiles.withColumn(
        "inactive", is_inactive(horizon(profiles), rules.inactive_days)
    )
    totals = labelled_profiles.agg(
        F.sum("line_count").alias("total_rows"),
        F.sum("cancelled_lines").alias("cancelled_rows"),
        F.sum("incomplete_lines").alias("incomplete_rows"),
        F.count_if("inactive").alias("inactive_customers"),
        F.sum(abandoned_lines(F.col("inactive"))).alias("abandoned_rows"),
    )
    abandoned_percent = F.expr("try_divide(100D * abandoned_rows, total_rows)")
    return totals.fillna(0).withColumn("abandoned_percent", abandoned_percent)


def abandonment_by_country_month(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate abandoned lines and their value by line-level country and invoice month."""
    group_keys = ["country", "invoice_month"]
    month = F.expr("trunc(CAST(invoice_ts AS DATE), 'MM')")
    activity = (
        rules.activity(lines).drop(*_NON_LABEL_MEASURES).withColumn("month", month)
    )
    slot_activity = materialize(
        aggregate_activity(activity, [*SLOT_KEY, "country", "month"])
    )
    keyed_activity = slot_activity.withColumns(
        {
            "country": F.expr("coalesce(country, 'Unknown')"),
            "invoice_month": F.expr(
                "coalesce(date_format(month, 'yyyy-MM'), 'Unknown')"
            ),
        }
    )
    abandoned_count = F.expr("sum(IF(abandoned, line_count, 0))")
    abandoned_value = F.expr("coalesce(sum(IF(abandoned, spent, NULL)), 0)").cast(
        AMOUNT
    )
    return (
        _with_labels(keyed_activity, slot_activity, rules)
        .groupBy(group_keys)
        .agg(
            F.sum("line_count").alias("line_count"),
            abandoned_count.alias("abandoned_lines"),
            (abandoned_count / F.sum("line_count")).alias("abandonment_rate"),
            F.count_distinct("customer_id").alias("customers"),
            abandoned_value.alias("abandoned_value"),
        )
    )


def sweep_label_thresholds(
    lines: DataFrame,
    gaps: Sequence[int] = (5, 15, 30),
    inactive_days: Sequence[int] = (30, 60, 90),
    target_share: float = DEFAULT_RULES.target_share,
) -> DataFrame:
    """Compute label counts for every combination of session gap and inactivity threshold.

    Slots of the smallest gap also lie within the sessions of every larger gap, so all combinations
    share one scan of the lines and one shuffle by customer.
    """
    param_cols = ["gap_minutes", "inactive_days"]
    activity = compute_line_activity(lines, min(gaps)).drop(
        "spent", *_NON_LABEL_MEASURES
    )
    slots = materialize(aggregate_activity(activity, SLOT_KEY))
    sessionized = slots.withColumns(
        {f"session_{gap}": session_number(gap) for gap in gaps}
    )
    stack_args = ", ".join(f"{gap}, session_{gap}" for gap in gaps)
    stacked = sessionized.selectExpr(
        "*", f"stack({len(gaps)}, {stack_args}) AS (gap_minutes, session_id)"
    )
    profiles = _aggregate_profiles(
        stacked, DEFAULT_RULES, ["customer_id", "gap_minutes"]
    ).withColumn("inactive_days", F.explode(F.lit(list(inactive_days))))
    inactive = is_inactive(horizon(slots), F.col("inactive_days"))
    totals = (
        profiles.withColumn("abandoned", abandoned_lines(inactive))
        .groupBy(param_cols)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("completed_sessions").alias("completed_sessions"),
            F.sum("abandoned").alias("abandoned_lines"),
            F.expr(
                f"count_if(abandoned / line_count > {target_share}) AS positive_customers"
            ),
        )
    )
    grid_values = ", ".join(
        f"({gap}, {days})" for gap in gaps for days in inactive_days
    )
    param_grid = lines.sparkSession.sql(f"VALUES {grid_values}").toDF(*param_cols)
    return param_grid.join(totals, param_cols, "left").fillna(0)
