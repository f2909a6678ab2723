"""Sessionization of each customer's invoice lines by inactivity gap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_VALID_PURCHASE
from tillwise.functions.times import elapsed_seconds, time_slot
from tillwise.functions.windows import before, cumulative_window
from tillwise.operators.activity import (
    GAP_MINUTES,
    MIN_ITEMS,
    compute_line_activity,
    aggregate_activity,
)
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import estimate_num_partitions
from tillwise.plans.skew import (
    SPLIT_COLUMN,
    preceding_splits_window,
    find_hot_keys,
    range_split_hot_keys,
)

CUSTOMER_KEY = ("customer_id",)
SLOT_KEY = ["customer_id", "slot"]


def is_session_start(
    previous_ts: Column, current_ts: Column, gap_minutes: int
) -> Column:
    """Return true if the gap strictly exceeds ``gap_minutes`` or either timestamp is null."""
    gap = current_ts - previous_ts
    return F.coalesce(gap > F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(True))


def session_number(
    gap_minutes: int, partition_cols: Sequence[str] = CUSTOMER_KEY
) -> Column:
    """Return the 1-based session number per key. Each activity row must lie within one session."""
    time_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("started")
    )
    previous_end = F.max("ended").over(before(time_window))
    is_start = is_session_start(previous_end, F.col("started"), gap_minutes)
    return F.count_if(is_start).over(cumulative_window(time_window))


def sessionize_slots(activity: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Aggregate activity per customer and time slot, and assign each slot a ``session_id``."""
    return aggregate_activity(activity, SLOT_KEY).withColumn(
        "session_id", session_number(gap_minutes)
    )


def build_session_spans(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Aggregate timestamped lines per customer and time slot, collecting purchased ``codes``.

    The size of each set is bounded by the catalog, regardless of the number of lines.
    """
    activity = compute_line_activity(lines.where("invoice_ts IS NOT NULL"), gap_minutes)
    codes = F.expr(f"collect_set(IF({IS_VALID_PURCHASE}, stock_code, NULL)) AS codes")
    return aggregate_activity(activity, SLOT_KEY, codes).selectExpr(
        *SLOT_KEY,
        "started",
        "ended",
        "line_count",
        "purchased_units AS total_quantity",
        "codes",
    )


def merge_spans(spans: DataFrame, session_col: str) -> DataFrame:
    """Merge spans into one per customer and ``session_col`` value."""
    exploded = spans.selectExpr("*", "posexplode_outer(codes) AS (place, code)")
    return exploded.groupBy("customer_id", session_col).agg(
        F.expr("min(started) AS started"),
        F.expr("max(ended) AS ended"),
        F.expr("sum(IF(place > 0, 0, line_count)) AS line_count"),
        F.expr("sum(IF(place > 0, 0, total_quantity)) AS total_quantity"),
        F.expr("collect_set(code) AS codes"),
    )


def with_completion(sessions: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Add ``item_count`` and a ``completed`` flag, derived from each session's ``codes``."""
    return sessions.selectExpr(
        "*",
        "bigint(size(codes)) AS item_count",
        f"size(codes) >= {min_items} AS completed",
    )


def sessionize_with_codes(
    lines: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    customer_transform: Callable[[DataFrame], DataFrame] = lambda sessions: sessions,
) -> DataFrame:
    """Build one span per session, numbered per customer, in a single scan of the lines.

    One shuffle by customer serves both numbering and merging. For hot customers, only timestamps
    pass through the window, and the codes stay partitioned by slot.

    ``customer_transform`` must process each customer's sessions independently. It is applied to
    hot and non-hot customers separately, so the latter don't need another shuffle.
    """
    spans = materialize(build_session_spans(lines, gap_minutes))
    customer_codes = spans.select("customer_id", F.explode_outer("codes"))
    hot_keys = find_hot_keys(customer_codes, "customer_id")
    session_id = session_number(gap_minutes).alias("session_id")

    # Each task sorts its codes four times: for numbering, both merge phases and the transform.
    num_partitions = estimate_num_partitions(customer_codes, copies=4)
    regular_spans = (
        spans.where(~hot_keys.contains)
        .repartition(num_partitions, "customer_id")
        .select("*", session_id)
    )
    sessions = customer_transform(merge_spans(regular_spans, "session_id"))
    if not hot_keys.pieces:
        return sessions
    hot_spans = spans.where(hot_keys.contains)
    numbered_hot_spans = hot_spans.join(
        hot_spans.select(*SLOT_KEY, session_id), SLOT_KEY
    )
    return sessions.unionByName(
        customer_transform(merge_spans(numbered_hot_spans, "session_id"))
    )


def customer_sessions(
    lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Return each session's time range, totals and completion flag, ignoring undated lines."""
    return with_completion(sessionize_with_codes(lines, gap_minutes), min_items).select(
        "customer_id",
        "session_id",
        "started",
        "ended",
        "line_count",
        "item_count",
        "total_quantity",
        "completed",
    )


def _compute_timeline_offsets(split_lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute the line count, session count and last timestamp preceding each customer split."""
    slots = split_lines.groupBy(
        "customer_id", SPLIT_COLUMN, time_slot("invoice_ts", gap_minutes)
    ).agg(
        F.count("*").alias("lines"),
        F.min("invoice_ts").alias("started"),
        F.max("invoice_ts").alias("ended"),
    )
    time_window = Window.partitionBy("customer_id").orderBy(
        SPLIT_COLUMN, F.asc_nulls_last("started")
    )
    is_start = is_session_start(
        F.lag("ended").over(time_window), F.col("started"), gap_minutes
    )
    sessions_started = F.when(F.isnull("started"), F.col("lines")).otherwise(
        is_start.cast("long")
    )
    split_totals = (
        slots.withColumn("opened", sessions_started)
        .groupBy("customer_id", SPLIT_COLUMN)
        .agg(
            *map(
                F.expr,
                ["sum(lines) AS lines", "sum(opened) AS opened", "max(ended) AS ended"],
            )
        )
    )
    preceding_splits = preceding_splits_window("customer_id")
    return split_totals.select(
        "customer_id",
        SPLIT_COLUMN,
        F.sum("lines").over(preceding_splits).alias("lines_before"),
        F.sum("opened").over(preceding_splits).alias("sessions_before"),
        F.max("ended").over(preceding_splits).alias("time_before"),
    )


def customer_timeline(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return each identified line with its per-customer sequence number, time gap and session.

    Lines with a null timestamp sort last, and each forms its own session.
    """
    sort_columns = ["invoice_ts", "invoice_no", "stock_code"]
    order = [F.asc_nulls_last(name) for name in sort_columns]
    identified = filter_identified_lines(lines).select("customer_id", *sort_columns)
    splits = range_split_hot_keys(
        identified,
        "customer_id",
        order,
        lambda df: _compute_timeline_offsets(df, gap_minutes),
    )

    split_window = Window.partitionBy("customer_id", SPLIT_COLUMN).orderBy(*order)
    numbered = splits.withColumns(
        {
            "line_no": F.zeroifnull("lines_before") + F.row_number().over(split_window),
            "previous_ts": F.coalesce(
                F.lag("invoice_ts").over(split_window), "time_before"
            ),
        }
    )
    previous_ts = F.col("previous_ts")
    current_ts = F.col("invoice_ts")
    is_start = is_session_start(previous_ts, current_ts, gap_minutes)
    sessions_started = F.count_if(is_start).over(cumulative_window(split_window))
    return numbered.select(
        "customer_id",
        "line_no",
        *sort_columns,
        (elapsed_seconds(previous_ts, current_ts).cast("double") / 60).alias(
            "gap_minutes"
        ),
        is_start.alias("new_session"),
        (F.zeroifnull("sessions_before") + sessions_started).alias("session_id"),
    )
