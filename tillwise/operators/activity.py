"""Customer activity: invoice lines as measures that can be merged in any order.

Sessions, labels and features all start here. Lines are merged per customer and *slot*, a stretch
of the calendar as wide as the session gap. Two lines of one slot are never more than the gap
apart, so a slot lies within one session, and windows can run over slots in place of lines. The
calendar bounds their number (35,040 a year at 15 minutes) however much one customer buys. Undated
lines share the null slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_CANCELLED, IS_VALID_PURCHASE
from tillwise.functions.times import time_slot
from tillwise.operators.cleaning import filter_identified_lines

# A pause of more than this ends a session.
GAP_MINUTES = 15

# A session is completed once this many different codes are bought in it.
MIN_ITEMS = 2

# A line counts towards the basket size with at most this many units.
MAX_BASKET_UNITS = 100

# How each measure merges.
MEASURE_AGGREGATES = {
    "line_count": "sum({})",
    "cancelled_lines": "sum({})",
    "sized_lines": "sum({})",
    "basket_units": "sum({})",
    "purchased_units": "sum({})",
    "spent": "sum({})",
    "started": "min({})",
    "ended": "max({})",
    "last_purchase_ts": "max({})",
    "lowest_code": "min({})",
    "highest_code": "max({})",
    "bought_codes": "array_distinct(flatten(collect_set({})))",
    "loaded_on": "max({})",
}


def assign_time_slots(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The identified lines, each with its ``slot``."""
    return filter_identified_lines(lines).withColumn(
        "slot", time_slot("invoice_ts", gap_minutes)
    )


def compute_line_activity(
    lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS
) -> DataFrame:
    """The slotted lines with the measures of a single line added.

    Two different codes were bought if the lowest and highest 64-bit hash differ. Numbers keep the
    merge in a hash aggregate, so the set of codes, which forces a sort of all lines, is kept only
    if ``min_items`` asks for more than two.
    """
    bought = f"{IS_VALID_PURCHASE} AND stock_code IS NOT NULL"
    code = f"IF({bought}, xxhash64(stock_code), NULL)"
    codes = [f"IF({bought}, array(stock_code), array()) AS bought_codes"] * (
        min_items > 2
    )
    return assign_time_slots(lines, gap_minutes).selectExpr(
        "*",
        "1L AS line_count",
        f"bigint({IS_CANCELLED}) AS cancelled_lines",
        "bigint(quantity IS NOT NULL) AS sized_lines",
        f"least(greatest(quantity, 0), {MAX_BASKET_UNITS}) AS basket_units",
        f"IF({IS_VALID_PURCHASE}, quantity, 0) AS purchased_units",
        "quantity * unit_price AS spent",
        "invoice_ts AS started",
        "invoice_ts AS ended",
        f"IF({IS_VALID_PURCHASE}, invoice_ts, NULL) AS last_purchase_ts",
        f"{code} AS lowest_code",
        f"{code} AS highest_code",
        *codes,
    )


def has_min_items(min_items: int) -> str:
    """Over merged measures, as SQL: at least so many different codes were bought."""
    by_hashes = {1: "lowest_code IS NOT NULL", 2: "lowest_code != highest_code"}
    return by_hashes.get(min_items, f"size(bought_codes) >= {min_items}")


def build_measure_aggregates(activity: DataFrame) -> dict[str, Column]:
    """The aggregate of each measure present. Catalyst drops those that nothing reads later."""
    present = [name for name in MEASURE_AGGREGATES if name in activity.schema.names]
    return {
        name: F.expr(f"{MEASURE_AGGREGATES[name].format(name)} AS {name}")
        for name in present
    }


def aggregate_activity(
    activity: DataFrame, keys: Sequence[str], *extra: Column
) -> DataFrame:
    """Merge the measures per ``keys``."""
    return activity.groupBy(*keys).agg(
        *build_measure_aggregates(activity).values(), *extra
    )
