"""Track abandoned cart recovery and match cancellations to earlier purchases."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lines import IS_CANCELLED, IS_VALID_PURCHASE
from tillwise.functions.windows import before, cumulative_window
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.labels import DEFAULT_RULES, LabelRules, horizon
from tillwise.operators.sessions import sessionize_with_codes, with_completion
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import broadcast_if_small
from tillwise.plans.skew import (
    SPLIT_COLUMN,
    preceding_splits_window,
    range_split_hot_keys,
)


def _find_next_completed_sessions(sessions: DataFrame, min_items: int) -> DataFrame:
    """Add ``next_ts``, the start of the customer's next completed session, to every session.

    Each session has a row with a null ``stock_code``. A cart (a single-product session) has a
    second row, for the next completed session that contains its stock code.
    """
    session_codes = with_completion(sessions, min_items).selectExpr(
        "customer_id",
        "session_id",
        "ended",
        "item_count = 1 AS is_cart",
        "IF(completed, started, NULL) AS completion",
        "explode(array_append(codes, NULL)) AS stock_code",
    )
    lookahead_window = before(
        Window.partitionBy("customer_id", "stock_code").orderBy(F.desc("session_id"))
    )
    with_next_ts = session_codes.withColumn(
        "next_ts", F.min("completion").over(lookahead_window)
    )
    return with_next_ts.where("is_cart OR stock_code IS NULL").drop("completion")


def compute_cart_recovery(
    lines: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return the recovery status of each cart, a session in which a single stock code was bought.

    A cart is ``recovered`` if a completed session starts within ``rules.inactive_days`` of its end;
    ``same_product`` indicates whether any such session contains the cart's code. Otherwise it is
    ``open`` if the data ends before that deadline, and ``lost`` if not.

    Both lookups are running minima in reverse session order, which avoids joining carts to
    sessions. The size of each window is bounded by the date range.
    """
    find_next_sessions = partial(
        _find_next_completed_sessions, min_items=rules.min_items
    )
    sessions = materialize(
        sessionize_with_codes(lines, rules.gap_minutes, find_next_sessions)
    )
    cart_keys = ["customer_id", "session_id"]
    carts = (
        sessions.where("is_cart")
        .groupBy(*cart_keys, "ended")
        .agg(
            F.expr("max(stock_code) AS stock_code"),
            F.expr("max(IF(stock_code IS NULL, next_ts, NULL)) AS next_ts"),
            F.expr("max(IF(stock_code IS NULL, NULL, next_ts)) AS next_same_ts"),
        )
    )
    deadline = f"ended + INTERVAL {rules.inactive_days} DAYS"
    return carts.withColumn("horizon", horizon(sessions)).selectExpr(
        *cart_keys,
        "ended",
        "stock_code",
        f"""CASE WHEN next_ts <= {deadline} THEN 'recovered'
            WHEN horizon < {deadline} THEN 'open' ELSE 'lost' END AS status""",
        f"IF(next_ts <= {deadline}, next_ts, NULL) AS recovered_ts",
        f"coalesce(next_same_ts <= {deadline}, false) AS same_product",
    )


def match_cancellations_to_purchases(lines: DataFrame) -> DataFrame:
    """As-of join each cancelled line to the customer's latest purchase of the same stock code.

    Purchases with the same timestamp are aggregated under their smallest invoice number, and can
    match multiple cancellations. A null code or timestamp never matches. Cancellations and
    purchases share one timeline per customer and code, which is split into ranges for hot keys.
    """
    match_key = F.struct("customer_id", "stock_code")
    line_cols = "invoice_no", "quantity", "invoice_ts"
    keyed_lines = filter_identified_lines(lines).select(
        match_key.alias("pair"), *line_cols
    )
    cancellations = materialize(keyed_lines.where(IS_CANCELLED))
    cancelled_keys = (
        cancellations.select("pair.*").dropna().distinct().toDF("customer", "code")
    )
    join_condition = F.expr("pair.customer_id = customer AND pair.stock_code = code")
    purchase_lines = keyed_lines.where(
        f"{IS_VALID_PURCHASE} AND invoice_ts IS NOT NULL"
    )
    purchases = (
        purchase_lines.join(
            broadcast_if_small(materialize(cancelled_keys)), join_condition, "left_semi"
        )
        .groupBy("pair", "invoice_ts")
        .agg(
            F.expr(
                "struct(invoice_ts, min(invoice_no) invoice, sum(quantity) units) AS sale"
            )
        )
    )

    def carry_forward_latest_sale(split_rows: DataFrame) -> DataFrame:
        latest_per_split = split_rows.groupBy("pair", SPLIT_COLUMN).agg(
            F.max("sale").alias("sale")
        )
        previous_sale = F.max("sale").over(preceding_splits_window("pair"))
        return latest_per_split.select(
            "pair", SPLIT_COLUMN, previous_sale.alias("older")
        )

    sort_cols = [
        F.asc_nulls_first("invoice_ts"),
        F.isnull("sale"),
        "invoice_no",
        "quantity",
    ]
    timeline = materialize(
        cancellations.unionByName(purchases, allowMissingColumns=True)
    )
    split_window = cumulative_window(
        Window.partitionBy("pair", SPLIT_COLUMN).orderBy(*sort_cols)
    )
    matched = range_split_hot_keys(
        timeline, "pair", sort_cols, carry_forward_latest_sale
    ).withColumn("latest", F.coalesce(F.max("sale").over(split_window), "older"))
    return matched.where("sale IS NULL").selectExpr(
        "pair.customer_id",
        "invoice_no",
        "pair.stock_code",
        "quantity",
        "invoice_ts",
        "latest.invoice AS purchase_invoice_no",
        "latest.invoice_ts AS purchase_ts",
        "latest.units AS purchased_quantity",
        "CAST(invoice_ts - latest.invoice_ts AS BIGINT) AS delay_seconds",
    )
