"""Tests for label and feature boundary conditions and for sketch-based estimates."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import index_by_key, create_df, make_line, collect_sorted_tuples
from tillwise.operators import labels
from tillwise.operators.cleaning import cleaning_report
from tillwise.operators.features import MEASURES, customer_features
from tillwise.operators.follow_ups import (
    compute_cart_recovery,
    match_cancellations_to_purchases,
)
from tillwise.operators.profiling import compute_feature_quantiles
from tillwise.queries.customers_sql import CUSTOMER_FEATURES
from tillwise.queries.products_sql import PURCHASES

BOUNDARY_LINES = [
    # A gap of exactly 15 minutes, a cancellation inside a completed session, then a 15m 1s gap.
    make_line("steady", "2024-12-09 10:00:00", "A0001", 6, "1", "2.50"),
    make_line("steady", "2024-12-09 10:15:00", "B0001", 150, "2"),
    make_line("steady", "2024-12-09 10:20:00", "B0001", -2, "C3"),
    make_line("steady.0", "2024-12-09 10:35:01", "C0001", 4, "4", "3.00"),
    # Exactly 61 days before the end of the observation window, and one second less.
    make_line("gone", "2024-10-09 12:00:00", "A0001", 1, "5", "2.50"),
    make_line("gone", "2024-10-09 12:00:00", "B0001", 1, "5"),
    make_line("half", "2024-10-09 12:00:01", "A0001", 2, "6", "2.50"),
    make_line("half", "2024-10-09 12:00:01", "SHIP", 2, "6", "4.00"),
    # Two lines with the same stock code don't complete a session.
    make_line("half", "2024-09-01 09:00:00", "D0001", 1, "7", "5.00"),
    make_line("half", "2024-09-01 09:00:00", "D0001", 3, "7", "5.00"),
    # A cancellation extends the observation window; a line with a null customer ID doesn't.
    make_line("returner", "2024-12-09 12:00:00", "A0001", -1, "C8", "2.50"),
    make_line(None, "2024-12-31 00:00:00"),
    make_line("undated", None, "A0001", 1, None, None),
    make_line("undated", None, "B0001", None, None),
]


def test_features_at_boundary_values(spark):
    features_df = customer_features(
        create_df(spark, BOUNDARY_LINES), datetime(2024, 12, 9, 11)
    )
    assert collect_sorted_tuples(features_df) == [
        ("gone", 1, 1.0, 0.0, 60, Decimal("3.50"), 1.0, 1),
        ("half", 2, 2.0, 0.0, 60, Decimal("33.00"), 0.5, 0),
        ("returner", 1, 0.0, 1.0, -1, Decimal("-2.50"), 1.0, 1),
        ("steady", 4, 27.5, 0.25, 0, Decimal("175.00"), 0.25, 0),
        ("undated", 0, 1.0, 0.0, None, Decimal("0"), 1.0, 1),
    ]


def test_abandonment_summary_respects_label_rules(spark):
    lines_df = create_df(spark, BOUNDARY_LINES)
    assert collect_sorted_tuples(labels.abandonment_summary(lines_df)) == [
        (13, 2, 6, 1, 8, 800 / 13)
    ]
    lenient_rules = labels.LabelRules(gap_minutes=16, inactive_days=61)
    assert collect_sorted_tuples(
        labels.abandonment_summary(lines_df, lenient_rules)
    ) == [(13, 2, 5, 0, 5, 500 / 13)]


@pytest.mark.parametrize(("min_items", "abandoned"), [(1, 1), (2, 2), (3, 5), (4, 9)])
def test_session_completion_requires_min_items(spark, min_items, abandoned):
    codes_by_day = {1: [None], 2: ["A"], 3: ["A", "B", "A"], 4: ["A", "B", "B", "C"]}
    rows = [
        make_line(time=f"2024-12-0{day} 10:{10 * position:02d}:00", code=code)
        for day, codes in codes_by_day.items()
        for position, code in enumerate(codes)
    ]
    lines_df = create_df(spark, rows)
    rules = labels.LabelRules(min_items=min_items)
    assert labels.label_lines(lines_df, rules).where("abandoned").count() == abandoned
    features_df = customer_features(lines_df, datetime(2025, 1, 1), rules)
    assert collect_sorted_tuples(features_df, "abandonment_rate") == [(abandoned / 9,)]


def test_cart_recovery_window_is_sixty_days_inclusive(spark):
    def make_session(customer: str, time: str, *codes: str) -> list[tuple]:
        return [make_line(customer, f"2024-{time}", code) for code in codes]

    rows = [
        row
        for customer in "abc"
        for row in make_session(customer, "01-01 10:00:00", "A", "A")
    ]
    rows += make_session("a", "01-05 10:00:00", "B", "C") + make_session(
        "a", "03-01 10:00:00", "A", "C"
    )
    rows += make_session("b", "01-05 10:00:00", "a", "C") + make_session(
        "b", "03-01 10:00:01", "A", "C"
    )
    rows += make_session("c", "03-01 10:00:01", "A", "C")
    rows += make_session("d", "01-01 10:00:01", "A") + make_session(
        "e", "01-01 10:00:02", "A"
    )
    assert collect_sorted_tuples(
        compute_cart_recovery(create_df(spark, rows)),
        "customer_id",
        "status",
        "same_product",
    ) == [
        ("a", "recovered", True),
        ("b", "recovered", False),
        ("c", "lost", False),
        ("d", "lost", False),
        ("e", "open", False),
    ]


def test_cancellations_match_purchases_across_hot_key_ranges(spark, cluster_plans):
    start = datetime(2024, 5, 1)
    rows = [
        make_line(time=str(start + timedelta(seconds=s)), invoice=f"C{s}")
        for s in range(300)
    ]
    rows += [
        make_line(time=str(start + timedelta(seconds=s)), invoice=str(s))
        for s in (10, 200)
    ]
    actual = collect_sorted_tuples(
        match_cancellations_to_purchases(create_df(spark, rows)),
        "invoice_ts",
        "delay_seconds",
    )
    assert [delay for _, delay in actual] == [None] * 10 + [*range(190), *range(100)]


def test_reports_handle_empty_input(spark):
    empty_df = create_df(spark, [])
    assert collect_sorted_tuples(labels.abandonment_summary(empty_df)) == [
        (0, 0, 0, 0, 0, None)
    ]
    assert collect_sorted_tuples(cleaning_report(empty_df)) == [(0,) * 6]
    assert [
        row[2:]
        for row in collect_sorted_tuples(labels.sweep_label_thresholds(empty_df))
    ] == [(0,) * 4] * 9
    quantiles_df = compute_feature_quantiles(
        customer_features(empty_df, datetime(2025, 1, 1))
    )
    assert (
        collect_sorted_tuples(quantiles_df, "customers", "quantile") == [(0, None)] * 30
    )


def test_approx_quantiles_are_within_rank_tolerance(any_shop):
    features = any_shop.sql(CUSTOMER_FEATURES)
    rows = any_shop.run("approx_feature_quantiles")
    assert len({(row["feature"], row["percentile"]) for row in rows}) == 5 * len(
        MEASURES
    )
    for row in rows:
        values = sorted(
            float(f[row["feature"]]) for f in features if f[row["feature"]] is not None
        )
        target_rank = len(values) * row["percentile"] / 100
        tolerance = 0.001 * len(values) + 1
        min_rank = bisect_left(values, row["quantile"]) + 1
        max_rank = bisect_right(values, row["quantile"])
        assert row["customers"] == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_buyer_counts_are_within_tolerance(any_shop):
    estimates = index_by_key(any_shop.run("approx_item_buyers"), "stock_code")
    exact = any_shop.sql(
        f"SELECT stock_code, count(*), count(DISTINCT customer_id) FROM ({PURCHASES}) GROUP BY 1"
    )
    assert len(estimates) == len(exact)
    for code, line_count, buyer_count in (row.values() for row in exact):
        assert (
            1
            <= estimates[code]["buyers"]
            <= estimates[code]["line_count"]
            == line_count
        )
        assert estimates[code]["buyers"] == pytest.approx(buyer_count, rel=0.05, abs=2)


def test_approx_active_customer_counts_are_within_tolerance(any_shop):
    estimates = index_by_key(any_shop.run("approx_active_customers"), "sale_date")
    exact = any_shop.sql("""WITH sales AS (
            SELECT invoice_ts::DATE AS sold, split_part(customer_id, '.', 1) AS customer
            FROM invoice_lines
            WHERE customer_id IS NOT NULL AND quantity > 0
              AND coalesce(invoice_no, '') NOT LIKE 'C%'
        )
        SELECT today, count(*) FILTER (sold = today), count(DISTINCT customer)
        FROM (SELECT DISTINCT sold AS today FROM sales)
        JOIN sales ON sold BETWEEN today - 60 AND today
        GROUP BY today""")
    assert len(estimates) == len(exact)
    for day, line_count, customer_count in (row.values() for row in exact):
        assert estimates[day]["purchase_lines"] == line_count
        assert estimates[day]["active_customers"] == pytest.approx(
            customer_count, rel=0.05, abs=3
        )
