"""Tests for monthly snapshots: late-arriving session data and shuffle behaviour."""

import re
from datetime import date, datetime
from unittest import mock

import duckdb
import pytest

from tests.busy_shop import generate_invoice_lines
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    checkpointed_plans,
    collect_dicts,
    create_df,
    make_line,
    get_executed_plan,
    collect_sorted_tuples,
)
from tillwise.operators import features
from tillwise.operators.features import customer_features, build_monthly_snapshots
from tillwise.operators.labels import LabelRules
from tillwise.queries.customers_sql import MONTHLY_FEATURE_SNAPSHOTS
from tillwise.schemas import INVOICE_LINES


def test_only_partially_loaded_sessions_are_evaluated_per_month(spark):
    rows = [
        make_line("prompt", f"2024-0{m}-05 10:00:00", loaded=f"2024-0{m}-06")
        for m in range(1, 7)
    ]
    # The late-arriving line merges two single-item sessions into one completed session.
    rows += [
        make_line("late", "2024-01-05 10:00:00", "A", loaded="2024-01-06"),
        make_line("late", "2024-01-05 10:15:00", "A", loaded="2024-02-06"),
        make_line("late", "2024-01-05 10:30:00", "B", loaded="2024-01-06"),
    ]
    with mock.patch.object(
        features, "merged_profiles", wraps=features.merged_profiles
    ) as merge_spy:
        snapshots = build_monthly_snapshots(create_df(spark, rows))
    per_month_rows = collect_sorted_tuples(
        merge_spy.call_args.args[0], "customer_id", "as_of"
    )
    assert per_month_rows == [("late", date(2024, 2, 1))] * 2
    rates = collect_sorted_tuples(
        snapshots.where("customer_id = 'late'"), "as_of", "abandonment_rate"
    )
    assert [rate for _, rate in rates] == [1.0, 0.0, 0.0, 1.0, 1.0]


def test_sessions_are_partitioned_by_customer_and_period_without_joins(spark, odd_shop):
    with checkpointed_plans(spark) as intermediate_plans:
        snapshots = build_monthly_snapshots(odd_shop.lines())
    plan = "".join(intermediate_plans) + get_executed_plan(snapshots)
    assert re.search(r"hashpartitioning\(customer_id#\d+, period", plan)
    assert not re.search("Join|description|country", plan)


@pytest.mark.parametrize("period_slots", [5, features.PERIOD_SLOTS])
def test_handles_late_null_and_duplicate_lines_regardless_of_period_size(
    spark, monkeypatch, period_slots
):
    monkeypatch.setattr(features, "PERIOD_SLOTS", period_slots)
    rows = [*generate_invoice_lines(), make_line(None, None, loaded="2025-06-09")]
    rows.append(
        make_line(
            "no invoice", "2024-01-05 10:00:00", invoice=None, loaded="2024-01-06"
        )
    )
    table = duckdb.from_arrow(create_arrow_table(rows, INVOICE_LINES))
    expected = table.query("invoice_lines", MONTHLY_FEATURE_SNAPSHOTS).fetchall()
    assert_same_rows(
        collect_sorted_tuples(build_monthly_snapshots(create_df(spark, rows))), expected
    )


@pytest.mark.parametrize("min_items", [1, 3])
def test_snapshot_matches_point_in_time_features_with_custom_rules(spark, min_items):
    lines = create_df(spark, generate_invoice_lines())
    rules = LabelRules(gap_minutes=25, min_items=min_items)
    snapshot = (
        build_monthly_snapshots(lines, rules)
        .where("as_of = '2024-04-01'")
        .drop("as_of")
    )
    as_of_lines = lines.where(
        "loaded_on <= '2024-04-01' AND invoice_ts < TIMESTAMP_NTZ '2024-04-01'"
    )
    assert_same_rows(
        collect_dicts(snapshot),
        collect_dicts(customer_features(as_of_lines, datetime(2024, 4, 1), rules)),
    )


@pytest.mark.parametrize(
    "rows", [[], [make_line(None), make_line(time=None)]], ids=["empty", "never known"]
)
def test_snapshots_are_empty_without_valid_lines(spark, rows):
    assert collect_sorted_tuples(build_monthly_snapshots(create_df(spark, rows))) == []


def test_rejects_null_load_date(spark):
    with pytest.raises(ValueError, match="loaded_on"):
        build_monthly_snapshots(
            create_df(spark, [make_line(), (*make_line()[:-1], None)])
        )
