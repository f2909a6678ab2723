"""Tests for cart recovery results and shuffle counts, with and without hot customer keys."""

import duckdb
import pytest

from tests.busy_shop import generate_invoice_lines
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    checkpointed_plans,
    create_df,
    limits,
    make_line,
    get_executed_plan,
    collect_sorted_tuples,
)
from tillwise.operators.follow_ups import compute_cart_recovery
from tillwise.operators.labels import LabelRules
from tillwise.operators.sessions import sessionize_with_codes
from tillwise.queries.customers_sql import ABANDONED_CART_RECOVERY
from tillwise.schemas import INVOICE_LINES
from tillwise.settings import HOT_KEY_ROWS, TASK_ROWS


def test_plan_without_hot_keys_has_three_shuffles_and_no_join(spark):
    with checkpointed_plans(spark) as plans:
        carts_df = compute_cart_recovery(create_df(spark, generate_invoice_lines()))
    full_plan = "".join(plans) + get_executed_plan(carts_df)
    # One shuffle each by slot, customer and cart.
    assert full_plan.count("Exchange hashpartitioning") == 3 and "Join" not in full_plan


@pytest.mark.parametrize(
    "limit", [1, 50, 100_000], ids=["all hot", "one hot", "none hot"]
)
def test_null_and_duplicate_lines_match_sql_at_any_hot_key_threshold(spark, limit):
    table = duckdb.from_arrow(
        create_arrow_table(generate_invoice_lines(), INVOICE_LINES)
    )
    expected = table.query("invoice_lines", ABANDONED_CART_RECOVERY).fetchall()
    with limits(spark, {HOT_KEY_ROWS: limit}):
        assert_same_rows(
            collect_sorted_tuples(
                compute_cart_recovery(create_df(spark, generate_invoice_lines()))
            ),
            expected,
        )


def test_only_hot_keys_span_multiple_partitions(spark):
    with limits(spark, {HOT_KEY_ROWS: 50, "spark.sql.adaptive.enabled": "false"}):
        sessions_df = sessionize_with_codes(create_df(spark, generate_invoice_lines()))
        partitions_df = sessions_df.selectExpr(
            "customer_id", "spark_partition_id()"
        ).distinct()
        multi_partition_df = (
            partitions_df.groupBy("customer_id").count().where("count > 1")
        )
        assert collect_sorted_tuples(multi_partition_df, "customer_id") == [("1",)]


def test_partition_count_scales_with_purchased_codes(spark):
    num_customers = 2 * spark.sparkContext.defaultParallelism
    lines_df = create_df(spark, [make_line(str(i)) for i in range(num_customers)])
    with limits(spark, {TASK_ROWS: 4}):
        assert sessionize_with_codes(lines_df).rdd.getNumPartitions() == num_customers


@pytest.mark.parametrize(
    ("min_items", "day", "same_product"), [(1, 2, True), (2, 3, True), (3, 4, False)]
)
def test_recovery_requires_min_items(spark, min_items, day, same_product):
    visits = enumerate(["A", "B", "AB", "BCD"], 1)
    rows = [
        make_line(time=f"2024-12-0{d} 10:00:00", code=code)
        for d, codes in visits
        for code in codes
    ]
    carts_df = compute_cart_recovery(
        create_df(spark, rows), LabelRules(min_items=min_items)
    )
    [first_cart] = carts_df.where("session_id = 1").collect()
    assert (first_cart.recovered_ts.day, first_cart.same_product) == (day, same_product)


def test_session_without_purchases_extends_observation_window(spark):
    rows = [
        make_line("1", "2024-01-01 10:00:00"),
        make_line("2", "2024-06-01 10:00:00", invoice="C1"),
    ]
    assert collect_sorted_tuples(
        compute_cart_recovery(create_df(spark, rows)), "customer_id", "status"
    ) == [("1", "lost")]


def test_empty_input_returns_no_carts(spark):
    assert collect_sorted_tuples(compute_cart_recovery(create_df(spark, []))) == []
