"""Tests for the attention forecaster and the discount policy."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import area_under_roc
from tests.support import index_by_key, collect_dicts, collect_sorted_tuples
from tillwise.models import forecast
from tillwise.models.policy import DiscountPolicy, Objective, build_offer_steps
from tillwise.models.registry import ModelRegistry
from tillwise.operators.requests import REQUIRED_FEATURE_COLUMNS
from tillwise.plans.scratch import materialize
from tillwise.queries.customers_sql import CUSTOMER_SESSIONS
from tillwise.queries.requests_sql import ACCEPTED_REQUESTS


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    series = [
        rng.normal(size=(n, len(forecast.SESSION_FEATURES))).tolist() for n in (1, 6, 3)
    ]
    batch = pa.table({"series": series, "abandoned": labels})
    weights = forecast.init_weights()

    def compute_loss(params: np.ndarray) -> float:
        return -np.log(np.abs(1 - labels - forecast.chances(params, batch))).mean()

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.allclose(
        forecast.log_loss_gradient(weights, weights, batch),
        numerical_gradient,
        atol=1e-7,
    )


def test_forecast_covers_all_sessions_of_all_customers(any_shop):
    rows = any_shop.run("sequence_abandonment_forecast")
    session_counts = any_shop.sql(
        f"""SELECT customer_id, count(*) AS sessions FROM ({CUSTOMER_SESSIONS})
        WHERE started < '2025-01-01' GROUP BY customer_id"""
    )
    assert {r["customer_id"]: r["sessions"] for r in rows} == dict(
        r.values() for r in session_counts
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_forecast_beats_random_baseline_on_held_out_customers(shop):
    rows = shop.run("sequence_abandonment_forecast")
    holdout_rows = [
        row for row in rows if row["is_test"] and row["backtest_abandoned"] is not None
    ]
    labels = [row["backtest_abandoned"] for row in holdout_rows]
    assert (
        area_under_roc(labels, [row["backtest_probability"] for row in holdout_rows])
        > 0.65
    )


def test_policy_scores_every_valid_request(any_shop):
    rows = index_by_key(any_shop.run("reinforcement_discount_policy"), "request_id")
    assert set(rows) == {row["request_id"] for row in any_shop.sql(ACCEPTED_REQUESTS)}
    for row in rows.values():
        assert sum(row["chances"]) == pytest.approx(1)
        assert row["discount"] == 5 * np.argmax(row["chances"])


def _simulate_offer_steps(spark, purchase_probability_fn, offers_per_customer: int):
    """Simulate offer steps with random discounts and a known purchase probability function."""
    rng, requests, feedback = random.Random(3), [], []
    for customer in range(12_000 // offers_per_customer):
        is_abandoner, past_discounts = customer % 2, []
        for step in range(offers_per_customer):
            request_id = len(requests)
            discount = rng.choice([0, 5, 10])
            purchased = int(
                rng.random()
                < purchase_probability_fn(is_abandoner, discount, past_discounts)
            )
            timestamp = datetime(2025, 1, 1) + timedelta(hours=step)
            requests.append(
                (
                    request_id,
                    str(customer),
                    timestamp,
                    3.0,
                    5.0,
                    0.0,
                    9.0,
                    float(is_abandoner),
                )
            )
            feedback.append((request_id, request_id, discount, purchased, timestamp))
            past_discounts.append(discount)
    return _build_offer_steps(spark, requests, feedback)


def _build_offer_steps(spark, requests: list[tuple], feedback: list[tuple]):
    request_columns = [
        "request_id",
        "user_id",
        "received_ts",
        *REQUIRED_FEATURE_COLUMNS,
    ]
    feedback_columns = [
        "feedback_id",
        "request_id",
        "given_discount",
        "purchased",
        "outcome_ts",
    ]
    input_dfs = spark.createDataFrame(requests, request_columns), spark.createDataFrame(
        feedback, feedback_columns
    )
    return materialize(build_offer_steps(*input_dfs))


def test_purchase_is_attributed_to_converting_discount(spark):
    before_request_ts, request_ts, first_outcome_ts, second_outcome_ts = (
        datetime(2025, 1, 1, hour) for hour in range(4)
    )
    outcomes_by_request = {
        1: [(0, 0, first_outcome_ts), (10, 1, second_outcome_ts)],
        2: [
            (10, 1, before_request_ts),
            (5, 0, second_outcome_ts),
            (0, 0, first_outcome_ts),
        ],
        3: [(5, 1, None), (10, 1, second_outcome_ts)],
        4: [(5, 1, before_request_ts)],
        5: [(5, 1, None)],
    }
    requests = [
        (request_id, "7", request_ts, 1.0, 1.0, 0.0, 1.0, 0.0)
        for request_id in outcomes_by_request
    ]
    feedback = [
        (request_id, *outcome)
        for request_id, outcomes in outcomes_by_request.items()
        for outcome in outcomes
    ]
    steps_df = _build_offer_steps(
        spark, requests, [(i, *outcome) for i, outcome in enumerate(feedback)]
    )
    expected = [(1, 10, 1), (2, 0, 0), (3, 10, 1), (4, None, None), (5, 5, 1)]
    assert (
        collect_sorted_tuples(steps_df, "request_id", "given_discount", "purchased")
        == expected
    )


def test_policy_discounts_only_price_sensitive_customers(spark, tmp_path):
    steps_df = _simulate_offer_steps(
        spark,
        lambda is_abandoner, discount, _: 0.05 * discount if is_abandoner else 0.5,
        1,
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(DiscountPolicy.fit(steps_df))
    [policy] = registry.load(DiscountPolicy)
    assert all(
        r["discount"] == 10 * (int(r["user_id"]) % 2)
        for r in collect_dicts(policy.decide(steps_df))
    )
    [estimate] = collect_dicts(policy.estimated_reward(steps_df))
    assert estimate["policy_reward"] > 1.2 * estimate["logged_reward"]


@pytest.mark.parametrize(("future_weight", "first_discount"), [(0.0, 10), (0.9, 0)])
def test_policy_trades_off_immediate_and_future_reward(
    spark, future_weight, first_discount
):
    steps_df = _simulate_offer_steps(
        spark,
        lambda _, discount, history: (
            1 - history[0] / 10 if history else 0.03 * discount
        ),
        2,
    )
    policy = DiscountPolicy.fit(steps_df, Objective(future_weight=future_weight))
    first_offers = collect_dicts(policy.decide(steps_df.where("step = 0")))
    assert {row["discount"] for row in first_offers} == {first_discount}
