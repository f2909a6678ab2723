"""Tests for the discount bandit and its replays against a sequential reference implementation."""

from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests.brute_force import ReferenceBandit
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    stopping_at,
    collect_sorted_tuples,
    write_rows,
)
from tillwise.errors import MissingModelError
from tillwise.jobs.training import teach_bandit
from tillwise.models.bandit import CONTEXT_FEATURES, Bandit, load_saved_bandit
from tillwise.models.registry import ModelRegistry
from tillwise.queries.customers_sql import CUSTOMER_FEATURES
from tillwise.queries.discounts_sql import VALID_FEEDBACK
from tillwise.queries.requests_sql import ACCEPTED_REQUESTS, REQUEST_TIMES
from tillwise.schemas import DISCOUNT_FEEDBACK
from tillwise.sources import versions


def _get_decision_fields(decision: dict) -> dict:
    return {"score": decision["score"], "discount": decision["discount"]}


def _get_request_identifiers(request: dict) -> dict:
    return {"request_id": request["request_id"], "user_id": request["user_id"]}


def _replay_feedback(shop) -> list[dict]:
    bandit = ReferenceBandit()
    steps = Counter()
    rows = []
    for outcome in shop.sql(
        f"{VALID_FEEDBACK} ORDER BY outcome_ts NULLS LAST, feedback_id"
    ):
        customer = outcome["customer_id"]
        steps[customer] += 1
        rows.append(
            {"feedback_id": outcome["feedback_id"], "customer_id": customer}
            | {"step": steps[customer]}
            | _get_decision_fields(bandit.decide(customer, outcome))
            | {
                "given_discount": outcome["given_discount"],
                "purchased": outcome["purchased"],
            }
        )
        bandit.learn(outcome)
    return rows


def test_request_discounts(any_shop):
    bandit = ReferenceBandit(any_shop)
    expected = [
        _get_request_identifiers(r)
        | {"has_state": r["user_id"] in bandit.states}
        | bandit.decide(r["user_id"], r)
        for r in any_shop.sql(ACCEPTED_REQUESTS)
    ]
    assert {row["discount"] for row in expected} == {0, 5, 10}
    assert_same_rows(any_shop.run("request_discounts"), expected)


def test_discounts_for_all_customers_after_training(any_shop):
    bandit, expected = ReferenceBandit(any_shop), []
    for outcome in any_shop.sql(VALID_FEEDBACK):
        bandit.learn(outcome)
    for row in any_shop.sql(CUSTOMER_FEATURES):
        customer = row["customer_id"]
        decision = {"score": None, "discount": None}
        if None not in row.values() and row["last_purchase_days"] >= 0:
            decision = _get_decision_fields(bandit.decide(customer, row))
        expected.append(
            {"customer_id": customer, "has_state": customer in bandit.states} | decision
        )
    assert_same_rows(any_shop.run("discount_bandit_job"), expected)


def test_point_in_time_discounts(any_shop):
    bandit = ReferenceBandit(any_shop)
    outcome_counts = Counter()
    expected = []
    pending_feedback = any_shop.sql(f"{VALID_FEEDBACK} ORDER BY logged_ts DESC")
    for request in any_shop.sql(
        f"FROM ({ACCEPTED_REQUESTS}) JOIN ({REQUEST_TIMES}) USING (request_id) ORDER BY received_ts"
    ):
        while (
            pending_feedback
            and pending_feedback[-1]["logged_ts"] < request["received_ts"]
        ):
            outcome_counts[pending_feedback[-1]["customer_id"]] += 1
            bandit.learn(pending_feedback.pop())
        decision = _get_decision_fields(bandit.decide(request["user_id"], request))
        expected.append(
            _get_request_identifiers(request)
            | {"known_outcomes": outcome_counts[request["user_id"]]}
            | decision
        )
    assert_same_rows(any_shop.run("point_in_time_discounts"), expected)


def test_replay(any_shop):
    assert_same_rows(any_shop.run("bandit_replay"), _replay_feedback(any_shop))


def test_policy_values(any_shop):
    replayed = _replay_feedback(any_shop)
    expected = []
    for policy, fixed_discount in {
        "bandit": None,
        "always_0": 0,
        "always_5": 5,
        "always_10": 10,
    }.items():
        actions = (
            row["discount"] if fixed_discount is None else fixed_discount
            for row in replayed
        )
        rows = [
            row
            for row, action in zip(replayed, actions)
            if row["given_discount"] == action
        ]
        purchases = [r["purchased"] for r in rows]
        discounts = [r["given_discount"] for r in rows]
        expected.append(
            (policy, len(rows), sum(purchases), fmean(purchases), fmean(discounts))
        )
    assert_same_rows(
        [tuple(row.values()) for row in any_shop.run("bandit_policy_value")], expected
    )


def test_alpha_sweep(any_shop):
    bandit = ReferenceBandit(any_shop)
    requests = any_shop.sql(ACCEPTED_REQUESTS)
    expected = []
    for alpha in (0.0, 0.25, 0.5, 1.0, 2.0):
        bandit.alpha = alpha
        decisions = [bandit.decide(request["user_id"], request) for request in requests]
        for discount in (0, 5, 10):
            scores = [
                decision["score"]
                for decision in decisions
                if decision["discount"] == discount
            ]
            expected.append(
                (alpha, discount, len(scores), fmean(scores) if scores else None)
            )
    assert_same_rows(
        [tuple(row.values()) for row in any_shop.run("bandit_alpha_sweep")], expected
    )


def test_declined_offers_lower_discount_and_invalid_features_yield_null(spark):
    features = (15, 24.5, 0.1, 7, 0.2)
    histories = {
        "once": [0],
        "twice": [0, 0],
        "never": [0] * 11,
        "rarely": [1] + [0] * 10,
    }
    outcomes = [
        (customer, purchased)
        for customer, history in histories.items()
        for purchased in history
    ]
    feedback = [
        (i, None, customer, *features, 5, purchased)
        for i, (customer, purchased) in enumerate(outcomes)
    ]
    bandit = Bandit.untrained(spark).learn(
        create_df(spark, feedback, DISCOUNT_FEEDBACK)
    )

    requests = [(customer, *map(float, features)) for customer in ["new", *histories]]
    requests += [
        ("future", 1.0, 1.0, 0.0, -1.0, 0.0),
        ("nan", 1.0, float("nan"), 0.0, 1.0, 0.0),
    ]
    decisions_df = bandit.decide(
        spark.createDataFrame(requests, ["who", *CONTEXT_FEATURES]), "who"
    )
    assert dict(collect_sorted_tuples(decisions_df, "who", "discount")) == {
        "new": 10,
        "once": 10,
        "twice": 5,
        "never": 0,
        "rarely": 5,
        "future": None,
        "nan": None,
    }


def test_loads_only_committed_versions(odd_shop):
    states_df = odd_shop.table("bandit_states")
    versions_df = odd_shop.table("bandit_versions")
    older_bandit = load_saved_bandit(states_df, versions_df, "20241101_000000").bandit
    assert older_bandit.alpha == 1.5
    assert ("123456789012345",) in collect_sorted_tuples(
        older_bandit.state, "customer_id"
    )
    with pytest.raises(MissingModelError, match="20241231_000000"):
        load_saved_bandit(states_df, versions_df, "20241231_000000")
    with pytest.raises(MissingModelError):
        load_saved_bandit(states_df, versions_df.limit(0))


def test_feedback_is_applied_exactly_once_across_failures_and_reruns(spark, odd_shop):
    models_dir = odd_shop.imported_bandit()
    feedback_path = odd_shop.path("discount_feedback")

    def load_state(version: str) -> list[dict]:
        [bandit] = ModelRegistry(spark, models_dir).load(Bandit, version=version)
        assert (bandit.alpha, list(bandit.discounts)) == (0.8, [0, 5, 10])
        return collect_dicts(bandit.state.select("customer_id", "a", "b"))

    imported_state = load_state("latest")
    with stopping_at(models_dir):
        teach_bandit(spark, feedback_path, models_dir)
    assert_same_rows(load_state("latest"), imported_state)

    first_run, second_run = (
        teach_bandit(spark, feedback_path, models_dir) for _ in range(2)
    )
    merged_state = [
        {k: row[k] for k in imported_state[0]}
        for row in odd_shop.run("merge_bandit_state")
    ]
    assert first_run["based_on"] < first_run["version"] < second_run["version"]
    assert_same_rows(load_state(first_run["based_on"]), imported_state)
    assert_same_rows(load_state(first_run["version"]), merged_state)
    assert_same_rows(load_state(second_run["version"]), merged_state)


def test_versions_store_only_deltas_between_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PIECES_PER_MERGE", 3)
    models_dir = f"{tmp_path}/models"
    all_feedback = []
    for i, customer in enumerate("abacda"):
        all_feedback.append((i, None, customer, 1, 1.0, 0.0, i, 0.0, 5, 1))
        feedback_path = write_rows(
            tmp_path / f"{i}.parquet", all_feedback, DISCOUNT_FEEDBACK
        )
        teach_bandit(
            spark,
            feedback_path,
            models_dir,
            alpha=0.5 if i == 1 else None,
            new_bandit=i == 0,
        )

    def get_row_counts(table: str) -> list[int]:
        return [
            pq.read_table(path).num_rows
            for path in sorted(tmp_path.glob(f"*/*/*/{table}"))
        ]

    assert get_row_counts("learned") == get_row_counts("state") == [1, 1, 1, 3, 1, 1]
    [latest] = ModelRegistry(spark, models_dir).load(Bandit)
    ModelRegistry(spark, f"{tmp_path}/elsewhere").publish(latest)
    [republished] = ModelRegistry(spark, f"{tmp_path}/elsewhere").load(Bandit)
    batch_trained = Bandit.untrained(spark).learn(
        create_df(spark, all_feedback, DISCOUNT_FEEDBACK)
    )
    columns = "customer_id", "total_updates", "a", "b"
    assert_same_rows(
        collect_sorted_tuples(republished.state, *columns),
        collect_sorted_tuples(batch_trained.state, *columns),
    )
    assert (republished.alpha, republished.learned.count()) == (0.5, 6)
