"""Tests for model publishing and offer serving."""

import re
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force import (
    ReferenceBandit,
    dense_matrix,
    descriptions,
    group_ranked_rows,
)
from tests.support import assert_same_rows, index_by_key, collect_dicts
from tillwise.errors import MissingModelError
from tillwise.jobs.serving import serve_offers
from tillwise.jobs.tuning import best_place, tune_and_publish
from tillwise.models.bandit import Bandit
from tillwise.models.forecast import SequenceForecaster
from tillwise.models.policy import DiscountPolicy
from tillwise.models.registry import ModelRegistry
from tillwise.models.risk import INPUT_FEATURES, RiskClassifier
from tillwise.operators.evaluation import with_holdout
from tillwise.plans.scratch import materialize
from tillwise.queries.customers_sql import CUSTOMER_FEATURES, INACTIVE_CUSTOMERS
from tillwise.queries.discounts_sql import BANDIT_STATE_FROM_FEEDBACK
from tillwise.queries.products_sql import ITEM_POPULARITY
from tillwise.queries.requests_sql import ACCEPTED_REQUESTS, VALIDATE_REQUESTS


def _make_price_fn(shop):
    prices = {row["stock_code"]: row["price"] for row in shop.sql("FROM prices")}

    def get_price(code: str, discount: int) -> Decimal:
        unrounded_price = prices.get(code, Decimal(10)) * (100 - discount) / 100
        return unrounded_price.quantize(Decimal("0.01"), ROUND_HALF_UP)

    return get_price


def test_offers_combine_validation_discounts_recommendations_and_prices(any_shop):
    offers = index_by_key(any_shop.run("serve_offers_job"), "request_id")
    recommendations = group_ranked_rows(
        any_shop.run("recommend_for_requests"), "request_id"
    )
    bandit = ReferenceBandit(any_shop)
    get_price = _make_price_fn(any_shop)
    requests = any_shop.sql(VALIDATE_REQUESTS)
    assert len(offers) == len(requests)
    for request in requests:
        _, user_id, error, risk, discount_text, products = offers[
            request["request_id"]
        ].values()
        assert (user_id, error) == (request["user_id"], request["error"])
        if error:
            assert risk is discount_text is products is None
            continue
        discount = bandit.decide(user_id, request)["discount"]
        assert discount_text == f"{discount}%"
        assert [tuple(product.values()) for product in products] == [
            (
                code,
                description,
                round(score, 2),
                get_price(code, 0),
                get_price(code, discount),
            )
            for *_, code, description, score, _ in (
                row.values() for row in recommendations[request["request_id"]]
            )
        ]


def test_risk_uses_request_spend_with_fallback_to_customer_features(spark, any_shop):
    inputs = any_shop.sql(
        f"""SELECT request_id, {", ".join(f"sent.{name}" for name in INPUT_FEATURES[:-1])},
            coalesce((body ->> '$.features.TotalSpent')::DOUBLE, total_spent, 0) AS total_spent
        FROM ({ACCEPTED_REQUESTS}) AS sent
        JOIN (SELECT DISTINCT * FROM offer_requests) USING (request_id)
        LEFT JOIN ({CUSTOMER_FEATURES}) ON customer_id = user_id"""
    )
    model = RiskClassifier.fit(
        with_holdout(materialize(any_shop.features())).where("NOT is_test")
    )
    offers = index_by_key(any_shop.run("serve_offers_job"), "request_id")
    for row in collect_dicts(model.score(spark.createDataFrame(inputs))):
        offer = offers[row["request_id"]]
        assert offer["abandonment_probability"] == pytest.approx(row["probability"])


def test_risk_is_higher_for_inactive_customers(shop):
    offers = index_by_key(shop.run("serve_offers_job"), "request_id")
    risks = {True: [], False: []}
    for request in shop.sql(ACCEPTED_REQUESTS):
        offer = offers[request["request_id"]]
        risks[request["last_purchase_days"] > 60].append(
            offer["abandonment_probability"]
        )
    assert fmean(risks[True]) > fmean(risks[False]) + 0.3


def test_serving_error_lists_missing_models(spark, odd_shop, tmp_path):
    unused_path = str(tmp_path)
    with pytest.raises(MissingModelError, match="classifier, recommender in"):
        serve_offers(
            spark,
            unused_path,
            unused_path,
            unused_path,
            odd_shop.imported_bandit(),
            unused_path,
        )


def test_win_back_offers(any_shop):
    bandit = ReferenceBandit(any_shop)
    get_price = _make_price_fn(any_shop)
    recommendations = group_ranked_rows(
        any_shop.run("train_recommender_job"), "customer_id"
    )
    popular_fallback = any_shop.sql(
        f"SELECT *, 0 AS score, 'popular' AS type FROM ({ITEM_POPULARITY}) WHERE rank = 1"
    )
    inactive_query = (
        f"FROM ({INACTIVE_CUSTOMERS}) JOIN ({CUSTOMER_FEATURES}) USING (customer_id)"
    )
    expected = []
    for row in any_shop.sql(inactive_query):
        customer = row["customer_id"]
        discount = None
        offer_price = None
        top_item = recommendations.get(customer, popular_fallback)[0]
        if row["last_purchase_days"] >= 0:
            discount = bandit.decide(customer, row)["discount"]
            offer_price = get_price(top_item["stock_code"], discount)
        product = [
            top_item[name] for name in ("stock_code", "description", "score", "type")
        ]
        history = row["idle_days"], row["total_spent"]
        expected.append((customer, *history, discount, *product, offer_price))
    assert_same_rows(
        [tuple(row.values()) for row in any_shop.run("win_back_offers")], expected
    )


def test_published_models_are_all_loaded(any_shop):
    [summary] = any_shop.run("publish_models_job")
    matrix = dense_matrix(any_shop)
    scored = any_shop.run("train_classifier_job")
    states = any_shop.sql(BANDIT_STATE_FROM_FEEDBACK)
    assert re.fullmatch(r"\d{8}_\d{6}", summary["model_version"])
    assert list(summary.values())[1:] == pytest.approx(
        [
            len(scored),
            fmean(row["probability"] for row in scored),
            *matrix.values.shape,
            (matrix.svd[0] ** 2).sum(),
            len(descriptions(any_shop)),
            len(states),
            sum(sum(state["a"][::6]) for state in states),
        ]
    )


def test_mean_risk_is_close_to_abandonment_rate(shop):
    abandonment_rate = fmean(row["target"] for row in shop.sql(CUSTOMER_FEATURES))
    assert shop.run("publish_models_job")[0]["mean_probability"] == pytest.approx(
        abandonment_rate, abs=0.05
    )


def test_tuning_picks_first_candidate_on_ties_and_ranks_null_scores_last():
    cases = [0.1, 0.3, 0.3], [None, 0.0], [None, None]
    assert list(map(best_place, cases)) == [1, 1, 0]


class _FailingSaveModel(DiscountPolicy):
    def save(self, folder: str) -> None:
        raise OSError("stopped midway")


def test_publish_updates_latest_version_atomically(spark, tmp_path):
    def load_weights(version: str) -> list[float]:
        fresh_registry = ModelRegistry(spark, str(tmp_path))
        models = fresh_registry.load(
            SequenceForecaster, DiscountPolicy, version=version
        )
        return [model.weights.item() for model in models]

    registry = ModelRegistry(spark, str(tmp_path))
    old_weights = np.array([1.0])
    new_weights = np.array([2.0])
    first_version = registry.publish(
        SequenceForecaster(old_weights), DiscountPolicy(old_weights)
    )
    with pytest.raises(OSError, match="midway"):
        registry.publish(
            SequenceForecaster(new_weights), _FailingSaveModel(new_weights)
        )
    assert load_weights("latest") == [1, 1]

    second_version = ModelRegistry(spark, str(tmp_path)).publish(
        SequenceForecaster(new_weights)
    )
    assert (
        ModelRegistry(spark, str(tmp_path)).versions()
        == [second_version, first_version]
        and second_version > first_version
    )
    assert load_weights("latest") == [2, 1] and load_weights(first_version) == [1, 1]
    with pytest.raises(MissingModelError, match="bandit"):
        registry.load(DiscountPolicy, Bandit)
    with pytest.raises(MissingModelError, match="19990101_000000"):
        load_weights("19990101_000000")
