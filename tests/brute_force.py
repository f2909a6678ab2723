"""Brute-force reference implementations of the models, using dense arrays."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby

import numpy as np

from tests.support import ShopData
from tillwise.queries.discounts_sql import LOAD_LATEST_BANDIT_STATE
from tillwise.queries.products_sql import PRODUCT_CATALOG, PURCHASES

BEFORE_CUTOFF = "invoice_ts < TIMESTAMP '2024-11-01'"
FROM_CUTOFF = "invoice_ts >= TIMESTAMP '2024-11-01'"


@dataclass
class DenseReferenceMatrix:
    customers: list[str]
    codes: list[str]
    values: np.ndarray

    @cached_property
    def svd(self) -> tuple[np.ndarray, np.ndarray]:
        """Singular values and right singular vectors of the truncated SVD."""
        rank = max(1, min(50, min(self.values.shape) - 1))
        _, singular_values, vt = np.linalg.svd(self.values, full_matrices=False)
        return singular_values[:rank], vt[:rank].T

    @cached_property
    def scores(self) -> np.ndarray:
        return self.values @ self.svd[1] @ self.svd[1].T


@cache
def dense_matrix(shop: ShopData, condition: str = "true") -> DenseReferenceMatrix:
    lines = shop.sql(f"SELECT * FROM ({PURCHASES}) WHERE {condition}")
    customers = {
        name: i for i, name in enumerate(sorted({row["customer_id"] for row in lines}))
    }
    codes = {
        name: i for i, name in enumerate(sorted({row["stock_code"] for row in lines}))
    }
    values = np.zeros((len(customers), len(codes)))
    for row in lines:
        values[customers[row["customer_id"]], codes[row["stock_code"]]] += row[
            "quantity"
        ]
    return DenseReferenceMatrix(list(customers), list(codes), values)


def group_ranked_rows(rows: list[dict], key_col: str) -> dict:
    """Group rows by ``key_col`` in rank order, asserting that ranks are consecutive from 1."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        groups[row[key_col]].append(row)
        assert row["rank"] == len(groups[row[key_col]])
    return groups


def assert_top_five(
    rows: list[dict],
    scores: np.ndarray,
    keys: list,
    items: list,
    columns: tuple[str, str, str] = ("customer_id", "stock_code", "score"),
) -> None:
    """Assert rows hold the top five items per key, excluding -inf. Only near ties may swap."""
    key_col, item_col, score_col = columns
    groups = group_ranked_rows(rows, key_col)
    item_index = {item: i for i, item in enumerate(items)}
    assert set(groups) <= set(keys)
    for key, true_scores in zip(keys, scores):
        top_scores = np.sort(true_scores[true_scores > -np.inf])[::-1][:5]
        indices = [item_index[row[item_col]] for row in groups[key]]
        assert len(set(indices)) == len(indices) == len(top_scores)
        assert np.allclose(true_scores[indices], top_scores, rtol=1e-6, atol=1e-6)
        assert np.allclose(
            [row[score_col] for row in groups[key]], top_scores, rtol=1e-6, atol=1e-6
        )


@cache
def descriptions(shop: ShopData) -> dict[str, str]:
    return {row["stock_code"]: row["description"] for row in shop.sql(PRODUCT_CATALOG)}


@cache
def _load_word_vectors(shop: ShopData) -> dict[str, np.ndarray]:
    return {
        row["token"]: np.array(row["weights"]) for row in shop.sql("FROM token_vectors")
    }


def embedding(shop: ShopData, text: str) -> np.ndarray:
    vectors = _load_word_vectors(shop)
    words = [
        "".join(chars)
        for is_word, chars in groupby(text.lower(), str.isalnum)
        if is_word
    ]
    mean = np.mean(
        [vectors.get(word, vectors["[unk]"]) for word in words or [""]], axis=0
    )
    return mean / np.linalg.norm(mean)


class ReferenceBandit:
    """Per-customer LinUCB that updates one outcome at a time and inverts matrices explicitly."""

    def __init__(self, shop: ShopData | None = None):
        state_rows = shop.sql(LOAD_LATEST_BANDIT_STATE) if shop else []
        self.alpha = state_rows[0]["alpha"] if state_rows else 1.0
        self.states = {
            r["customer_id"]: (np.reshape(r["a"], (5, 5)), r["b"]) for r in state_rows
        }

    @staticmethod
    def context(row: dict) -> np.ndarray:
        scaled = [row["total_purchases"] / 100, row["avg_basket_size"] / 50]
        recency = math.log1p(row["last_purchase_days"])
        return np.array(
            [*scaled, row["cancellation_rate"], recency, row["abandonment_rate"]]
        )

    def state(self, customer_id: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.states.get(customer_id, (np.eye(5), np.zeros(5)))

    def learn(self, outcome: dict) -> None:
        (a, b), x = self.state(outcome["customer_id"]), self.context(outcome)
        self.states[outcome["customer_id"]] = (
            a + x[:, None] * x,
            b + outcome["purchased"] * x,
        )

    def decide(self, customer_id: str | None, features: dict) -> dict:
        (a, b), x = self.state(customer_id), self.context(features)
        expected, variance = (x @ np.linalg.inv(a) @ np.column_stack([b, x])).tolist()
        bonus = self.alpha * math.sqrt(variance)
        score = expected + bonus
        discount = 5 * (score >= 0.3) + 5 * (score >= 0.7)
        return {
            "expected": expected,
            "bonus": bonus,
            "score": score,
            "discount": discount,
        }


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))
