"""Test latent factors and the resulting recommendations against a dense SVD reference."""

import numpy as np
import pytest

from tests.brute_force import (
    BEFORE_CUTOFF,
    FROM_CUTOFF,
    assert_top_five,
    dense_matrix,
    descriptions,
    embedding,
    group_ranked_rows,
)
from tests.ledgers import transaction_file
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_dicts,
    create_df,
    limits,
    make_line,
    collect_sorted_tuples,
)
from tillwise.errors import DataQualityError
from tillwise.jobs.serving import recommend_from_files
from tillwise.models.factors import factorise, spectrum
from tillwise.models.recommender import Recommender, recommend_unpurchased_items
from tillwise.models.registry import ModelRegistry
from tillwise.operators import lookalikes
from tillwise.operators.interactions import build_purchase_matrix
from tillwise.plans.scratch import materialize
from tillwise.queries.products_sql import ITEM_POPULARITY, PURCHASES
from tillwise.queries.requests_sql import ACCEPTED_REQUESTS
from tillwise.schemas import PRODUCTS
from tillwise.settings import BASIS_BYTES
from tillwise.sources.tables import read_table


def test_spectrum(any_shop):
    matrix = dense_matrix(any_shop)
    singular_values = matrix.svd[0]
    cumulative_energy = np.cumsum(singular_values**2) / (matrix.values**2).sum()
    expected = zip(range(1, 51), singular_values.tolist(), cumulative_energy.tolist())
    assert_same_rows(
        [tuple(row.values()) for row in any_shop.run("svd_spectrum")], list(expected)
    )


def test_item_factors_are_orthonormal_and_consistent_with_customer_factors(any_shop):
    matrix = dense_matrix(any_shop)
    rows = any_shop.run("svd_factors")
    vectors = {(row["side"], row["id"]): row["factors"] for row in rows}
    customer_factors = np.array(
        [vectors["customer", customer] for customer in matrix.customers]
    )
    item_factors = np.array([vectors["item", code] for code in matrix.codes])
    assert len(rows) == len(customer_factors) + len(item_factors)
    assert np.allclose(
        item_factors.T @ item_factors, np.eye(item_factors.shape[1]), atol=1e-9
    )
    assert np.allclose(customer_factors, matrix.values @ item_factors)
    assert np.allclose(customer_factors @ item_factors.T, matrix.scores, atol=1e-6)
    assert np.allclose(
        [r["norm"] for r in rows], [np.linalg.norm(r["factors"]) for r in rows]
    )


def test_score_purchased_pairs(any_shop):
    matrix = dense_matrix(any_shop)
    rows = any_shop.run("score_purchased_pairs")
    actual = sorted(tuple(row.values()) for row in rows)
    purchased_indices = np.nonzero(matrix.values)
    assert [row[:3] for row in actual] == [
        (matrix.customers[i], matrix.codes[j], matrix.values[i, j])
        for i, j in zip(*purchased_indices)
    ]
    assert np.allclose(
        [row[3] for row in actual], matrix.scores[purchased_indices], atol=1e-6
    )


def test_recommendations_from_saved_model(any_shop):
    matrix = dense_matrix(any_shop)
    rows = any_shop.run("train_recommender_job")
    assert_top_five(rows, matrix.scores, matrix.customers, matrix.codes)
    for row in rows:
        assert row["description"] == descriptions(any_shop).get(
            row["stock_code"], "Unknown"
        )
        assert row["type"] == "personalized"


def test_recommendations_for_requests(any_shop):
    matrix = dense_matrix(any_shop)
    user_by_request = {
        row["request_id"]: row["user_id"] for row in any_shop.sql(ACCEPTED_REQUESTS)
    }
    rows = any_shop.run("recommend_for_requests")
    assert {row["request_id"]: row["user_id"] for row in rows} == user_by_request

    known_user_requests = [
        request for request, user in user_by_request.items() if user in matrix.customers
    ]
    scores = matrix.scores[
        [
            matrix.customers.index(user_by_request[request])
            for request in known_user_requests
        ]
    ]
    personalized = [row for row in rows if row["type"] == "personalized"]
    assert_top_five(
        personalized,
        scores,
        known_user_requests,
        matrix.codes,
        ("request_id", "stock_code", "score"),
    )

    best_sellers = any_shop.sql(f"FROM ({ITEM_POPULARITY}) ORDER BY rank LIMIT 5")
    popular = group_ranked_rows(
        [row for row in rows if row["type"] == "popular"], "request_id"
    )
    assert set(popular) == set(user_by_request) - set(known_user_requests)
    for recommendations in popular.values():
        assert [
            (r["stock_code"], r["description"], r["score"]) for r in recommendations
        ] == [(r["stock_code"], r["description"], 0) for r in best_sellers]


def test_unpurchased_items_and_product_audiences(any_shop):
    matrix = dense_matrix(any_shop)
    scores = np.where(matrix.values > 0, -np.inf, matrix.scores)
    recommendations = any_shop.run("recommend_unbought_items")
    assert_top_five(recommendations, scores, matrix.customers, matrix.codes)
    audiences = any_shop.run("product_audiences")
    columns = ("stock_code", "customer_id", "score")
    assert_top_five(audiences, scores.T, matrix.codes, matrix.customers, columns)


def test_new_customers_are_folded_in(any_shop):
    train = dense_matrix(any_shop, BEFORE_CUTOFF)
    holdout = dense_matrix(any_shop, FROM_CUTOFF)
    column_by_code = dict(zip(holdout.codes, holdout.values.T))
    zero_column = np.zeros(len(holdout.customers))
    purchases = np.column_stack(
        [column_by_code.get(code, zero_column) for code in train.codes]
    )
    fold_in_mask = ~np.isin(holdout.customers, train.customers) & purchases.any(axis=1)
    scores = purchases[fold_in_mask] @ train.svd[1] @ train.svd[1].T
    new_customers = np.array(holdout.customers)[fold_in_mask].tolist()
    assert new_customers
    assert_top_five(
        any_shop.run("fold_in_new_customers"), scores, new_customers, train.codes
    )


def test_holdout_hit_rates(any_shop):
    train = dense_matrix(any_shop, BEFORE_CUTOFF)
    holdout = dense_matrix(any_shop, FROM_CUTOFF)
    codes = np.array(holdout.codes)
    purchases = {
        customer: set(codes[row > 0])
        for customer, row in zip(holdout.customers, holdout.values)
    }
    best_sellers = any_shop.sql(
        f"""SELECT stock_code FROM ({PURCHASES}) WHERE {BEFORE_CUTOFF}
        GROUP BY stock_code ORDER BY count(*) DESC, stock_code LIMIT 5"""
    )
    hits = {"personalized": [], "popular": []}
    for customer, scores in zip(train.customers, train.scores):
        if customer in purchases:
            top_indices = np.argsort(-scores.round(8), kind="stable")[:5]
            hits["personalized"].append(
                sum(train.codes[i] in purchases[customer] for i in top_indices)
            )
            hits["popular"].append(
                sum(row["stock_code"] in purchases[customer] for row in best_sellers)
            )
    expected = [
        (k, len(v), np.mean(np.sign(v)), np.mean(v) / 5) for k, v in hits.items()
    ]
    rows = any_shop.run("recommender_holdout_hit_rate")
    assert_same_rows([tuple(row.values()) for row in rows], expected)


def test_hybrid_recommendations(any_shop):
    matrix = dense_matrix(any_shop)
    texts = descriptions(any_shop)
    embeddings = np.array(
        [
            embedding(any_shop, texts[c]) if c in texts else np.zeros(384)
            for c in matrix.codes
        ]
    )
    profiles = matrix.values @ embeddings
    content_scores = (
        profiles
        @ embeddings.T
        / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-30)
    )
    collaborative_scores = matrix.scores / np.linalg.norm(
        matrix.values, axis=1, keepdims=True
    )
    rows = any_shop.run("hybrid_recommendations")
    assert_top_five(
        rows,
        (content_scores + collaborative_scores) / 2,
        matrix.customers,
        matrix.codes,
    )


def _cosine_similarities(matrix) -> np.ndarray:
    unit_vectors = matrix.values / np.linalg.norm(matrix.values, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))


def test_lookalikes_have_exact_similarities_and_are_near_optimal(any_shop):
    matrix = dense_matrix(any_shop)
    rows = any_shop.run("lookalike_customers")
    similarities = _cosine_similarities(matrix)
    index_by_id = {customer: i for i, customer in enumerate(matrix.customers)}
    for customer, neighbours in group_ranked_rows(rows, "customer_id").items():
        actual = [row["similarity"] for row in neighbours]
        neighbour_indices = [
            index_by_id[similar_id]
            for similar_id in index_by_key(neighbours, "similar_id")
        ]
        assert np.allclose(
            actual, similarities[index_by_id[customer], neighbour_indices]
        )
        assert (
            actual == sorted(actual, reverse=True)
            and min(actual) > 0
            and len(actual) <= 5
        )
    assert (
        sum(row["similarity"] for row in rows)
        >= 0.95 * np.sort(similarities)[:, -5:].sum()
    )


def test_quality_metric_detects_poor_lookalike_search(odd_shop):
    purchases_df = build_purchase_matrix(odd_shop.lines())
    lookalikes_df = materialize(
        lookalikes.find_lookalikes(purchases_df, filings=1, run_length=3)
    )
    optimal_total = np.sort(_cosine_similarities(dense_matrix(odd_shop)))[:, -5:].sum()
    quality = sum(row["score"] for row in collect_dicts(lookalikes_df)) / optimal_total
    assert (
        lookalikes.evaluate_lookalike_quality(purchases_df, lookalikes_df)
        == pytest.approx(quality)
        and quality < 0.6
    )


def _build_purchase_rows(spark, quantities: np.ndarray):
    nonzero_indices = zip(*np.nonzero(quantities))
    lines = [
        make_line(str(i), code=str(10000 + j), quantity=int(quantities[i, j]))
        for i, j in nonzero_indices
    ]
    return build_purchase_matrix(create_df(spark, lines))


def test_factorise_returns_all_components_for_low_rank_matrix(spark):
    rng = np.random.default_rng(1)
    quantities = rng.integers(1, 5, (60, 4)) @ rng.integers(1, 5, (4, 130))
    factors = factorise(_build_purchase_rows(spark, quantities))
    item_factors = np.array(
        [vector for _, vector in collect_sorted_tuples(factors.items)]
    )
    assert np.allclose(
        factors.singular_values, np.linalg.svd(quantities)[1][:50], atol=1e-4
    )
    assert np.allclose(item_factors.T @ item_factors, np.eye(50))
    assert np.allclose(quantities @ item_factors @ item_factors.T, quantities)


def test_factorise_is_exact_for_large_catalog_and_enforces_memory_limit(spark):
    rng = np.random.default_rng(2)
    quantities = np.zeros((300, 9000), int)
    for _ in range(3):
        quantities[rng.integers(300, size=9000), range(9000)] = rng.zipf(2.5, 9000)
    purchases_df = _build_purchase_rows(spark, quantities)
    factors = factorise(purchases_df)
    item_factors = np.array(
        [vector for _, vector in collect_sorted_tuples(factors.items)]
    )
    _, singular_values, vt = np.linalg.svd(quantities, full_matrices=False)
    assert np.allclose(factors.singular_values, singular_values[:50])
    assert np.allclose(
        quantities @ item_factors @ item_factors.T,
        quantities @ vt[:50].T @ vt[:50],
        atol=1e-6,
    )
    with limits(spark, {BASIS_BYTES: 10**8}), pytest.raises(
        DataQualityError, match="basisBytes"
    ):
        factorise(purchases_df)


def test_recommend_from_files_end_to_end(spark, tmp_path):
    """Two customers buy two items in quantities 3:1 and 1:3, so a rank-1 model scores every pair 2."""
    purchases = [
        ("1", "10001", 3),
        ("1", "10002", 1),
        ("2", "10001", 1),
        ("2.0", "10002", 2),
    ]
    purchases += [
        ("2", "10002", 1),
        ("3", "SHIP", 1),
        ("4", "10001", "six"),
        (None, "10001", 1),
    ]
    records = [
        ["1", code, "", quantity, None, 1, customer, ""]
        for customer, code, quantity in purchases
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text(transaction_file(records))
    (tmp_path / "list.csv").write_text(
        "StockCode,Description\n10001,OLD\n10001.0,MUG\n10001,\n"
    )
    paths = (f"{tmp_path}/{name}" for name in ("raw", "list.csv", "models", "out"))
    metrics = recommend_from_files(spark, *paths, factors=7, n=1)
    assert (metrics["final_rows"], metrics["quarantined"]) == (5, 1)
    assert ModelRegistry(spark, f"{tmp_path}/models").load(Recommender)[0].factors == 7
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/recommendations")
    ) == [
        ("1", 1, "10001", "MUG", 2.0, "personalized"),
        ("2", 1, "10001", "MUG", 2.0, "personalized"),
        ("3", 1, "10002", "Unknown", 0.0, "popular"),
    ]


def test_recommend_breaks_ties_by_lowest_stock_code_and_normalises_ids(spark):
    purchases = [
        ("1", "10001", 3),
        ("1", "10002", 1),
        ("2", "10001", 1),
        ("2.0", "10002", 3),
    ]
    lines = create_df(
        spark,
        [
            make_line(customer, code=code, quantity=quantity)
            for customer, code, quantity in purchases
        ],
    )
    model = Recommender.fit(lines, create_df(spark, [(1, "10001.0", "MUG")], PRODUCTS))
    requests_df = spark.createDataFrame(
        [(1, "2.0"), (2, "99"), (3, None)], "id int, user string"
    )
    recommendations_df = model.recommend(requests_df, "user", spread_by="id", n=1)
    assert collect_sorted_tuples(
        recommendations_df, "id", "stock_code", "description", "score", "type"
    ) == [
        (1, "10001", "MUG", 2.0, "personalized"),
        (2, "10001", "MUG", 0.0, "popular"),
        (3, "10001", "MUG", 0.0, "popular"),
    ]
    with pytest.raises(ValueError, match="at least one"):
        model.personal_lists(n=0)


@pytest.mark.parametrize(
    ("lines", "expected"), [([], []), ([make_line(quantity=4)], [(1, 4.0, 1.0)])]
)
def test_empty_and_single_entry_matrices(spark, lines, expected):
    purchases_df = build_purchase_matrix(create_df(spark, lines))
    factors = factorise(purchases_df)
    assert collect_sorted_tuples(spectrum(purchases_df, factors)) == expected
    assert (
        collect_sorted_tuples(recommend_unpurchased_items(purchases_df, factors)) == []
    )
