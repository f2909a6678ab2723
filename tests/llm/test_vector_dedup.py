from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    find_component_roots,
    read,
)
from tillwise.functions.arrays import normalize_rows
from tillwise.llm import vector_dedup
from tillwise.llm.frames import stored
from tillwise.llm.queries import embedding_duplicates
from tillwise.llm.tiles import compare_in_tiles
from tillwise.llm.vector_dedup import PivotIndex, link_recall, mark_near_duplicates

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def perturb_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(matrix: np.ndarray) -> np.ndarray:
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((3000, 64)))
    near = perturb_to_cosine(rng, base[:1000], 0.901)
    far = perturb_to_cosine(rng, base[1000:1500], 0.899)
    matrix = np.vstack([base, 7 * near, far])
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    marked_df = stored(mark_near_duplicates(vectors_df))
    actual = np.array([row.n_links for row in marked_df.orderBy("vec_id").collect()])
    expected = brute_force_adjacency(matrix).sum(axis=1)
    assert (actual <= expected).all()
    assert link_recall(marked_df, every=1) == pytest.approx(
        actual.sum() / expected.sum()
    )
    assert actual.sum() / expected.sum() >= 0.97


def test_large_cluster_links_are_counted_once_across_buckets_and_tiles(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((400, 32)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(perturb_to_cosine(rng, chain[-1], 0.94))
    matrix = np.vstack(
        [base, perturb_to_cosine(rng, base[[0] * 200], 0.99), base[[0] * 30], *chain]
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    actual = collect_by_id(
        mark_near_duplicates(vectors_df, index=PivotIndex(block_rows=48)), "vec_id"
    )
    adjacency = brute_force_adjacency(matrix)
    roots = find_component_roots(range(len(matrix)), zip(*np.nonzero(adjacency)))
    assert {vec_id: row[2:] for vec_id, row in actual.items()} == {
        vec_id: (adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_splitting_large_buckets_does_not_change_results(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((700, 32)))
    matrix = np.vstack([base, perturb_to_cosine(rng, base, 0.95)])
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    unsplit_index = PivotIndex(described=3, listed=2, shared=2, max_pivots=10)
    with patch.object(vector_dedup, "compare_in_tiles", wraps=compare_in_tiles) as spy:
        results = [
            collect_by_id(mark_near_duplicates(vectors_df, index=index), "vec_id")
            for index in (unsplit_index, replace(unsplit_index, block_rows=50))
        ]
    bucket_counts = [
        call.args[0].select("bucket").distinct().count() for call in spy.call_args_list
    ]
    assert bucket_counts[0] <= 10 < bucket_counts[1]
    assert (
        results[0] == results[1]
        and sum(row.n_links for row in results[0].values()) > 1000
    )


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=100))
    rows += [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0]), (3, [1.0, 0.0, 0.0])]
    rows += [(4, [-1e300, 1e300])] * 2 + [(5, [-1e-300, 1e-300]), (None, [-2.0, 2.0])]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "node", "digest", "kept"
    )
    actual = mark_near_duplicates(vectors_df).collect()
    assert len(actual) == len(rows) and {row.digest for row in actual} == {"extra"}
    assert {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in actual
    } == {
        **{vec_id: (0, vec_id, True) for vec_id in [3, *range(100, 114)]},
        **{1: (1, 1, True), 2: (1, 1, False)},
        **{4: (3, 4, True), 5: (3, 4, False), None: (3, 4, False)},
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).count() == 0


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    rows = read(corpus_dir, "embeddings")
    actual = embedding_duplicates(spark, corpus_dir).collect()
    degrees = brute_force_adjacency(np.array([row["embedding"] for row in rows])).sum(
        axis=1
    )
    assert {r.vec_id: r.n_links for r in actual} == {
        r["vec_id"]: n for r, n in zip(rows, degrees)
    }
