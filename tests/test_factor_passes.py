"""Tests that matrix factorisation passes reuse purchases packed once into sparse blocks."""

from unittest import mock

import numpy as np

from tillwise.functions.arrays import Sparse, sparse_dense_matmul
from tillwise.models import factors
from tillwise.plans.sums import ArraySum


def test_sparse_dense_matmul_handles_empty_sparse_and_dense_rows():
    rng = np.random.default_rng(0)
    left = rng.random((3000, 40)) * (rng.random((3000, 40)) < 0.05)
    left[0], left[1], left[-1] = 0, 1, 0
    right = rng.random((40, 64))
    sparse_left = Sparse(*np.nonzero(left), left[left != 0])
    assert np.allclose(sparse_dense_matmul(sparse_left, 3000, right), left @ right)
    assert not sparse_dense_matmul(sparse_left.take(slice(0)), 3, right).any()


def test_factorisation_passes_read_packed_customer_blocks(spark):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 9, (500, 12)) * (rng.random((500, 12)) < 0.3) * 1.0
    purchases = [
        (list(map(str, np.flatnonzero(row))), row[row > 0].tolist()) for row in dense
    ]
    purchases_df = spark.createDataFrame(
        purchases, "keys array<string>, weights array<double>"
    ).coalesce(2)
    with mock.patch.object(factors, "ArraySum", wraps=ArraySum) as array_sum_spy:
        actual = factors.factorise(purchases_df, 5)
    assert array_sum_spy.call_args.args[0].count() == 2
    assert np.allclose(
        actual.singular_values, np.linalg.svd(dense, compute_uv=False)[:5]
    )
