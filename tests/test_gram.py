"""Tests that per-task memory for the Gram matrix stays bounded regardless of catalog size."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa

from tests.support import limits, collect_sorted_tuples
from tillwise.operators import gram

ROWS_SCHEMA = "keys array<long>, weights array<double>"


def test_task_memory_is_bounded_for_many_baskets_and_large_catalog(spark):
    num_items = 6000
    basket_size = 20
    batch_size = 10_000
    num_batches = 16
    empty_df = spark.createDataFrame([], ROWS_SCHEMA)
    with mock.patch.object(type(empty_df), "mapInArrow") as mock_map_in_arrow:
        gram.top_cooccurrences(empty_df, num_items, 5)
    partition_fn = mock_map_in_arrow.call_args.args[0]
    rng = np.random.default_rng(0)

    def make_basket_batch() -> pa.RecordBatch:
        key_gaps = rng.integers(1, num_items // basket_size, (batch_size, basket_size))
        keys = (
            rng.integers(0, num_items, (batch_size, 1)) + key_gaps.cumsum(axis=1)
        ) % num_items
        offsets = np.arange(batch_size + 1) * basket_size
        flat_columns = (keys.ravel(), np.ones(keys.size))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_columns
        ]
        return pa.record_batch(list_arrays, ["keys", "weights"])

    tracemalloc.start()
    try:
        results = partition_fn(make_basket_batch() for _ in range(num_batches))
        total = sum(
            np.frombuffer(s.as_buffer()).sum() for r in results for s in r["sums"]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == num_batches * batch_size * basket_size**2
    assert peak_bytes < 240 * 1024**2


def test_cooccurrences_are_exact_for_frequent_and_rare_items(spark, monkeypatch):
    monkeypatch.setattr(gram, "_CHUNK_BYTES", 300)
    rng, num_items = np.random.default_rng(1), 5000
    item_ids = np.r_[:20, 4090:4100, num_items - 20 : num_items]
    dense = rng.integers(1, 5, (400, 50)) * (rng.random((400, 50)) < 0.08)
    rows = [
        (item_ids[row > 0].tolist(), (1.0 * row[row > 0]).tolist()) for row in dense
    ]
    with limits(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        top_pairs_df = gram.top_cooccurrences(
            spark.createDataFrame(rows, ROWS_SCHEMA), num_items, 49
        )
        actual = collect_sorted_tuples(top_pairs_df.drop("rank"))
    gram_matrix = dense.T @ dense
    nonzero_indices = zip(*np.nonzero(gram_matrix))
    assert actual == [
        (item_ids[i], item_ids[j], gram_matrix[i, j], gram_matrix[i, i])
        for i, j in nonzero_indices
        if i != j
    ]
