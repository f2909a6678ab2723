"""Tests that customer projection and scoring run in one Python worker on sliced Arrow batches."""

import pyarrow as pa

from tests.support import get_executed_plan, collect_sorted_tuples
from tillwise.functions.arrays import split_batches
from tillwise.models.factors import Factors
from tillwise.models.recommender import recommend_unpurchased_items


def test_projection_and_ranking_use_single_map_in_arrow(spark):
    interactions_df = spark.createDataFrame(
        [("1", ["A"], [2.0]), ("2", ["B", "C"], [1.0, 3.0])],
        "customer_id string, keys array<string>, weights array<double>",
    )
    vectors = [("A", [1.0]), ("B", [0.5]), ("C", [-1.0])]
    items_df = spark.createDataFrame(vectors, "stock_code string, vector array<double>")
    result_df = recommend_unpurchased_items(interactions_df, Factors([1.0], items_df))
    assert get_executed_plan(result_df).count("MapInArrow") == 1
    assert collect_sorted_tuples(result_df) == [
        ("1", 1, "B", 1.0),
        ("1", 2, "C", -2.0),
        ("2", 1, "A", -2.5),
    ]


def test_split_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"id": list(range(1001))})
    slices = list(split_batches([batch[:0], batch], 800))
    assert max(batch_slice.nbytes for batch_slice in slices) <= 800
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
