"""Test that the product audience search keeps only a running top N, regardless of input size."""

from tests.support import limits, get_executed_plan, collect_sorted_tuples
from tillwise.models.factors import Factors
from tillwise.models.recommender import find_product_audiences


def test_single_map_in_arrow_keeps_top_n_and_ties_across_batches(spark):
    purchases = [(f"{i:02}", ["A"], [1.0 + i % 3]) for i in reversed(range(40))]
    interactions_df = spark.createDataFrame(
        [*purchases, ("99", ["B"], [8.0])],
        "customer_id string, keys array<string>, weights array<double>",
    )
    vectors = [("A", [1.0]), ("B", [0.5])]
    items_df = spark.createDataFrame(vectors, "stock_code string, vector array<double>")
    with limits(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        audiences_df = find_product_audiences(
            interactions_df.coalesce(1), Factors([1.0], items_df), n=2
        )
        assert get_executed_plan(audiences_df).count("MapInArrow") == 1
        assert collect_sorted_tuples(audiences_df) == [
            ("A", 1, "99", 4.0),
            ("B", 1, "02", 1.5),
            ("B", 2, "05", 1.5),
        ]
