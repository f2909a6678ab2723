"""Query plan scalability tests: skew handling, column pruning and scan counts."""

import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    checkpointed_plans,
    limits,
    make_line,
    get_executed_plan,
    collect_sorted_tuples,
    write_rows,
)
from tillwise.errors import StorageError
from tillwise.functions.eigen import leading_eigenpairs
from tillwise.operators import gram
from tillwise.operators.features import build_monthly_snapshots
from tillwise.operators.labels import label_lines
from tillwise.plans.blocks import SideTable
from tillwise.plans.ranking import with_row_index
from tillwise.plans.scratch import materialize, new_scratch_dir, get_checkpoint_dir
from tillwise.plans.skew import (
    SPLIT_COLUMN,
    range_split_hot_keys,
    salted_join,
    with_preceding_totals,
)
from tillwise.queries.index import QUERIES
from tillwise.settings import BLOCK_BYTES
from tillwise.sources import files


def _get_all_plans(shop, name: str) -> str:
    """Return the plans of a query's materialized steps, followed by its final plan."""
    with checkpointed_plans(shop.spark) as intermediate_plans:
        result = QUERIES[name](shop.spark, shop.data_dir)
    return "".join(intermediate_plans) + get_executed_plan(result)


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with limits(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


def test_salted_join_distributes_hot_keys_and_matches_left_join(
    skewed, cluster_plans, shuffled_joins
):
    lookup = skewed.where("key != '1'").groupBy("key").agg(F.min("id").alias("first"))
    joined = salted_join(skewed, lookup, "key", spread_by="id")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed.join(lookup, "key", "left")
    )
    partition_sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 750


def test_label_lines_uses_skew_join_for_hot_slot(spark, tmp_path, shuffled_joins):
    for part in range(4):
        hot_key_rows = [make_line("hot", description=uuid4().hex) for _ in range(2000)]
        write_rows(
            tmp_path / f"{part}.parquet",
            hot_key_rows + [make_line(str(i)) for i in range(50)],
        )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
    }
    with limits(spark, skew_settings):
        labelled = label_lines(spark.read.parquet(str(tmp_path)))
        assert len(labelled.collect()) == 8200
        assert "skew=true" in get_executed_plan(labelled)


def test_range_split_distributes_identical_rows(skewed, cluster_plans):
    def count_rows_per_split(df):
        return df.groupBy("key", SPLIT_COLUMN).count()

    split_df = range_split_hot_keys(
        skewed.selectExpr("key", "0 AS time"), "key", ["time"], count_rows_per_split
    )
    counts = Counter(collect_sorted_tuples(split_df, "key", SPLIT_COLUMN))
    assert sum(counts.values()) == 3000 and max(counts.values()) < 100


def test_running_totals_carry_across_splits(skewed, cluster_plans):
    totals = with_preceding_totals(skewed, "key", [F.desc("id")], {"total": "id"})
    for key in ("'hot'", "'1'", "NULL"):
        ids, actual = zip(
            *reversed(
                collect_sorted_tuples(totals.where(f"key <=> {key}"), "id", "total")
            )
        )
        assert list(actual) == list(accumulate(ids[:-1], initial=0))


def test_row_index_is_contiguous_across_partitions(skewed, shuffled_joins):
    indexed_df = with_row_index(skewed, [F.desc("id")], "place")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(indexed_df, "id", "place") == [
        (i, 2999 - i) for i in range(3000)
    ]


def test_side_table_is_broadcast_only_within_size_limit(spark):
    vectors = spark.range(100).selectExpr("id", "array_repeat(1D, 10) AS vector")
    with limits(spark, {BLOCK_BYTES: 8800}):
        assert not SideTable(vectors).is_split
    with limits(spark, {BLOCK_BYTES: 8799}):
        assert SideTable(vectors).is_split


@pytest.mark.parametrize("dense_cells", [0, 60 * 60])
def test_gram_matrix_is_exact_with_sparse_or_dense_accumulation(
    spark, monkeypatch, dense_cells
):
    monkeypatch.setattr(gram, "_CHUNK_BYTES", 300)
    monkeypatch.setattr(gram, "_LISTED_CELLS", 150)
    monkeypatch.setattr(gram, "_DENSE_CELLS", dense_cells)
    rng = np.random.default_rng(2)
    dense = rng.integers(1, 5, (300, 60)) * (rng.random((300, 60)) < 0.06)
    rows = [
        (np.flatnonzero(row).tolist(), (1.0 * row[row > 0]).tolist()) for row in dense
    ]
    df = spark.createDataFrame(rows, "keys array<long>, weights array<double>")
    with limits(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = collect_sorted_tuples(gram.top_cooccurrences(df, 60, 59).drop("rank"))
    gram_matrix = dense.T @ dense
    nonzero_indices = zip(*np.nonzero(gram_matrix))
    assert actual == [
        (i, j, gram_matrix[i, j], gram_matrix[i, i])
        for i, j in nonzero_indices
        if i != j
    ]


@pytest.mark.parametrize(
    "spectrum",
    [
        np.r_[1e9, 1e3 / np.arange(1, 700)],
        np.r_[np.arange(5.0, 0, -1), np.zeros(695)],
        np.r_[np.full(40, 2.0), np.ones(660)],
        np.linspace(1.001, 1, 700),
    ],
    ids=["dominant", "low rank", "repeated", "flat"],
)
def test_leading_eigenpairs(spectrum):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(700, 700)))[0]
    matrix = basis * spectrum @ basis.T
    values, vectors = leading_eigenpairs(lambda block: block @ matrix, 700, 50)
    tolerance = 1e-8 + 1e-12 * spectrum[0]
    assert np.allclose(values, spectrum[:50], atol=tolerance)
    assert np.allclose(vectors.T @ vectors, np.eye(50))
    assert np.allclose(matrix @ vectors, vectors * values, atol=tolerance)


def test_intermediate_results_use_shared_checkpoint_dir(spark, skewed):
    materialized_df = materialize(skewed)
    shared_dir = files.qualify_path(spark, get_checkpoint_dir(spark))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir.startswith(shared_dir) and files.list_subfolders(
        spark, checkpoint_dir
    )
    assert files.qualify_path(spark, new_scratch_dir(spark, "test")).startswith(
        shared_dir
    )
    assert materialized_df.count() == 3000


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "customer_features",
        "customer_sessions",
        "label_abandonment",
        "label_threshold_sweep",
        "validate_requests",
        "bandit_state_from_feedback",
        "cold_start_recommendations",
    ],
)
def test_core_plans_avoid_python_udfs_and_use_shuffled_equi_joins(
    spark, odd_shop, shuffled_joins, name
):
    plan = _get_all_plans(odd_shop, name)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|BroadcastExchange", plan)


@pytest.mark.parametrize(
    "name", ["request_discounts", "point_in_time_discounts", "bandit_replay"]
)
def test_bandit_scoring_codegen_is_below_jit_method_size_limit(
    spark, odd_shop, capsys, name
):
    scored = QUERIES[name](spark, odd_shop.data_dir)
    scored.collect()
    scored.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_features_prune_columns_and_aggregate_before_windows(odd_shop):
    plan = _get_all_plans(odd_shop, "customer_features")
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert not re.search("description|country|SortAggregate", plan)
    window_subplan = plan[plan.rindex("Window") :]
    assert "partial_sum" in window_subplan[: window_subplan.index("FileScan")]
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("customer_features", 1),
        ("customer_sessions", 1),
        ("inactive_customers", 1),
        ("abandonment_summary", 1),
        ("abandonment_by_country_month", 1),
        ("abandoned_cart_recovery", 1),
        ("label_threshold_sweep", 1),
        ("cohort_retention", 1),
        ("label_abandonment", 2),
    ],
)
def test_invoice_lines_scan_count(odd_shop, name, scans):
    assert _get_all_plans(odd_shop, name).count("FileScan") == scans


def test_snapshots_are_partitioned_by_customer_and_month(odd_shop):
    plan = get_executed_plan(build_monthly_snapshots(odd_shop.lines()))
    assert re.search(r"hashpartitioning\(customer_id#\d+, as_of", plan)


def test_tokenization_avoids_python_udfs(odd_shop):
    texts = odd_shop.table("products").selectExpr(
        "string(row_no) text_id", "description text"
    )
    assert (
        len(re.findall("Python|Arrow", get_executed_plan(odd_shop.encoder()(texts))))
        == 1
    )
