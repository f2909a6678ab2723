"""Distributed connected components, computed without collecting the graph to the driver."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import rebatch_by_rows
from tillwise.llm.frames import prepare_skew_join, stored
from tillwise.plans.scratch import cached

EDGES_SCHEMA = "node long, other long"


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices[: len(left)], node_indices[len(left) :]
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map edges ``(node, other)`` to ``(node, root)``, where root is the component's smallest node.

    Roots have no row of their own. Each task first contracts bounded batches of edges into star
    graphs, which are merged across tasks by hooking and shortcutting until convergence (Liu and
    Tarjan, 2019). The edge count never grows, and each iteration is checkpointed to shared storage.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, links_per_task):
            yield pa.record_batch(spanning_edges(*map(np.asarray, batch.columns)))

    while True:
        with cached(edges.select("node", "other")) as cached_edges:
            num_partitions = max(1, math.ceil(cached_edges.count() / links_per_task))
            star_edges = stored(
                cached_edges.coalesce(num_partitions).mapInArrow(
                    contract_edges, EDGES_SCHEMA
                )
            )
        if _has_converged(star_edges):
            return star_edges.withColumnRenamed("other", "root")
        edges = _hook_and_shortcut(star_edges)


def _has_converged(star_edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = star_edges.selectExpr("stack(2, node, 1, other, 0) AS (node, follows)")
    conflict_flags = endpoints.groupBy("node").agg(
        F.expr("max(follows) = 1 AND count(*) > 1 AS torn")
    )
    return conflict_flags.where("torn").count() == 0


def _hook_and_shortcut(star_edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent and move its other edges to their endpoints' parents."""
    parents = stored(star_edges.groupBy("node").agg(F.min("other").alias("parent")))
    edges_with_parents = star_edges.join(parents, "node").join(
        parents.toDF("other", "above"), "other", "left"
    )
    new_edges = edges_with_parents.selectExpr(
        "if(other = parent, node, parent) AS a", "coalesce(above, other) AS b"
    )
    new_edges = new_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    return new_edges.distinct()


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``, defaulting to the node itself."""
    joined = df.join(roots.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    roots = connected_components(edges)
    members = roots.union(roots.select("root", "root").distinct())
    nodes_by_root = members.join(nodes, "node").groupBy("root")
    labels = members.join(
        prepare_skew_join(nodes_by_root.agg(F.min("first_id").alias("component_id"))),
        "root",
    )
    labeled_nodes = nodes.join(labels.drop("root"), "node", "left")
    return labeled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
