"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008).

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector is
represented by its nearest pivots, sorted by distance, and added to the inverted lists of the first
few. Two vectors in a list are a candidate pair if they share enough pivots. Candidates are then
verified by cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.arrays import from_matrix, row_tiles, to_matrix, normalize_rows
from tillwise.llm.components import EDGES_SCHEMA, spanning_edges, with_component_id
from tillwise.llm.frames import join_lookup, checkpoint_and_free_shuffles, stored
from tillwise.llm.ragged import Ragged
from tillwise.llm.tiles import compare_in_tiles
from tillwise.plans.blocks import SideTable
from tillwise.plans.scratch import cached

_PIVOTS_PER_ROOT_OF_ROWS = 12

# A bucket id is pivot * _LIST, plus (second pivot + 1) if the inverted list is split.
_LIST = 1 << 32


@dataclass(frozen=True)
class PivotIndex:
    """Parameters for indexing and matching vectors. The defaults suit thresholds of 0.9 and above.

    Pivots are chosen from a sample of 12 * sqrt(n) distinct vectors, capped at ``max_pivots`` to
    bound the broadcast size. Each vector is represented by its ``described`` nearest pivots and
    indexed under the first ``listed`` of them. Candidates have at least ``shared`` pivots in common.
    Inverted lists of any length are searched exhaustively, in tiles of two blocks of about
    ``block_rows`` vectors each.
    """

    described: int = 16
    listed: int = 8
    shared: int = 3
    max_pivots: int = 16_384
    block_rows: int = 512


def mark_near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other directly linked rows), ``component_id`` (the lowest id in
    the connected component) and ``kept`` (whether that is the row's own id). Every link is verified
    in double precision. The index may miss a few links; use ``link_recall`` to measure recall.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different lengths. Identical vectors, including duplicate rows, are indexed
    once and always linked. A null id is never chosen for a component that has a non-null id. Empty
    input produces empty output.
    """
    with cached(_deduplicate_vectors(vectors)) as distinct:
        pivots = _choose_pivots(distinct, index.max_pivots, threshold)
        nodes = distinct.withColumn("node", F.monotonically_increasing_id())
        schema = f"{nodes.schema.toNullable().toDDL()}, pivots array<int>"
        indexed = stored(
            nodes.mapInArrow(
                partial(_assign_nearest_pivots, pivots, index.described), schema
            )
        )

    members = _build_inverted_lists(indexed, index).selectExpr(
        "*", "1 AS weight", "true AS active"
    )
    kernel = partial(_link_tile, index, threshold)
    payloads = indexed.drop("first_id", "digest")
    edges = compare_in_tiles(
        members, payloads, index.block_rows, kernel, f"{EDGES_SCHEMA}, links long"
    )
    edges = checkpoint_and_free_shuffles(edges)

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(indexed.drop("embedding", "pivots"), edges)
    components = components.join(degrees, "node", "left")
    n_links = "copies - 1 + coalesce(links, 0) AS n_links"
    components = components.selectExpr("digest", n_links, "component_id")
    marked = join_lookup(vectors, components, {"digest": _digest()})
    marked = marked.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    return marked.withColumn("kept", F.expr("vec_id <=> component_id"))


def link_recall(marked: DataFrame, threshold: float = 0.9, every: int = 100) -> float:
    """Estimate the recall of ``mark_near_duplicates``, returning 1 if there are no true links.

    Each row whose id is divisible by ``every`` is compared with all rows, block by block.
    """
    valid_vectors = stored(
        marked.where(_is_valid_embedding()).select("vec_id", "embedding", "n_links")
    )
    queries = valid_vectors.where(F.col("vec_id") % every == 0)

    def count_matches(
        batches: Iterator[pa.RecordBatch], query_block: pa.Table
    ) -> Iterator[pa.Table]:
        matches = 0
        for batch in batches:
            for tile in row_tiles(batch.num_rows, query_block.num_rows):
                cosines = _cosine_similarities(
                    batch["embedding"][tile], query_block["embedding"]
                )
                matches += int((cosines >= threshold).sum())
        yield pa.table({"matches": [matches]})

    match_counts = SideTable(queries).apply(
        valid_vectors, count_matches, StructType.fromDDL("matches long")
    )
    found_links, n_queries = queries.selectExpr("sum(n_links)", "count(*)").first()
    true_links = (match_counts.selectExpr("sum(matches)").first()[0] or 0) - n_queries
    return found_links / true_links if true_links > 0 else 1.0


def _is_valid_embedding() -> Column:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return F.expr(f"{all_finite} AND exists(embedding, x -> x != 0)")


def _digest() -> Column:
    """Return a 128-bit hash of the embedding."""
    return F.expr("struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b)")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    grouped = vectors.where(_is_valid_embedding()).groupBy(
        _digest().alias("digest"), "embedding"
    )
    return grouped.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))


def _to_padded_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Pad or truncate rows to ``width`` doubles, scaled by powers of two to prevent overflow."""
    matrix = np.zeros((vectors.rows, max(width, vectors.lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix[:, :width], -exponents)


def _cosine_similarities(
    left: pa.Array | pa.ChunkedArray, right: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    left, right = Ragged.of_lists(left), Ragged.of_lists(right)
    left_mat, right_mat = (
        _to_padded_matrix(side, left.lengths.max(initial=0)) for side in (left, right)
    )
    sq_norm_products = np.outer(
        (left_mat * left_mat).sum(axis=1), (right_mat * right_mat).sum(axis=1)
    )
    same_length = left.lengths[:, None] == right.lengths
    cosines = np.full(sq_norm_products.shape, -np.inf)
    return np.divide(
        left_mat @ right_mat.T,
        np.sqrt(sq_norm_products),
        out=cosines,
        where=same_length,
    )


def _choose_pivots(nodes: DataFrame, max_pivots: int, threshold: float) -> np.ndarray:
    """Sample pivot vectors, skipping any within twice the threshold angle of an earlier pivot.

    Otherwise a large cluster of near duplicates would get its own pivots and be split across them.
    """
    sample_size = min(
        math.ceil(_PIVOTS_PER_ROOT_OF_ROWS * math.sqrt(nodes.count())), max_pivots
    )
    sample = Ragged.of_lists(
        nodes.orderBy("digest").limit(sample_size).toArrow()["embedding"]
    )
    unit_vectors = normalize_rows(
        _to_padded_matrix(sample, sample.lengths.max(initial=0))
    ).astype(np.float32)
    max_similarity = max(2 * threshold**2 - 1, 0.5)
    is_pivot = np.ones(len(unit_vectors), bool)
    for tile in row_tiles(len(unit_vectors), len(unit_vectors), min_rows=256):
        for row, cosines in enumerate(unit_vectors[tile] @ unit_vectors.T, tile.start):
            if is_pivot[row]:
                is_pivot[row + 1 :] &= cosines[row + 1 :] < max_similarity
    return unit_vectors[is_pivot]


def _assign_nearest_pivots(
    pivots: np.ndarray, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    length = min(length, len(pivots))
    pivots = pivots.astype(np.float64)
    for batch in batches:
        for tile in row_tiles(batch.num_rows, len(pivots), min_rows=256):
            rows = batch[tile]
            distances = (
                -_to_padded_matrix(Ragged.of_lists(rows["embedding"]), pivots.shape[1])
                @ pivots.T
            )
            nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            permutation = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            yield rows.append_column("pivots", from_matrix(permutation))


def _build_inverted_lists(described: DataFrame, index: PivotIndex) -> DataFrame:
    """Return the ``node`` and ``bucket`` of each inverted list entry.

    Candidates share more than one pivot, so a list can be split by a second pivot without losing
    any. Splitting replicates vectors, so it is only used when it needs fewer copies than tiling.
    """
    pivot_expr = f"explode(slice(pivots, 1, {index.listed})) AS pivot"
    entries = described.selectExpr("node", "pivots", pivot_expr)
    large_lists = (
        entries.groupBy("pivot")
        .count()
        .where(f"count > {index.described * index.block_rows}")
    )
    split_pivots = (
        [pivot for pivot, _ in large_lists.collect()] if index.shared > 1 else []
    )
    other_pivots = F.array_remove("pivots", F.col("pivot"))
    if split_pivots:
        sublists = entries.where(F.col("pivot").isin(split_pivots)).select(
            "pivot", F.posexplode(other_pivots)
        )
        counts = F.expr("count(*) AS n"), F.expr("count_if(pos = 0) AS own")
        sizes = sublists.groupBy("pivot", "col").agg(*counts)
        cost_sql = f"{{0}} * ceil({{0}} / {index.block_rows})".format
        savings = sizes.groupBy("pivot").agg(
            F.expr(f"{cost_sql('sum(own)')} - sum({cost_sql('n')})")
        )
        split_pivots = [
            pivot for pivot, rows_saved in savings.collect() if rows_saved > 0
        ]
    second_pivots = F.when(F.col("pivot").isin(split_pivots), other_pivots).otherwise(
        F.lit([-1])
    )
    entries = entries.withColumn("second", F.explode(second_pivots))
    return entries.selectExpr("node", f"pivot * {_LIST} + second + 1 AS bucket")


def _count_shared_pivots(
    left_pivots: np.ndarray, right_pivots: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count the pivots shared by each pair of rows, optionally only ids less than ``below``."""
    pivots, inverse = np.unique(
        np.concatenate([left_pivots, right_pivots]), return_inverse=True
    )
    incidence = np.zeros((len(pivots), len(right_pivots)), np.uint8)
    incidence[inverse[len(left_pivots) :], np.arange(len(right_pivots))[:, None]] = 1
    if below is not None:
        incidence[pivots >= below] = 0
    return sum(incidence[column] for column in inverse[: len(left_pivots)].T)


def _link_tile(
    index: PivotIndex, threshold: float, bucket: int, left: pa.Table, right: pa.Table
) -> dict:
    """Return each linked vector's link count and lowest reachable node within this tile.

    A pair that appears in several buckets is counted only in the bucket with the lowest id.
    """
    pivot, sublist_id = divmod(bucket, _LIST)
    left_pivots, right_pivots = (
        to_matrix(side["pivots"]).astype(np.int32) for side in (left, right)
    )
    candidates = _count_shared_pivots(left_pivots, right_pivots) >= min(
        index.shared, left_pivots.shape[1]
    )
    candidates &= (
        _count_shared_pivots(
            left_pivots[:, : index.listed], right_pivots[:, : index.listed], pivot
        )
        == 0
    )
    if sublist_id:
        candidates &= _count_shared_pivots(
            left_pivots, right_pivots, sublist_id - 1
        ) == (pivot < sublist_id)
    candidates = np.triu(candidates, 1) if left is right else candidates

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    is_similar = (
        _cosine_similarities(left["embedding"], right["embedding"]) >= threshold
    )
    rows, columns = np.nonzero(candidates[np.ix_(rows, columns)] & is_similar)

    endpoints = np.asarray(left["node"])[rows], np.asarray(right["node"])[columns]
    neighbour_copies = (
        np.asarray(right["copies"])[columns],
        np.asarray(left["copies"])[rows],
    )
    nodes, inverse = np.unique(np.concatenate(endpoints), return_inverse=True)
    star_edges = spanning_edges(*endpoints)
    roots = nodes.copy()
    roots[np.searchsorted(nodes, star_edges["node"])] = star_edges["other"]
    link_counts = np.bincount(inverse, np.concatenate(neighbour_copies)).astype(
        np.int64
    )
    return {"node": nodes, "other": roots, "links": link_counts}
