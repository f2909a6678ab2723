"""Distributed products of sparse rows and dense vectors.

*Sparse rows* are a DataFrame with an id first, then parallel ``keys`` and ``weights`` arrays. Keys
are unique within a row, so its length is bounded by the vocabulary size regardless of line count.
*Vectors* are a DataFrame with a key first and a ``vector`` array. When sparse rows without a
``vector`` column are scored, each is represented by the weighted sum of its keys' vectors.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.arrays import (
    Batches,
    RankedCells,
    Sparse,
    top_n_per_row,
    from_matrix,
    row_tiles,
    split_batches,
    slice_rows,
    sparse_dense_matmul,
    to_matrix,
    to_numpy,
    to_sparse,
    transpose_sparse,
)
from tillwise.functions.vectors import sum_vectors
from tillwise.plans.blocks import Kernel, SideTable
from tillwise.plans.ranking import require_positive, top_n_per_group
from tillwise.plans.scratch import materialize
from tillwise.schemas import DOUBLE, INT, VECTOR

# Scores are quantized to 1 / SCORE_SCALE so that floating-point error doesn't break ties.
SCORE_SCALE = float(2**30)

_CHUNK_BYTES = 1024 * 1024


def build_sparse_rows(
    entries: DataFrame, id_col: str, key_col: str, weight_col: str
) -> DataFrame:
    """Aggregate entries into sparse rows. Entries must be unique per id and key."""
    entries_agg = F.expr(
        f"collect_list(struct({key_col} AS key, double({weight_col}) AS weight)) AS entries"
    )
    grouped = entries.groupBy(id_col).agg(entries_agg)
    return grouped.selectExpr(
        id_col, "entries.key AS keys", "entries.weight AS weights"
    )


def _weighted_sums_kernel(batches: Batches, block: pa.Table) -> Iterator[pa.Table]:
    dense = to_matrix(block["vector"])
    for batch in batches:
        sums = sparse_dense_matmul(to_sparse(batch, block[0]), batch.num_rows, dense)
        yield pa.Table.from_batches([batch]).append_column("vector", from_matrix(sums))


def with_weighted_sums(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``vector``, the weighted sum of each row's key vectors. Unknown keys are ignored."""
    side_table = SideTable(vectors)
    schema = StructType([*rows.schema, StructField("vector", VECTOR)])
    sums = side_table.apply(rows, _weighted_sums_kernel, schema)
    if not side_table.is_split:
        return sums
    id_col, *other_cols = rows.columns
    partial_sums = sums.groupBy(id_col).agg(
        *(F.first(name).alias(name) for name in other_cols),
        F.collect_list("vector").alias("parts"),
    )
    return partial_sums.select(*rows.columns, sum_vectors("parts").alias("vector"))


def _run_scoring_kernel(
    rows: DataFrame, vectors: DataFrame, kernel: Kernel, schema: StructType
) -> tuple[DataFrame, bool]:
    """Return the kernel's results and whether they are partial (one per block of ``vectors``).

    Weighted sums are computed first for sparse rows without a ``vector``. If the vectors fit in
    one block, that step is fused with the kernel to avoid a second Python worker per task.
    """
    side_table = SideTable(vectors)
    if "vector" in rows.columns:
        return side_table.apply(rows, kernel, schema), side_table.is_split
    if side_table.is_split:
        return (
            side_table.apply(
                materialize(with_weighted_sums(rows, vectors)), kernel, schema
            ),
            True,
        )

    def sum_and_score(batches: Batches, block: pa.Table) -> Iterator[pa.Table]:
        summed = _weighted_sums_kernel(split_batches(batches, _CHUNK_BYTES), block)
        return kernel(
            (batch for table in summed for batch in table.to_batches()), block
        )

    return side_table.apply(rows, sum_and_score, schema), False


def score_observed_entries(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per sparse entry with its ``weight`` and ``score``, the dot product of the
    row vector and the key vector."""
    value_fields = [StructField(name, DOUBLE) for name in ("weight", "score")]
    schema = StructType([rows.schema[0], vectors.schema[0], *value_fields]).toNullable()

    def score_batches(batches: Batches, block: pa.Table) -> Iterator[pa.Table]:
        dense = to_matrix(block["vector"])
        for batch in batches:
            entries = to_sparse(batch, block[0])
            row_vectors = to_matrix(batch["vector"])
            scores = np.empty_like(entries.values)
            for tile in row_tiles(len(scores), dense.shape[1]):
                tile_entries = entries.take(tile)
                scores[tile] = np.einsum(
                    "ij,ij->i",
                    row_vectors[tile_entries.rows],
                    dense[tile_entries.columns],
                )
            ids = [batch[0].take(entries.rows), block[0].take(entries.columns)]
            yield pa.table([*ids, entries.values, scores], names=schema.names)

    return _run_scoring_kernel(rows, vectors, score_batches, schema)[0]


def match_schema(query: StructField, match: StructField) -> StructType:
    """Return the schema for ranked matches: query id, ``rank``, match id and ``score``."""
    dtypes = {
        query.name: query.dataType,
        "rank": INT,
        match.name: match.dataType,
        "score": DOUBLE,
    }
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


def build_match_table(
    top_n: RankedCells, queries: pa.Table, candidates: pa.Table, names: list[str]
) -> pa.Table:
    columns = [
        queries[0].take(top_n.rows),
        top_n.ranks,
        candidates[0].take(top_n.columns),
        top_n.scores,
    ]
    return pa.table(columns, names=names)


def merge_matches(partial_matches: DataFrame, n: int) -> DataFrame:
    """Merge ranked matches from disjoint candidate sets into the overall top ``n`` per query."""
    query_col, _, match_col, _ = partial_matches.columns
    return top_n_per_group(
        partial_matches, [query_col], [F.desc("score"), match_col], n
    )


def _top_dot_products(
    left: np.ndarray, right: np.ndarray, n: int, excluded: Sparse | None
) -> RankedCells:
    def score_tiles() -> Iterator[tuple[slice, np.ndarray]]:
        for tile in row_tiles(len(left), len(right), min_rows=min(right.shape[1], 256)):
            scores = (left[tile] * SCORE_SCALE) @ right.T
            if excluded is not None:
                cells = slice_rows(excluded, tile)
                scores[cells.rows, cells.columns] = -np.inf
            yield tile, np.rint(scores, out=scores)

    top_n = top_n_per_row(score_tiles(), n)
    return top_n._replace(scores=top_n.scores / SCORE_SCALE + 0.0)


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    new_only: bool = False,
    vectors_of: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: to_matrix(
        batch["vector"]
    ),
) -> DataFrame:
    """Return the exact top ``n`` candidates per query by dot product; ties go to the smaller key.

    Scores are computed in tiles within each task, so the full matrix is never materialized. With
    ``new_only``, queries must also be sparse rows, and candidates in a query's keys are excluded.
    """
    require_positive(n)
    schema = match_schema(queries.schema[0], candidates.schema[0])

    def search(batches: Batches, block: pa.Table) -> Iterator[pa.Table]:
        dense = to_matrix(block["vector"])
        for batch in batches:
            excluded = to_sparse(batch, block[0]) if new_only else None
            top_n = _top_dot_products(vectors_of(batch), dense, n, excluded)
            yield build_match_table(top_n, batch, block, schema.names)

    matches, is_partial = _run_scoring_kernel(queries, candidates, search, schema)
    return merge_matches(matches, n) if is_partial else matches


def _merge_top_n(left: pa.Table, right: pa.Table, n: int) -> pa.Table:
    """Merge two match tables within a task, keeping the top ``n`` per ``owner`` index."""
    sort_keys = [
        ("owner", "ascending"),
        ("score", "descending"),
        ("match", "ascending"),
    ]
    combined = pa.concat_tables([left, right]).sort_by(sort_keys)
    owners = to_numpy(combined["owner"], np.int64)
    ranks = (np.arange(len(owners)) - np.searchsorted(owners, owners) + 1).astype(
        np.int32
    )
    return combined.set_column(1, "rank", pa.array(ranks)).filter(ranks <= n)


def _top_rows_without_key_kernel(
    n: int, names: list[str], batches: Batches, block: pa.Table
) -> Iterator[pa.Table]:
    dense = to_matrix(block["vector"])
    running_top = None
    for unsorted in split_batches(batches, 4 * _CHUNK_BYTES):
        chunk = unsorted.sort_by(unsorted.column_names[0])
        excluded = transpose_sparse(to_sparse(chunk, block[0]))
        top_n = _top_dot_products(dense, to_matrix(chunk["vector"]), n, excluded)
        columns = [top_n.rows, top_n.ranks, chunk[0].take(top_n.columns), top_n.scores]
        matches = pa.table(columns, names=["owner", "rank", "match", "score"])
        running_top = (
            matches if running_top is None else _merge_top_n(running_top, matches, n)
        )
    if running_top is not None:
        yield pa.table(
            [block[0].take(running_top["owner"]), *running_top.columns[1:]], names=names
        )


def top_rows_without_key(rows: DataFrame, vectors: DataFrame, n: int) -> DataFrame:
    """For each vector, return the ``n`` highest-scoring sparse rows that don't contain its key.

    Each task keeps only one chunk of rows and the running top ``n`` per vector in memory.
    """
    require_positive(n)
    schema = match_schema(vectors.schema[0], rows.schema[0])
    task_matches, _ = _run_scoring_kernel(
        rows, vectors, partial(_top_rows_without_key_kernel, n, schema.names), schema
    )
    return merge_matches(task_matches, n)
