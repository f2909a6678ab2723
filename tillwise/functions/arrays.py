"""NumPy routines for per-task matrix blocks, processed in chunks to bound memory use."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of values held in memory per processing step.
TILE_CELLS = 1 << 18

ArrowColumn = pa.Array | pa.ChunkedArray
Batches = Iterator[pa.RecordBatch]


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Sparse":
        return Sparse(self.rows[indexer], self.columns[indexer], self.values[indexer])


class RankedCells(NamedTuple):
    """Selected cells of a score matrix, each with its rank within its row."""

    rows: np.ndarray
    ranks: np.ndarray
    columns: np.ndarray
    scores: np.ndarray


def to_numpy(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    return np.asarray(column.to_numpy(zero_copy_only=False), dtype)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    return to_numpy(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_sparse(
    rows: pa.Table | pa.RecordBatch, vocabulary: ArrowColumn | None = None
) -> Sparse:
    """Convert the ``keys`` and ``weights`` list columns to a sparse matrix sorted by row.

    Each key maps to its index in ``vocabulary``, and out-of-vocabulary keys are dropped. Without a
    vocabulary, the keys are used directly as column indices.
    """
    keys = pc.list_flatten(rows["keys"])
    if vocabulary is not None:
        keys = pc.index_in(keys, value_set=vocabulary).fill_null(-1)
    lengths = to_numpy(pc.list_value_length(rows["keys"]), np.int64)
    row_indices = np.repeat(np.arange(rows.num_rows), lengths)
    entries = Sparse(
        row_indices,
        to_numpy(keys, np.int64),
        to_numpy(pc.list_flatten(rows["weights"])),
    )
    return entries.take(entries.columns >= 0)


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``rows`` rows each. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= rows:
            yield buffer.slice(0, rows)
            buffer = buffer.slice(rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table on reaching ``min_bytes``. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split each batch evenly into slices of about ``target_bytes`` or less."""
    for batch in batches:
        step = max(1, math.ceil(batch.num_rows / (1 + batch.nbytes // target_bytes)))
        yield from (
            batch.slice(start, step) for start in range(0, batch.num_rows, step)
        )


def sparse_dense_matmul(left: Sparse, num_rows: int, right: np.ndarray) -> np.ndarray:
    product = np.empty((num_rows, right.shape[1]))
    row_offsets = np.searchsorted(left.rows, np.arange(num_rows + 1)).tolist()
    for row, (start, end) in enumerate(pairwise(row_offsets)):
        product[row] = left.values[start:end] @ right[left.columns[start:end]]
    return product


def _span_products(
    left: Sparse, starts: np.ndarray, ends: np.ndarray, right: Sparse, num_cols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiply each ``left`` entry by its span of ``right``, yielding flat indices and products."""
    lengths = ends - starts
    end_offsets = np.cumsum(lengths)
    chunk_bounds = np.flatnonzero(
        np.diff(end_offsets // TILE_CELLS, prepend=-1, append=-1)
    )
    for chunk_start, chunk_end in pairwise(chunk_bounds.tolist()):
        chunk = slice(chunk_start, chunk_end)
        counts = lengths[chunk]
        offsets = end_offsets[chunk] - lengths[chunk]
        right_indices = np.repeat(starts[chunk] - offsets, counts) + np.arange(
            offsets[0], end_offsets[chunk_end - 1]
        )
        cells = (
            np.repeat(left.rows[chunk] * num_cols, counts)
            + right.columns[right_indices]
        )
        yield cells, np.repeat(left.values[chunk], counts) * right.values[right_indices]


def transpose_sparse(matrix: Sparse) -> Sparse:
    return Sparse(matrix.columns, matrix.rows, matrix.values).take(
        np.argsort(matrix.columns)
    )


def sparse_sparse_matmul(
    left: Sparse, right: Sparse, shape: tuple[int, int]
) -> np.ndarray:
    """Return the dense product of two sparse matrices. ``right`` must be sorted by row."""
    starts = np.searchsorted(right.rows, left.columns, "left")
    ends = np.searchsorted(right.rows, left.columns, "right")
    product = np.zeros(shape[0] * shape[1])
    for cells, values in _span_products(left, starts, ends, right, shape[1]):
        np.add.at(product, cells, values)
    return product.reshape(shape)


def gram_terms(
    matrix: Sparse, num_cols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat cell indices and values that sum to the Gram matrix ``M.T @ M``."""
    matrix = matrix.take(np.argsort(matrix.rows * num_cols + matrix.columns))
    ends = np.searchsorted(matrix.rows, matrix.rows, "right")
    starts = np.searchsorted(matrix.rows, matrix.rows, "left")
    order = np.argsort(matrix.columns)
    transposed = Sparse(matrix.columns, matrix.rows, matrix.values).take(order)
    return _span_products(transposed, starts[order], ends[order], matrix, num_cols)


def sum_by_cell(cells: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct cell indices and the sum for each. Zero sums may be omitted."""
    min_cell = cells.min()
    if cells.max() - min_cell < 16 * len(cells):
        sums = np.bincount(cells - min_cell, values)
        nonzero_indices = np.flatnonzero(sums != 0)
        return nonzero_indices + min_cell, sums[nonzero_indices]
    unique_cells, inverse_indices = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse_indices, values)


def row_tiles(num_rows: int, num_cols: int, min_rows: int = 16) -> Iterator[slice]:
    """Yield row slices that split a score matrix into tiles."""
    step = max(min_rows, TILE_CELLS // max(num_cols, 1))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def slice_rows(matrix: Sparse, tile: slice) -> Sparse:
    """Return the entries in a row range, with row indices relative to its start."""
    submatrix = matrix.take(
        slice(*np.searchsorted(matrix.rows, [tile.start, tile.stop]))
    )
    return submatrix._replace(rows=submatrix.rows - tile.start)


def top_n_per_row(tiles: Iterable[tuple[slice, np.ndarray]], n: int) -> RankedCells:
    """Return the top ``n`` cells per row, excluding ``-inf``. Ties go to the lowest column index.

    Consumes ``tiles`` and modifies their score arrays in place.
    """
    candidates = []
    for tile, scores in tiles:
        rows = np.arange(len(scores))
        for rank in range(1, n + 1):
            columns = scores.argmax(axis=1)
            ranks = np.full(len(rows), rank, np.int32)
            candidates.append(
                (rows + tile.start, ranks, columns, scores[rows, columns])
            )
            scores[rows, columns] = -np.inf
    top_cells = RankedCells(*map(np.concatenate, zip(*candidates)))
    return RankedCells(*(field[top_cells.scores > -np.inf] for field in top_cells))
