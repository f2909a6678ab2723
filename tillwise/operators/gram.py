"""Compute column co-occurrence as the Gram matrix M^T M of a sparse matrix M.

Each task computes partial sums over its own rows. These are merged in a shuffle by *strip*, a block
of consecutive Gram matrix rows. Task memory is bounded regardless of the input row count, and rows
are never exploded into a table of pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions.arrays import (
    TILE_CELLS,
    Batches,
    top_n_per_row,
    coalesce_batches,
    gram_terms,
    sum_by_cell,
    to_sparse,
)

_CHUNK_BYTES = 1024 * 1024
_MIN_STRIP_ROWS = 32

# Per-task cell limits for the dense matrix (frequent columns) and the sparse buffer (the rest).
_DENSE_CELLS = 4096**2
_LISTED_CELLS = TILE_CELLS

# Flat cell indices and their values.
Cells = tuple[np.ndarray, np.ndarray]


def _select_frequent_columns(columns: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted indices of the most frequent columns that fit in the dense matrix."""
    by_frequency = np.argsort(-np.bincount(columns, minlength=width), kind="stable")
    return np.sort(by_frequency[: math.isqrt(_DENSE_CELLS)])


def _sum_partition_terms(
    terms: Iterable[Cells], frequent_columns: np.ndarray, width: int
) -> Iterator[Cells]:
    """Sum terms between two ``frequent_columns`` in a dense matrix, and the rest sparsely."""
    dense_width = len(frequent_columns)
    dense_sums = np.zeros(dense_width**2)
    dense_index = np.full(width, -1)
    dense_index[frequent_columns] = np.arange(dense_width)

    def route_terms() -> Iterator[Cells]:
        for cells, values in terms:
            rows, columns = (
                dense_index[indices] for indices in np.divmod(cells, width)
            )
            is_dense = (rows >= 0) & (columns >= 0)
            np.add.at(
                dense_sums, (rows * dense_width + columns)[is_dense], values[is_dense]
            )
            if not is_dense.all():
                yield cells[~is_dense], values[~is_dense]

    yield from _sum_sparse_terms(route_terms())
    for start in range(0, len(dense_sums), TILE_CELLS):
        nonzero_cells = start + np.flatnonzero(
            dense_sums[start : start + TILE_CELLS] != 0
        )
        if len(nonzero_cells):
            rows, columns = np.divmod(nonzero_cells, dense_width)
            yield frequent_columns[rows] * width + frequent_columns[
                columns
            ], dense_sums[nonzero_cells]


def _sum_sparse_terms(terms: Iterable[Cells]) -> Iterator[Cells]:
    """Sum terms by cell, flushing partial sums to the shuffle when the buffer grows too large."""
    buffer, buffer_size = [], 0
    for term in terms:
        buffer.append(sum_by_cell(*term))
        buffer_size += len(buffer[-1][0])
        if buffer_size > _LISTED_CELLS:
            buffer = [sum_by_cell(*map(np.concatenate, zip(*buffer)))]
            buffer_size = len(buffer[0][0])
            if buffer_size > 0.75 * _LISTED_CELLS:
                yield buffer.pop()
                buffer_size = 0
    yield from buffer


def _pack_strips(
    cells: np.ndarray, sums: np.ndarray, cells_per_strip: int
) -> pa.RecordBatch:
    """Pack sorted cells into one row per strip. The JVM transfers bytes far faster than arrays."""
    strip_ids, offsets = np.divmod(cells, cells_per_strip)
    starts = np.flatnonzero(np.diff(strip_ids, prepend=-1))

    def serialize_by_strip(values: np.ndarray) -> list[bytes]:
        return [part.tobytes() for part in np.split(values, starts[1:])]

    columns = [
        strip_ids[starts],
        serialize_by_strip(offsets.astype(np.int32)),
        serialize_by_strip(sums),
    ]
    return pa.record_batch(columns, names=["strip", "places", "sums"])


def _map_strips(
    rows: DataFrame,
    width: int,
    strip_fn: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compute the Gram matrix and call ``strip_fn`` with each strip's start row and values."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    target_height = max(
        _MIN_STRIP_ROWS, width // (2 * spark.sparkContext.defaultParallelism)
    )
    strip_height = max(1, min(target_height, TILE_CELLS // max(width, 1)))

    def compute_partial_sums(batches: Batches) -> Batches:
        chunks = coalesce_batches(batches, _CHUNK_BYTES)
        first_chunks = list(islice(chunks, 2))
        matrices = map(to_sparse, chain(first_chunks, chunks))
        terms = chain.from_iterable(gram_terms(matrix, width) for matrix in matrices)
        if len(first_chunks) < 2:
            # A single chunk's terms are already in row order, so no buffering is needed.
            partial_sums = starmap(sum_by_cell, terms)
        else:
            partial_sums = _sum_partition_terms(
                terms,
                _select_frequent_columns(to_sparse(first_chunks[0]).columns, width),
                width,
            )
        for cells, sums in partial_sums:
            yield _pack_strips(cells, sums, strip_height * width)

    def merge_partial_sums(
        strip_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        strip_sums = np.zeros(strip_height * width)
        for batch in batches:
            for offsets, sums in zip(batch["places"], batch["sums"]):
                cells = np.frombuffer(offsets.as_buffer(), np.int32)
                np.add.at(strip_sums, cells, np.frombuffer(sums.as_buffer()))
        start_row = strip_key[0].as_py() * strip_height
        yield strip_fn(
            start_row, strip_sums.reshape(strip_height, width)[: width - start_row]
        )

    return (
        rows.select("keys", "weights")
        .coalesce(num_partitions)
        .mapInArrow(compute_partial_sums, "strip long, places binary, sums binary")
        .groupBy("strip")
        .applyInArrow(merge_partial_sums, schema)
    )


def top_cooccurrences(rows: DataFrame, width: int, n: int) -> DataFrame:
    """Return the top ``n`` off-diagonal entries and the diagonal (``own``) per column ``position``.

    Row keys must be column indices below ``width``. Ties are broken by ascending ``partner``.
    """

    def select_top_entries(start_row: int, strip: np.ndarray) -> pa.RecordBatch:
        diagonal = strip.diagonal(start_row).copy()
        np.fill_diagonal(strip[:, start_row:], 0)
        top_entries = top_n_per_row(
            [(slice(start_row, None), np.where(strip > 0, strip, -np.inf))], n
        )
        names = ["position", "rank", "partner", "shared", "own"]
        return pa.record_batch(
            [*top_entries, diagonal[top_entries.rows - start_row]], names=names
        )

    schema = "position long, rank int, partner long, shared double, own double"
    return _map_strips(rows, width, select_top_entries, schema)
