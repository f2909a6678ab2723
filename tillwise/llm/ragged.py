"""Ragged arrays (variable-length sequences stored in one flat array) and related utilities."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted distinct pairs of small non-negative integers as ``(left, right, counts)``."""
    base = int(right.max(initial=0)) + 1
    pairs = np.sort(left.astype(np.int64) * base + right)
    starts = np.flatnonzero(run_start_mask(pairs))
    return *np.divmod(pairs[starts], base), np.diff(starts, append=len(pairs))


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that each exceed ``budget`` by at most the last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // budget))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


class Ragged(NamedTuple):
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(
        cls, column: pa.Array | pa.ChunkedArray, field: str | None = None
    ) -> "Ragged":
        """Build from numeric lists, or one field of lists of structs. Nulls become empty rows."""
        values = pc.list_flatten(column)
        values = values if field is None else pc.struct_field(values, field)
        lengths = pc.list_value_length(column).fill_null(0)
        return cls(np.asarray(values), lengths_to_offsets(np.asarray(lengths)))

    @classmethod
    def by_owner(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build from values and their row indices. Values must already be ordered by row."""
        return cls(values, lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)))

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.rows), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position (inclusive) to the end of its row."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build new rows from possibly overlapping spans of the flat values."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, row_ids: np.ndarray) -> "Ragged":
        starts = self.offsets[row_ids]
        return self.cut(starts, self.offsets[row_ids + 1] - starts)

    def windows(self, width: int) -> "Ragged":
        """Return the flat start positions of each row's sliding windows of ``width`` values."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def run_heads(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = run_start_mask(self.values)
        is_run_start[self.offsets[self.offsets < len(is_run_start)]] = True
        return is_run_start

    def true_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat starts and lengths of the maximal runs of true values within each row."""
        starts = np.flatnonzero(self.run_heads())
        is_true = self.values[starts]
        return starts[is_true], np.diff(starts, append=len(self.values))[is_true]

    def covered(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Return a mask of the values covered by any of the given spans, which may overlap."""
        order = np.argsort(starts)
        ends = np.maximum.accumulate((starts + lengths)[order])
        starts = np.maximum(starts[order], np.append(0, ends)[:-1])
        boundaries = np.column_stack([starts, ends]).ravel()
        widths = np.diff(boundaries, prepend=0, append=len(self.values))
        return self.holding(np.repeat(np.arange(len(widths)) % 2 == 1, widths))

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), self.rows, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_spans(self) -> pa.ListArray:
        """Return each row's runs of true values as ``(start, length)``, 0-based within the row."""
        starts, lengths = self.true_runs()
        row_ids = self.owner_of(starts)
        fields = [starts - self.offsets[row_ids], lengths]
        spans = pa.StructArray.from_arrays(fields, ["start", "length"])
        return Ragged.by_owner(spans, row_ids, self.rows).to_lists()

    def locate(
        self, spans: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert row-relative spans, as returned by ``to_spans``, to flat starts and lengths."""
        starts = Ragged.of_lists(spans, "start")
        lengths = Ragged.of_lists(spans, "length").values
        return starts.values + self.offsets[starts.owners()], lengths
