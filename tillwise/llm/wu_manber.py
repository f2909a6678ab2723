"""Wu-Manber multi-pattern search (1994) over integer sequences."""

from collections.abc import Iterator

import numpy as np

from tillwise.llm.hashing import splitmix64
from tillwise.llm.ragged import Ragged, split_by_budget

_BLOCK = 3
_LANE = 128
_COMPARISONS_PER_BATCH = 1 << 18


class WuManber:
    """Finds all occurrences of equal-length patterns, given as the rows of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(_BLOCK, (self.length + 1) // 2)
        self._slots = 1 << min(max((16 * num_patterns).bit_length(), 12), 22)
        symbols = patterns.ravel()
        starts = np.arange(num_patterns) * self.length

        # Fill left to right so each block keeps its minimum distance to the end of a pattern.
        self._shifts = np.full(self._slots, self.length - self._block + 1, np.int32)
        for block_end in range(self._block - 1, self.length):
            self._shifts[self._slot(symbols, starts + block_end)] = (
                self.length - 1 - block_end
            )

        suffix_slots = self._slot(symbols, starts + self.length - 1)
        order = np.argsort(suffix_slots)
        self._buckets = Ragged.by_owner(order, suffix_slots[order], self._slots)

    def _slot(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash slot of the block ending at each position in ``ends`` (inclusive)."""
        state = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            state = state << np.uint64(21) ^ symbols[ends - offset].astype(np.uint64)
        return (splitmix64(state) & np.uint64(self._slots - 1)).astype(np.int64)

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero.

        The text is split into lanes with one cursor each, all advanced in one vectorized step.
        """
        cursors = np.arange(self.length - 1, len(symbols), _LANE)
        limits = np.minimum(cursors + _LANE, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def occurrences(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of flat start positions and pattern indices. Matches never span texts."""
        ends = self.stops(texts.values)
        ends = ends[ends - texts.offsets[texts.owner_of(ends)] >= self.length - 1]
        slots = self._slot(texts.values, ends)
        bucket_sizes = self._buckets.offsets[slots + 1] - self._buckets.offsets[slots]
        for batch in split_by_budget(bucket_sizes, _COMPARISONS_PER_BATCH):
            pattern_ids = self._buckets.take(slots[batch]).values
            starts = np.repeat(ends[batch] - self.length + 1, bucket_sizes[batch])
            for offset in range(self.length):
                is_match = (
                    texts.values[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids
