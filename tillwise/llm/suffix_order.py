"""Suffix sorting for repetitive texts using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects short windows as triggers. A phrase spans from one trigger to the end of the
next, so identical passages produce identical phrases, and the dictionary of distinct phrases is
much smaller than the texts. No phrase suffix longer than a trigger is a prefix of another. Text
suffixes can therefore be ordered by the remainder of their current phrase, with ties broken by the
sequence of phrases that follows.
"""

from typing import NamedTuple

import numpy as np

from tillwise.llm.hashing import byte_window_hashes
from tillwise.llm.ragged import Ragged, run_start_mask, concat_ranges

_TRIGGER_BYTES = 6
_TRIGGER_BITS = 5
_COMPARISONS_PER_BATCH = 1 << 14


class PrefixFreeParse(NamedTuple):
    """``phrases`` encodes each text as ``dictionary`` indices; ``starts`` are flat byte offsets."""

    dictionary: Ragged
    phrases: Ragged
    starts: np.ndarray


def prefix_free_parse(texts: Ragged) -> PrefixFreeParse:
    hashes = byte_window_hashes(texts.values, _TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes >> np.uint64(64 - _TRIGGER_BITS) == 0)
    triggers = triggers[
        triggers + _TRIGGER_BYTES <= texts.offsets[texts.owner_of(triggers) + 1]
    ]
    starts = np.sort(np.concatenate([triggers, texts.offsets[:-1][texts.lengths > 0]]))
    starts = starts[run_start_mask(starts)]
    row_ids = texts.owner_of(starts)
    unclipped_ends = starts + np.diff(starts, append=len(texts.values)) + _TRIGGER_BYTES
    ends = np.minimum(unclipped_ends, texts.offsets[row_ids + 1])
    encoded = texts.cut(starts, ends - starts).to_binary().dictionary_encode()
    phrases = Ragged.by_owner(np.asarray(encoded.indices), row_ids, texts.rows)
    return PrefixFreeParse(Ragged.of_bytes(encoded.dictionary), phrases, starts)


def suffix_ranks(sequences: Ragged) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. A rank counts the smaller suffixes.

    Suffixes stop at the end of their sequence, and equal suffixes have equal ranks.
    """
    total = len(sequences.values)
    remaining = sequences.remaining()
    symbol_bits = (int(sequences.values.max(initial=0)) + 1).bit_length()
    depth = 63 // symbol_bits
    symbols = np.pad(sequences.values.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(total, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + total]
    keys &= -1 << symbol_bits * np.maximum(depth - remaining, 0)

    ranks = np.zeros(total, np.int64)
    tied = np.arange(total)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _run_starts(is_run_start)
            - _run_starts(run_start_mask(prev_ranks))
        )
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        tied = tied[remaining[tied] >= depth]
        next_ranks = np.where(
            remaining[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (total + 1) + next_ranks
        depth *= 2
    return ranks


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def sort_by_suffix(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    """Sort flat positions by the suffix that starts at each one."""
    dictionary, phrases, starts = prefix_free_parse(texts)
    dictionary_ranks = suffix_ranks(dictionary)
    entry_offsets = dictionary.offsets[phrases.values]
    parse_ranks = suffix_ranks(phrases.holding(dictionary_ranks[entry_offsets]))
    next_ranks = np.where(phrases.remaining() > 1, np.roll(parse_ranks, -1) + 1, 0)

    span_lengths = np.diff(starts, append=len(texts.values))
    phrase_suffix_ranks = dictionary_ranks[
        concat_ranges(entry_offsets, span_lengths)[positions]
    ]
    keys = (
        phrase_suffix_ranks * (len(starts) + 1)
        + np.repeat(next_ranks, span_lengths)[positions]
    )
    return positions[np.argsort(keys)]


def unique_windows(texts: Ragged, copy_counts: np.ndarray, length: int) -> Ragged:
    """Return a mask of the positions that start a ``length``-byte window occurring exactly once.

    Equal windows are adjacent in suffix order, so neighbours are compared byte by byte. Text ``i``
    represents ``copy_counts[i]`` identical texts.
    """
    is_unique = np.zeros(len(texts.values), bool)
    order = sort_by_suffix(texts, texts.windows(length).values)
    if len(order):
        windows = np.lib.stride_tricks.sliding_window_view(texts.values, length)
        is_run_start = np.ones(len(order) + 1, bool)
        for start in range(0, len(order), _COMPARISONS_PER_BATCH):
            batch = windows[order[start : start + _COMPARISONS_PER_BATCH + 1]]
            is_run_start[start + 1 : start + len(batch)] = (
                batch[1:] != batch[:-1]
            ).any(axis=1)
        is_unique[order[is_run_start[:-1] & is_run_start[1:]]] = True
    return texts.holding(is_unique & np.repeat(copy_counts == 1, texts.lengths))
