"""Compute word shingle sets for a batch of texts."""

import numpy as np
import pyarrow as pa

from tillwise.llm.hashing import splitmix64, window_hashes
from tillwise.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillwise.llm.words import WHITE_SPACE, split_words


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE).hashed()
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    )
    padded = Ragged(np.zeros(offsets[-1], np.uint64), offsets)
    padded.values[concat_ranges(offsets[:-1], words.lengths)] = words.values

    starts = padded.windows(width)
    hashes = splitmix64(window_hashes(padded.values, width)[starts.values]).view(
        np.int64
    )
    for shingles in np.split(hashes, starts.offsets[1:-1]):
        shingles.sort()
    shingles = starts.holding(hashes)
    return shingles.where(shingles.run_heads())
