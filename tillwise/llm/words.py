"""Tokenize a batch of texts without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm.ragged import Ragged, lengths_to_offsets

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Texts encoded as sequences of indices into a batch-local vocabulary."""

    ids: Ragged
    vocabulary: pa.Array

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashed(self) -> Ragged:
        """Return each text as a sequence of word hashes, which are stable across batches."""
        return self.ids.holding(self.codes()[self.ids.values])


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Split texts on ``separators`` and lowercase ASCII letters. Null texts yield no words."""
    text_bytes = Ragged.of_bytes(texts)
    raw = text_bytes.values.tobytes()
    word_mask = raw.translate(bytes(code not in separators for code in range(256)))
    starts, lengths = text_bytes.holding(np.frombuffer(word_mask, bool)).true_runs()
    word_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    encoded = (
        Ragged(word_bytes, lengths_to_offsets(lengths)).to_binary().dictionary_encode()
    )
    ids = Ragged(
        np.asarray(encoded.indices), np.searchsorted(starts, text_bytes.offsets)
    )
    return TokenizedTexts(ids, encoded.dictionary)
