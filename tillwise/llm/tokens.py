"""Byte-level BPE token counting, with merges vectorized across all pre-tokens in a batch."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.frames import with_kernel_columns, utf8_bytes
from tillwise.llm.ragged import Ragged, run_start_mask, lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# All code points below U+0378 are assigned, so newer Unicode versions cannot add characters there.
_MAYBE_NEW_UNICODE = re.compile(r"[^\x00-\u0377]")

_NO_MERGE = np.iinfo(np.int32).max

# Pre-tokens are deduplicated within a slice before merging, so larger slices save work.
_SLICE_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer: "ByteLevelBpe") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without adding BOS or EOS tokens.

    Both are zero for null and empty texts. A special token's string counts as a single token. Rows
    are counted independently, regardless of their other columns, with no shuffle. Empty input
    produces empty output.
    """

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": Ragged.of_bytes(texts).lengths,
            "n_tokens": tokenizer.count(texts),
        }

    schema = "n_bytes long, n_tokens long"
    return with_kernel_columns(
        docs, count_batch, schema, utf8_bytes("text"), slice_bytes=_SLICE_BYTES
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    is_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "model": model.get("type") != "BPE",
        "normalizer": spec.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel" or not is_plain_split,
        "added_tokens": any(
            token.get(flag)
            for token in spec.get("added_tokens", [])
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    } | {option: model.get(option) for option in options}
    return [name for name, present in unsupported.items() if present]


class ByteLevelBpe:
    """A BPE merge table stored as arrays. Memory use is proportional to the vocabulary size."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        special_tokens: list[str],
    ):
        self._size = max(vocabulary.values()) + 1
        self._byte_ids = np.array(
            [vocabulary[c] for c in _bytes_to_unicode()], np.int32
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        pair_keys = [
            vocabulary[left] * self._size + vocabulary[right] for left, right in merges
        ]
        # A sentinel larger than every real key keeps searchsorted results in bounds.
        self._pairs, self._ranks = np.unique(
            [*pair_keys, self._size**2], return_index=True
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._pre_token = regex.compile(_PRE_TOKEN)

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Read a ``tokenizer.json`` on the submitting machine. Other kinds of model are refused."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_features(spec):
            raise ValueError(
                f"{path} is not plain byte-level BPE; see its {', '.join(unsupported)}"
            )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        special_tokens = [token["content"] for token in spec.get("added_tokens", [])]
        return cls(spec["model"]["vocab"], merges, special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        pre_tokens, offsets, special_counts = [], [0], []
        for text in texts.to_pylist():
            segments = self._special.split(text.decode(errors="replace"))
            for segment in segments:
                pre_tokens += self._pre_tokens(segment)
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        counts = self._surviving_symbols(Ragged.of_bytes(encoded.dictionary))
        return (
            Ragged(counts[np.asarray(encoded.indices)], np.array(offsets)).sums()
            + special_counts
        )

    def _pre_tokens(self, text: str) -> list[str]:
        """Split a text into pre-tokens. Regex engines disagree on which new Unicode characters are
        letters, so texts containing any fall back to the slower reference pre-tokenizer.
        """
        maybe_new_chars = (
            () if text.isascii() else set(_MAYBE_NEW_UNICODE.findall(text))
        )
        if "Cn" not in map(unicodedata.category, maybe_new_chars):
            return self._pre_token.findall(text, concurrent=False)
        splits = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in splits]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _surviving_symbols(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied.

        In each iteration, every sequence merges all occurrences of its lowest-ranked pair, and
        finished sequences are removed. ``ranks[i]`` is the rank of symbols ``i`` and ``i + 1``.
        """
        symbol_counts = pre_tokens.lengths
        active = np.arange(pre_tokens.rows)
        symbols = self._byte_ids[pre_tokens.values]
        is_last = pre_tokens.remaining() == 1
        ranks = self._rank(symbols, np.roll(symbols, -1)).astype(np.int32)
        ranks[is_last] = _NO_MERGE
        while len(active):
            lengths = symbol_counts[active]
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            pair_starts = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            is_last[pair_starts] = is_last[pair_starts + 1]
            symbol_counts[active] -= np.diff(
                np.searchsorted(pair_starts, starts), append=len(pair_starts)
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pair_starts + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_last = is_last[keep_idx]
            active = active[can_merge]

            merged_idx = np.searchsorted(keep_idx, pair_starts)
            ranks[merged_idx] = _NO_MERGE
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])
            stale_idx = stale_idx[~is_last[stale_idx]]
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
        return symbol_counts


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting at the left."""
    indices = np.arange(len(pair_starts))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(pair_starts - indices), indices, 0)
    )
    return pair_starts[(indices - run_starts) % 2 == 0]
