"""Detect benchmark passages in training documents to prevent test set leakage."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    SPANS_TYPE,
    with_kernel_columns,
    join_lookup,
    document_key,
    stored,
    utf8_bytes,
)
from tillwise.llm.ragged import Ragged, count_distinct_pairs
from tillwise.llm.words import NON_ALPHANUMERIC, split_words
from tillwise.llm.wu_manber import WuManber

_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Flag documents that share an n-gram of ``window`` words with a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. Items shorter than ``window`` are matched in full.
    Adds these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hit_spans``: the spans of matched words, with zero-based offsets;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``contaminated``: whether any word matched.

    The benchmark is indexed and broadcast in blocks of at most ``block_bytes`` of text. A single
    block needs no shuffle. Larger benchmarks take one pass per block, persisting only the matches.

    Null and empty texts in either table have no words. Each row is evaluated independently of its
    id, and an empty benchmark flags nothing. Duplicate item ids are listed once; items with a null
    id still match but are omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    empty_match_cols = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    input_df = docs.withColumns(empty_match_cols)
    match_dfs = []

    def search_block(df: DataFrame, block: tuple[list, list]) -> DataFrame:
        kernel = _BenchmarkIndex(*block, window).search
        return with_kernel_columns(
            df,
            kernel,
            _MATCHES_SCHEMA,
            utf8_bytes("text"),
            *map(F.col, empty_match_cols),
        )

    blocks = _blocks(benchmark, block_bytes)
    current_block = next(blocks)
    for next_block in blocks:
        matched_df = search_block(input_df, current_block).where("n_hit > 0")
        match_dfs.append(
            stored(
                matched_df.select(
                    document_key().alias("key"), *empty_match_cols
                ).distinct()
            )
        )
        current_block = next_block
    if match_dfs:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in empty_match_cols
        )
        previous_matches = stored(
            reduce(DataFrame.union, match_dfs).groupBy("key").agg(*agg_exprs)
        )
        input_df = join_lookup(docs, previous_matches, {"key": document_key()})
    return search_block(input_df, current_block).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list, list]]:
    """Yield benchmark items as ``(ids, texts)`` blocks. Always yields at least one block."""
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col("item_id").cast("string"), utf8_bytes("text"))
    for item_id, text in items.toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += len(text) + 1
    yield ids, texts


class _BenchmarkIndex:
    """Wu-Manber search index for one block of the benchmark.

    Each n-gram length has its own tables; otherwise one short item would reduce the shift distance
    for every pattern.
    """

    def __init__(self, ids: list[str | None], texts: list[bytes], window: int):
        words = split_words(pa.array(texts, pa.large_binary()), NON_ALPHANUMERIC)
        self._ids = ids
        self._vocabulary = words.vocabulary
        self._tables: list[tuple[WuManber, Ragged]] = []
        widths = np.minimum(words.ids.lengths, window)
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            word_ids = words.ids.take(items)
            starts = word_ids.windows(width)
            windows = np.lib.stride_tricks.sliding_window_view(word_ids.values, width)
            patterns, pattern_ids = np.unique(
                windows[starts.values], axis=0, return_inverse=True
            )
            pattern_ids, source_items, _ = count_distinct_pairs(
                pattern_ids.ravel(), items[starts.owners()]
            )
            items_by_pattern = Ragged.by_owner(source_items, pattern_ids, len(patterns))
            self._tables.append((WuManber(patterns), items_by_pattern))

    def search(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> dict:
        """Merge this block's matches with the spans and item ids from previous blocks."""
        words = split_words(texts, NON_ALPHANUMERIC)
        vocab_mapping = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = words.ids.holding(np.asarray(vocab_mapping)[words.ids.values])
        hit_mask = word_ids.covered(*word_ids.locate(spans))
        matched_ids = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
        for matcher, items_by_pattern in self._tables:
            for starts, pattern_ids in matcher.occurrences(word_ids):
                hit_mask.values[starts[:, None] + np.arange(matcher.length)] = True
                rows, pattern_ids, _ = count_distinct_pairs(
                    word_ids.owner_of(starts), pattern_ids
                )
                items = items_by_pattern.take(pattern_ids)
                for row, item, _ in zip(
                    *count_distinct_pairs(rows[items.owners()], items.values)
                ):
                    matched_ids[row].add(self._ids[item])
        return {
            "n_words": word_ids.lengths,
            "n_hit": hit_mask.sums(),
            "hit_spans": hit_mask.to_spans(),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }
