"""Exact substring deduplication: remove every long byte string that repeats within a corpus.

A suffix array of the whole corpus would not fit on one machine, so it is built in shards, each of
which holds all occurrences of its windows:

1. Each window is keyed by its anchor (minimizer), the minimum hash of its shorter substrings.
   Consecutive windows with the same anchor form a chunk, stored in the ``piece`` column. Chunks
   whose anchor occurs only once cannot contain a repeat.
2. Identical chunks are deduplicated, so extra copies add no search cost.
3. Chunks are partitioned into shards by anchor. Shards are highly repetitive, which suits
   prefix-free parsing, and their suffix order shows which candidate windows are actually unique.
4. A hot anchor (one with too many distinct chunks) is split by rechunking with longer anchors.
   At the last level the anchor is the whole window, so no shard can remain oversized.

Hashes only determine grouping. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    SPANS_TYPE,
    with_kernel_columns,
    join_lookup,
    document_key,
    flat_map,
    checkpoint_and_free_shuffles,
    temp_column_name,
    prepare_skew_join,
    stored,
    utf8_bytes,
)
from tillwise.llm.hashing import byte_window_hashes, window_minima
from tillwise.llm.ragged import Ragged, run_start_mask, concat_ranges
from tillwise.llm.suffix_order import unique_windows

# A run is ``length`` consecutive windows, beginning at byte offset ``start`` of a document.
_RUNS_SCHEMA = "key string, start long, length long"
_CHUNKS_SCHEMA = f"{_RUNS_SCHEMA}, anchor long, copies long"

_MAX_WINDOWS_PER_CHUNK = 512
_CHUNKS_PER_SHARD = 1024


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    max_chunks_per_anchor: int = _CHUNKS_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Texts are compared as UTF-8. A match never crosses a document boundary, but may occur within one
    document and may overlap itself. All occurrences are removed, including the first. Adds:

    - ``n_bytes`` and ``n_removed``;
    - ``removed_spans``: the maximal removed spans, with 0-based byte offsets;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, without any partially removed characters.

    Anchors with more than ``max_chunks_per_anchor`` distinct chunks are split, which does not
    affect the result. Null is treated as empty text, and texts shorter than ``min_bytes`` are left
    unchanged. Duplicate rows count as repeats, so their text is removed. IDs may be null or
    duplicated, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"A repeat needs at least one byte, not {min_bytes}")
    texts = docs.select(utf8_bytes("text").alias("text"), document_key().alias("key"))
    texts = texts.where(F.length("text") >= min_bytes)
    first_width, *finer_widths = _anchor_widths(min_bytes)
    candidates = _find_candidate_runs(texts, min_bytes, first_width)

    split_runs = partial(_split_runs_into_chunks, min_bytes)
    candidate_texts = texts.join(candidates, "key").select("text", "key", "runs")
    chunks = flat_map(candidate_texts, split_runs, f"{_CHUNKS_SCHEMA}, piece binary")
    shards = _split_hot_anchors(
        chunks, min_bytes, finer_widths, max_chunks_per_anchor
    ).repartition("anchor")
    search = partial(_search_shards, min_bytes)
    unique_runs = shards.sortWithinPartitions("anchor").mapInArrow(search, _RUNS_SCHEMA)
    unique_runs = unique_runs.groupBy("key").agg(
        F.expr("collect_list(struct(start, length)) AS cleared")
    )

    runs_col = temp_column_name()
    runs_by_doc = candidates.join(unique_runs, "key", "left")
    runs_by_doc = checkpoint_and_free_shuffles(
        runs_by_doc.select("key", F.struct("runs", "cleared").alias(runs_col))
    )
    joined = join_lookup(docs, runs_by_doc, {"key": document_key()})
    schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    inputs = utf8_bytes("text"), F.col(runs_col)["runs"], F.col(runs_col)["cleared"]
    remove = partial(_remove_repeated_spans, min_bytes)
    return with_kernel_columns(
        joined, remove, f"{schema}, kept_text string", *inputs
    ).drop(runs_col)


def _anchor_widths(window: int) -> list[int]:
    return sorted({max(window // 4, 1), window - window // 12, window})


def _find_candidate_runs(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Find each document's ``runs`` of windows with a repeated anchor, without shuffling text."""

    def extract_runs(batch: pa.Array, keys: pa.Array) -> dict:
        text = Ragged.of_bytes(batch)
        starts, lengths, anchors, anchor_repeats = _find_anchored_runs(
            text, window, width
        )
        row_ids = text.owner_of(starts)
        return {
            "key": keys.take(row_ids),
            "start": starts - text.offsets[row_ids],
            "length": lengths,
            "anchor": anchors,
            "copies": 1 + anchor_repeats,
        }

    runs = stored(flat_map(texts, extract_runs, _CHUNKS_SCHEMA))
    counts = runs.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    repeated_anchors = prepare_skew_join(counts.where("copies > 1").select("anchor"))
    candidates = runs.join(repeated_anchors, "anchor", "left_semi").groupBy("key")
    return checkpoint_and_free_shuffles(
        candidates.agg(F.expr("collect_set(struct(start, length, anchor)) AS runs"))
    )


def _find_anchored_runs(
    text: Ragged, window: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's flat start, window count, anchor and whether the anchor repeats in it."""
    hashes = byte_window_hashes(text.values, width).view(np.int64)
    anchors = window_minima(hashes, window - width + 1)
    ends = np.maximum(text.offsets[1:] - window + 1, text.offsets[:-1])
    is_run_start = run_start_mask(anchors)
    boundaries = np.concatenate([text.offsets, ends])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(is_run_start))
    repeat_positions = np.flatnonzero(
        (hashes[window - width :] == anchors) & ~is_run_start
    )
    anchor_repeats = np.zeros(len(starts), bool)
    anchor_repeats[np.searchsorted(starts, repeat_positions, "right") - 1] = True

    in_bounds = starts < ends[text.owner_of(starts)]
    chunk_counts = -(-lengths // _MAX_WINDOWS_PER_CHUNK) * in_bounds
    run_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * _MAX_WINDOWS_PER_CHUNK
    )
    lengths = np.minimum(lengths[run_ids] - chunk_offsets, _MAX_WINDOWS_PER_CHUNK)
    return (
        starts[run_ids] + chunk_offsets,
        lengths,
        anchors[starts[run_ids]],
        anchor_repeats[run_ids],
    )


def _extract_spans(
    text: Ragged, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    data = text.values.tobytes()
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]


def _split_runs_into_chunks(
    window: int, batch: pa.Array, keys: pa.Array, runs: pa.Array
) -> dict:
    text = Ragged.of_bytes(batch)
    anchors = Ragged.of_lists(runs, "anchor")
    starts, lengths = text.locate(runs)
    return {
        "key": keys.take(anchors.owners()),
        "start": Ragged.of_lists(runs, "start").values,
        "length": lengths,
        "anchor": anchors.values,
        "copies": np.ones_like(lengths),
        "piece": _extract_spans(text, starts, lengths + window - 1),
    }


def _rechunk(window: int, width: int, batch: pa.Array, *origin: pa.Array) -> dict:
    """Split into finer chunks, deduplicating within the batch those from a shared passage."""
    text, (keys, parent_starts, copies) = Ragged.of_bytes(batch), origin
    starts, lengths, anchors, _ = _find_anchored_runs(text, window, width)
    row_ids = text.owner_of(starts)
    chunks = pa.array(
        _extract_spans(text, starts, lengths + window - 1)
    ).dictionary_encode()
    _, first_indices = np.unique(chunks.indices, return_index=True)
    return {
        "key": keys.take(row_ids[first_indices]),
        "start": (np.asarray(parent_starts)[row_ids] + starts - text.offsets[row_ids])[
            first_indices
        ],
        "length": lengths[first_indices],
        "anchor": anchors[first_indices],
        "copies": np.bincount(chunks.indices, np.asarray(copies)[row_ids]).astype(
            np.int64
        ),
        "piece": chunks.dictionary,
    }


def _split_hot_anchors(
    chunks: DataFrame, window: int, finer_widths: list[int], max_chunks_per_anchor: int
) -> DataFrame:
    """Deduplicate chunks and split anchors above ``max_chunks_per_anchor``, keeping all windows.

    Only a chunk with no duplicates can contain a unique window, so one location per chunk suffices.
    """
    location_aggs = F.min("key").alias("key"), F.min("start").alias("start")
    distinct = checkpoint_and_free_shuffles(
        chunks.groupBy("anchor", "piece").agg(
            *location_aggs, F.expr("sum(copies) copies")
        )
    )
    if not finer_widths:
        return distinct
    hot_anchors = stored(
        distinct.groupBy("anchor").count().where(f"count > {max_chunks_per_anchor}")
    )
    if not hot_anchors.count():
        return distinct
    width, *remaining_widths = finer_widths
    hot_chunks = distinct.join(hot_anchors, "anchor", "left_semi")
    hot_chunks = hot_chunks.select("piece", "key", "start", "copies").repartition(
        "key", "start"
    )
    rechunked = flat_map(
        hot_chunks, partial(_rechunk, window, width), f"{_CHUNKS_SCHEMA}, piece binary"
    )
    cold_chunks = distinct.join(hot_anchors, "anchor", "left_anti")
    return cold_chunks.unionByName(
        _split_hot_anchors(rechunked, window, remaining_widths, max_chunks_per_anchor)
    )


def _shard_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by anchor into small tables, never splitting an anchor across tables."""
    buffered, last_anchor = [], None
    for batch in batches:
        for offset in range(0, batch.num_rows, _CHUNKS_PER_SHARD):
            rows = batch.slice(offset, _CHUNKS_PER_SHARD)
            anchors = np.asarray(rows["anchor"])
            split_index = (
                np.searchsorted(anchors, last_anchor, "right") if buffered else 0
            )
            if buffered and split_index < len(anchors):
                yield pa.Table.from_batches([*buffered, rows.slice(0, split_index)])
                buffered, rows = [], rows.slice(split_index)
            buffered.append(rows)
            last_anchor = anchors[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _search_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur only once."""
    for shard in _shard_by_anchor(batches):
        chunks = Ragged.of_bytes(shard["piece"])
        starts, lengths = unique_windows(
            chunks, np.asarray(shard["copies"]), window
        ).true_runs()
        row_ids = chunks.owner_of(starts)
        starts = np.asarray(shard["start"])[row_ids] + starts - chunks.offsets[row_ids]
        runs = pa.table(
            {"key": shard["key"].take(row_ids), "start": starts, "length": lengths}
        )
        yield from runs.to_batches()


def _remove_repeated_spans(
    window: int, batch: pa.Array, suspect: pa.Array, cleared: pa.Array
) -> dict:
    text = Ragged.of_bytes(batch)
    suspect, cleared = (
        text.covered(*text.locate(runs)).values for runs in (suspect, cleared)
    )
    starts, lengths = text.holding(suspect & ~cleared).true_runs()
    removed = text.covered(starts, lengths + window - 1)

    starts, lengths = text.holding(~removed.values).true_runs()
    kept_spans = [[] for _ in range(text.rows)]
    for row, span in zip(text.owner_of(starts), _extract_spans(text, starts, lengths)):
        kept_spans[row].append(span)
    kept_bytes = [b"".join(parts) for parts in kept_spans]
    return {
        "n_bytes": text.lengths,
        "n_removed": text.lengths - [len(data) for data in kept_bytes],
        "removed_spans": removed.to_spans(),
        "kept_bytes": kept_bytes,
        "kept_text": [
            "".join(part.decode(errors="ignore") for part in row) for row in kept_spans
        ],
    }
