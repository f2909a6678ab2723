"""Read records from CSV files of any size, using each file's own header for its column layout.

Spark's CSV reader applies one header to all files and cannot split a file in multiline mode,
because a task that starts mid-file cannot tell whether it is inside a quoted field. This module
reads files as plain text lines in Spark's usual blocks (input splits). For multi-block files, a
first pass computes each block's final quote state for both possible initial states, which
determines the actual initial state of every block. Only records that cross a block boundary are
shuffled.
"""

import csv
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.arrays import Batches, to_numpy
from tillwise.operators.columns import normalize_header
from tillwise.sources.files import scan_split_files

OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTE_PATTERN}\z'
)

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "width": pa.int32(),
        "places": pa.list_(pa.int32()),
        "value": pa.string(),
    }
)

# (file path hash, byte offset of the block in the file)
BlockId = tuple[int, int]

# Builds a record batch from a file's path, its header and an array of raw records.
RecordBatchBuilder = Callable[[str, str, pa.Array], pa.RecordBatch]


def assemble_raw_records(
    lines: DataFrame, depth: int, columns: Sequence[str], max_tasks: int
) -> DataFrame:
    """Assemble text lines into raw CSV records, scanning with at most ``max_tasks`` tasks.

    ``value`` is the record text and ``file_name`` is the file path without its first ``depth``
    components. ``width`` is the number of fields in the header (the file's first line), and
    ``places`` holds the header index of each of ``columns``, or null if it is missing. Every file
    with a header also produces one row with a null ``value``.
    """
    entered_inside, headers = set(), {}
    if (split_scan := scan_split_files(lines)) is not None:
        split_lines = _annotate_lines(split_scan).where("split").coalesce(max_tasks)
        entered_inside, headers = _collect_block_metadata(split_lines)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    build_batch = partial(_build_record_batch, depth, columns)
    extract_complete = partial(
        _extract_complete_records, entered_inside, headers, build_batch
    )
    records = (
        _annotate_lines(lines).coalesce(max_tasks).mapInArrow(extract_complete, schema)
    )
    if not entered_inside:
        return records
    cross_block_records = _merge_cross_block_records(split_lines, entered_inside)
    return records.union(
        cross_block_records.mapInArrow(
            partial(_rows_to_record_batches, headers, build_batch), schema
        )
    )


def _annotate_lines(lines: DataFrame) -> DataFrame:
    """Annotate each line with its block and its final quote state for both initial states."""
    has_quote = """contains(value, '"')"""
    return lines.selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length < _metadata.file_size AS split",
        "_metadata.file_path AS path",
        "make_valid_utf8(value) AS value",
        f"{has_quote} AND value RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS from_outside",
        f"""NOT {has_quote} OR concat('"', value) RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS from_inside""",
    )


def _group_by_block(batches: Batches) -> Iterator[tuple[BlockId, Batches]]:
    def slice_by_block() -> Iterator[tuple[BlockId, pa.RecordBatch]]:
        for batch in batches:
            block_ids = np.column_stack([batch["file"], batch["block"]])
            boundaries = (
                np.flatnonzero((block_ids[1:] != block_ids[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(block_ids)]):
                yield tuple(block_ids[start].tolist()), batch[start:end]

    return (
        (block, map(itemgetter(1), group))
        for block, group in groupby(slice_by_block(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field."""
    end_states = [
        to_numpy(lines[name], bool) for name in ("from_outside", "from_inside")
    ]
    transition_indices = np.flatnonzero(end_states[0] | ~end_states[1])
    states = [starts_in_quotes]
    for index in transition_indices:
        states.append(bool(end_states[states[-1]][index]))
    return np.repeat(
        states, np.diff(transition_indices, prepend=0, append=lines.num_rows)
    )


def _split_header(
    block: BlockId, block_batches: Batches
) -> tuple[pa.RecordBatch | None, Batches]:
    """Return the header line (None unless this is the file's first block) and the other lines."""
    if block[1] > 0:
        return None, block_batches
    first_batch = next(block_batches)

    def iter_data_batches() -> Batches:
        if first_batch.num_rows > 1:
            yield first_batch[1:]
        yield from block_batches

    return first_batch[:1], iter_data_batches()


def _summarize_blocks(batches: Batches) -> Batches:
    for block, block_batches in _group_by_block(batches):
        header, block_batches = _split_header(block, block_batches)
        end_states = [False, True]
        for lines in block_batches:
            end_states = [
                bool(_compute_quote_states(lines, state)[-1]) for state in end_states
            ]
        header_text = header["value"] if header else pa.nulls(1, pa.string())
        yield pa.record_batch(
            {"block": [block], "endings": [end_states], "header": header_text}
        )


def _collect_block_metadata(lines: DataFrame) -> tuple[set[BlockId], dict[int, str]]:
    """Return the blocks that start inside quotes and each file's header.

    Only one small summary row per block is collected to the driver.
    """
    schema = "block array<long>, endings array<boolean>, header string"
    summaries = (
        lines.drop("path", "split").mapInArrow(_summarize_blocks, schema).collect()
    )
    entered_inside = set()
    quote_state_by_file = {}
    headers = {}
    for (file_id, offset), end_states, header in sorted(summaries, key=itemgetter(0)):
        headers.setdefault(file_id, header)
        if in_quotes := quote_state_by_file.get(file_id, False):
            entered_inside.add((file_id, offset))
        quote_state_by_file[file_id] = end_states[in_quotes]
    return entered_inside, headers


def _join_record_lines(
    block_batches: Batches, in_quotes: bool
) -> Iterator[tuple[str, pa.Array, bool, bool]]:
    """Join a block's lines into records, yielding ``(path, texts, is_continuation, is_unterminated)``.

    The two flags mark fragments that are missing their start and their end, respectively.
    """
    pending_lines = pa.array([], pa.string())
    is_continuation = in_quotes
    for lines in block_batches:
        path = lines["path"][0].as_py()
        ends_in_quotes = _compute_quote_states(lines, in_quotes)
        offsets = np.append(0, len(pending_lines) + np.flatnonzero(~ends_in_quotes) + 1)
        values = pa.concat_arrays([pending_lines, lines["value"]])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, values), "\n")
        pending_lines = values[offsets[-1] :]
        in_quotes = bool(ends_in_quotes[-1])
        if is_continuation and len(texts):
            yield path, texts[:1], True, False
            texts, is_continuation = texts[1:], False
        if len(texts):
            yield path, texts, False, False
    if len(pending_lines):
        yield path, pa.array(
            ["\n".join(pending_lines.to_pylist())]
        ), is_continuation, True


def parse_header(header: str) -> list[str]:
    """Parse a CSV header line into normalised column names."""
    return [
        normalize_header(field)
        for field in next(csv.reader([header.replace("\r", " ")]))
    ]


def _build_record_batch(
    depth: int, columns: Sequence[str], path: str, header: str, texts: pa.Array
) -> pa.RecordBatch:
    file_name = re.split("/+", path, maxsplit=depth)[-1]
    header_names = parse_header(header)
    column_indices = [
        header_names.index(column) if column in header_names else None
        for column in columns
    ]
    typed_metadata = zip(
        [file_name, len(header_names), column_indices], _RECORD_SCHEMA.types
    )
    metadata_columns = [
        pa.repeat(pa.scalar(value, data_type), len(texts))
        for value, data_type in typed_metadata
    ]
    return pa.record_batch([*metadata_columns, texts], schema=_RECORD_SCHEMA)


def _has_next_block(block: BlockId, entered_inside: set[BlockId]) -> bool:
    """Return whether the file has more lines. Only valid for a block that ends inside quotes."""
    return any(
        file_id == block[0] and offset > block[1] for file_id, offset in entered_inside
    )


def _extract_complete_records(
    entered_inside: set[BlockId],
    headers: dict[int, str],
    lay_out: RecordBatchBuilder,
    batches: Batches,
) -> Batches:
    for block, block_batches in _group_by_block(batches):
        header_row, block_batches = _split_header(block, block_batches)
        header = header_row["value"][0].as_py() if header_row else headers[block[0]]
        if header_row:
            null_value = pa.nulls(1, pa.string())
            yield lay_out(header_row["path"][0].as_py(), header, null_value)
        for path, texts, is_continuation, is_unterminated in _join_record_lines(
            block_batches, block in entered_inside
        ):
            if not (
                is_continuation
                or is_unterminated
                and _has_next_block(block, entered_inside)
            ):
                yield lay_out(path, header, texts)


def _extract_fragments(entered_inside: set[BlockId], batches: Batches) -> Batches:
    column_names = ["file", "block", "path", "continues", "value"]
    for block, block_batches in _group_by_block(batches):
        _, block_batches = _split_header(block, block_batches)
        for path, texts, is_continuation, is_unterminated in _join_record_lines(
            block_batches, block in entered_inside
        ):
            if (
                is_continuation
                or is_unterminated
                and _has_next_block(block, entered_inside)
            ):
                yield pa.record_batch(
                    [[block[0]], [block[1]], [path], [is_continuation], texts],
                    column_names,
                )


def _merge_cross_block_records(
    lines: DataFrame, entered_inside: set[BlockId]
) -> DataFrame:
    """Reassemble each file's cross-block records from their fragments (at most two per block)."""
    schema = "file long, block long, path string, continues boolean, value string"
    fragments = lines.mapInArrow(partial(_extract_fragments, entered_inside), schema)
    record_id_sql = (
        "count_if(NOT continues) OVER (PARTITION BY file ORDER BY block, NOT continues)"
    )
    concat_sql = r"array_join(sort_array(collect_list(struct(block, value))).value, '\n') AS value"
    numbered_fragments = fragments.withColumn("record", F.expr(record_id_sql))
    return numbered_fragments.groupBy("file", "path", "record").agg(F.expr(concat_sql))


def _rows_to_record_batches(
    headers: dict[int, str], lay_out: RecordBatchBuilder, batches: Batches
) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            texts = pa.array([row["value"]])
            yield lay_out(row["path"], headers[row["file"]], texts)
