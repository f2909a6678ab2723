"""Read WARC files and reassemble segmented records, including those that span files."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.llm.frames import join_lookup, stored
from tillwise.llm.warc_format import (
    MalformedRecordError,
    Headers,
    extract_http_payload,
    join_segments,
    parse_records,
)
from tillwise.sources import files

# Maps each capture metadata column to its source WARC header.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_METADATA_SCHEMA = ", ".join(f"{name} string" for name in _HEADER_COLUMNS)
_CAPTURE_SCHEMA = f"{_METADATA_SCHEMA}, payload binary, fault string"
_SEGMENT_SCHEMA = f"origin string, number long, total long, head struct<{_METADATA_SCHEMA}>, block binary"

_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files into one row per response, resource or revisit.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured``, ``content_type``,
    ``stated_digest``, ``refers_to_record``, ``payload`` and ``fault``. A revisit has no payload of
    its own; see ``resolve_revisits``.

    Each task streams one file at a time. Unsegmented records are decoded map-side. Only segments
    are shuffled: they are grouped by origin, ordered by number and validated against the total
    length. HTTP chunked encoding is then removed and the declared payload digest is verified.

    Nothing is dropped silently: a record that fails validation has a ``fault`` and a null payload,
    and a truncated file yields the records read so far plus one row with only a fault. Segments
    without an origin id are reported individually and never grouped. Duplicate records are
    preserved. An empty folder returns no rows.
    """
    paths = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    unsegmented = _flat_map_rows(
        paths, _read_unsegmented_captures, _CAPTURE_SCHEMA, "payload"
    )
    segments = _flat_map_rows(paths, _read_segments, _SEGMENT_SCHEMA, "block")
    segment_counts = segments.groupBy(*segments.columns).count()
    grouped = segment_counts.groupBy("origin").agg(
        F.expr(
            "collect_list(struct(head, count)) FILTER (WHERE head IS NOT NULL) AS heads"
        ),
        F.expr(
            "array_distinct(sort_array(collect_list(struct(number, block)))) AS blocks"
        ),
        F.max("total").alias("total"),
    )
    captures = unsegmented.unionByName(
        _flat_map_rows(grouped, _reassemble_captures, _CAPTURE_SCHEMA, "payload")
    )
    column_types = {"page_id": "long", "captured": "timestamp"}
    return captures.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` and the page id (as ``refers_to``) from each revisit's original response.

    A revisit whose original is missing gets a fault. ``captures`` is scanned several times, so
    materialize it first, keeping only the parts of the payload that are needed.
    """
    referenced_ids = captures.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    valid_captures = captures.where("record_type != 'revisit' AND fault IS NULL")
    original_fields = F.struct(F.col("page_id").alias("refers_to"), *columns)
    originals = valid_captures.join(referenced_ids, "record_id", "left_semi").groupBy(
        "record_id"
    )
    originals = stored(originals.agg(F.min(original_fields).alias("refers_to")))
    joined = join_lookup(
        captures, originals, {"record_id": F.coalesce("refers_to_record", "record_id")}
    )

    is_revisit = F.col("record_type") == "revisit"
    original = F.col("refers_to")
    unresolved_fault = F.when(is_revisit & original.isNull(), "missing original")
    return joined.withColumns(
        {
            name: F.when(is_revisit, original[name]).otherwise(F.col(name))
            for name in columns
        }
        | {"refers_to": F.when(is_revisit, original["refers_to"])}
        | {"fault": F.coalesce("fault", unresolved_fault)}
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str, binary_col: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, bounding output batches by the size of ``binary_col``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(**row):
                buffer.append(result)
                buffered_bytes += 512 + len(result.get(binary_col) or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _read_file_records(path: str) -> Iterator[tuple[Headers, bytes]]:
    filesystem, file_path = files.resolve_executor_path(path)
    with filesystem.open_input_stream(file_path, compression=None) as source:
        stream = io.BufferedReader(source, 1 << 20)
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from parse_records(gzip.open(stream) if is_gzipped else stream)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise MalformedRecordError("bad compression") from error


def _extract_metadata(headers: Headers) -> dict:
    return {column: headers.get(header) for column, header in _HEADER_COLUMNS.items()}


def _is_first_segment(headers: Headers) -> bool:
    return headers.get("warc-type") != "continuation"


def _get_origin_id(headers: Headers) -> str | None:
    return headers.get(
        "warc-record-id" if _is_first_segment(headers) else "warc-segment-origin-id"
    )


def _read_unsegmented_captures(path: str) -> Iterator[dict]:
    try:
        for headers, block in _read_file_records(path):
            if "warc-segment-number" not in headers:
                if headers.get("warc-type") in ("response", "resource", "revisit"):
                    yield _parse_capture(_extract_metadata(headers), block)
            elif not _get_origin_id(headers):
                yield _extract_metadata(headers) | {"fault": "segment without origin"}
    except MalformedRecordError as error:
        yield {"fault": f"{error} in {path}"}


def _parse_int(text: str) -> int | None:
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _read_segments(path: str) -> Iterator[dict]:
    """Yield segments up to the first parse error, which ``_read_unsegmented_captures`` reports."""
    try:
        for headers, block in _read_file_records(path):
            if "warc-segment-number" in headers and (origin := _get_origin_id(headers)):
                yield {
                    "origin": origin,
                    "number": _parse_int(headers["warc-segment-number"]),
                    "total": _parse_int(headers.get("warc-segment-total-length", "")),
                    "head": (
                        _extract_metadata(headers)
                        if _is_first_segment(headers)
                        else None
                    ),
                    "block": block,
                }
    except MalformedRecordError:
        return


def _reassemble_captures(
    origin: str, heads: list, blocks: list, total: int | None
) -> Iterator[dict]:
    for first_segment in heads or [{"head": {"record_id": origin}, "count": 1}]:
        try:
            block = join_segments(
                [(segment["number"], segment["block"]) for segment in blocks], total
            )
            capture = _parse_capture(first_segment["head"], block)
        except MalformedRecordError as error:
            capture = first_segment["head"] | {"fault": str(error)}
        for _ in range(first_segment["count"]):
            yield capture


def _parse_capture(metadata: dict, block: bytes) -> dict:
    if metadata.get("record_type") == "revisit":
        return metadata
    is_http = (
        (metadata.get("content_type") or "").lower().startswith("application/http")
    )
    try:
        payload = extract_http_payload(block) if is_http else block
        _verify_digest(payload, metadata.get("stated_digest") or "")
    except MalformedRecordError as error:
        return metadata | {"fault": str(error)}
    return metadata | {"payload": payload}


def _verify_digest(payload: bytes, expected_digest: str) -> None:
    """Verify the payload against a hex or base32 digest. Unknown algorithms are skipped."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in encodings:
            raise MalformedRecordError("wrong payload digest")
