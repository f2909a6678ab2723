"""Write pages to WARC files, deduplicating payloads and segmenting large records."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import StorageError
from tillwise.llm.frames import (
    join_lookup,
    checkpoint_and_free_shuffles,
    stored,
    utf8_bytes,
)
from tillwise.llm.warc_format import (
    build_http_headers,
    encode_chunked,
    serialize_record,
)
from tillwise.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcLayout:
    """Size settings in bytes. HTTP chunked encoding is only used if ``chunk_bytes`` is set."""

    segment_bytes: int = 16 << 20
    chunk_bytes: int | None = None
    min_revisit_bytes: int = 100


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new, shared folder.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the rest as revisits. A response larger than ``segment_bytes``
    is split across continuation records. The page id is stored in a ``Page-ID`` header. Returns
    the ``path`` and page count (``pages``) of each file.

    Each task writes one ``.warc.gz`` with a gzip member per record. It writes to a hidden temporary
    file and renames it on completion, so task retries do not create duplicates.

    Null html becomes an empty payload, and a null id or URL omits that header; a page without an
    id is always a response. Duplicate rows are written as identical records. Empty input produces
    an empty folder.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise StorageError(f"{folder} exists already")
    files.make_folder(spark, folder)
    output_uri = files.qualify_path(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch))
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        filesystem, root = files.resolve_executor_folder(output_uri)
        filename = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{root}/.{filename}.{task.taskAttemptId()}"
        page_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            for page in chain([first_row], rows):
                for record in _serialize_page_records(page, layout, warc_date):
                    sink.write(gzip.compress(record, compresslevel=1, mtime=0))
                page_count += 1
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{filename}"], "pages": [page_count]}
        )

    prepared = _with_revisit_targets(pages, layout.min_revisit_bytes)
    return checkpoint_and_free_shuffles(
        prepared.mapInArrow(write_partition, "path string, pages long")
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page to revisit. Only digests are grouped, never payloads."""
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    digests = stored(
        payloads.where(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = stored(id_ranges.where("original < last").drop("last"))
    revisits = stored(
        digests.join(originals, "digest").where("page_id > original").distinct()
    )
    return join_lookup(
        payloads, revisits, {key: F.col(key) for key in ("page_id", "digest")}
    )


def _rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, batch.num_rows, chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{segment}').urn}>"


def _serialize_page_records(
    page: dict, layout: WarcLayout, warc_date: str
) -> Iterator[bytes]:
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["payload"]
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": page["url"]}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        **common_headers,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    block = build_http_headers(bool(layout.chunk_bytes), len(payload))
    if page["original"] is not None:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], digest),
        }
        yield serialize_record(headers | revisit_headers, block)
        return

    block += (
        encode_chunked(payload, layout.chunk_bytes) if layout.chunk_bytes else payload
    )
    segment_size = layout.segment_bytes
    segment_headers = {"WARC-Segment-Number": 1} if len(block) > segment_size else {}
    yield serialize_record(headers | segment_headers, block[:segment_size])
    for number, start in enumerate(
        range(segment_size, len(block), segment_size), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, digest, number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_headers, block[start : start + segment_size]
        )
