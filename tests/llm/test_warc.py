"""Tests for WARC I/O. All pages, URLs and deliberately corrupt archives here are synthetic."""

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, with_extra_columns, generate_text, read
from tillwise.errors import StorageError
from tillwise.llm.frames import stored
from tillwise.llm.queries import archived_pages
from tillwise.llm.warc_format import (
    MalformedRecordError,
    build_http_headers,
    extract_http_payload,
    encode_chunked,
)
from tillwise.llm.warc_reader import read_warc, resolve_revisits
from tillwise.llm.warc_writer import WarcLayout, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_MESSAGE = (
    CHUNKED_HEADERS + b"5;note=x\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: y\r\n\r\n"
)


def record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    headers = (
        f"WARC-Record-ID: <{record_id}>",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    return record("response", block, *headers, *fields)


def build_segments(record_id: str, total: int = len(CHUNKED_MESSAGE)) -> list[bytes]:
    """Split ``CHUNKED_MESSAGE`` into three segments, breaking inside a chunk and a size line."""
    origin_header = f"WARC-Segment-Origin-ID: <{record_id}>"
    number_header = "WARC-Segment-Number: {}".format
    length_header = f"WARC-Segment-Total-Length: {total}"
    return [
        response(record_id, CHUNKED_MESSAGE[:59], number_header(1)),
        record("continuation", CHUNKED_MESSAGE[59:65], origin_header, number_header(2)),
        record(
            "continuation",
            CHUNKED_MESSAGE[65:],
            origin_header,
            number_header(3),
            length_header,
        ),
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert (
        extract_http_payload(
            build_http_headers(True, 0) + encode_chunked(payload, chunk_size)
        )
        == payload
    )
    assert (
        extract_http_payload(build_http_headers(False, len(payload)) + payload)
        == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhel", b"2\r\nabc\r\n0\r\n\r\n", b"f" * 30 + b"\r\n"]
)
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_sample_pages_round_trip(spark, corpus_dir):
    actual = collect_by_id(archived_pages(spark, corpus_dir), "page_id")
    pages = read(corpus_dir, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        payload = page["html"].encode()
        row = actual[page["page_id"]]
        assert (*row[1:3], row.fault) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            None,
        )


@pytest.mark.parametrize(
    "layout", [WarcLayout(), WarcLayout(segment_bytes=150, chunk_bytes=7)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, layout):
    at_limit = "é" * 50
    with_delimiters = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00"
    texts = {
        7: at_limit,
        3: at_limit,
        9: at_limit,
        None: at_limit,
        1: "x" * 99,
        2: "x" * 99,
    }
    texts |= {4: None, 5: "", 6: with_delimiters, 8: generate_text(0, 20_000)}
    rows = [
        (page_id, f"https://example.org/{page_id}" if page_id else None, html)
        for page_id, html in texts.items()
    ]
    rows += rows[:2]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "digest", "payload", "original"
    )
    manifest_df = write_warc(pages_df, f"{tmp_path}/out", layout)
    assert sum(file.pages for file in manifest_df.collect()) == len(rows)

    actual = resolve_revisits(stored(read_warc(spark, f"{tmp_path}/out")), "payload")
    actual = actual.select(
        "page_id", "url", "payload", "record_type", "refers_to", "fault"
    ).collect()
    revisits = {7: ("revisit", 3), 9: ("revisit", 3)}
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            *revisits.get(page_id, ("response", None)),
            None,
        )
        for page_id, url, html in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    raw = b"".join(
        gzip.decompress(f.read_bytes()) for f in (tmp_path / "out").glob("*.warc.gz")
    )
    assert (b"WARC-Type: continuation" in raw) == (layout.segment_bytes == 150)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete = build_segments("whole")
    missing_middle = build_segments("gap")
    wrong_length = build_segments("short", total=5)
    missing_first = build_segments("headless")
    conflicting = build_segments("torn")
    conflicting.append(conflicting[1].replace(CHUNKED_MESSAGE[59:65], b"??????"))
    unsegmented = [
        record("warcinfo", b"software: none"),
        response("forged", CHUNKED_MESSAGE, "WARC-Payload-Digest: sha1:AAAA"),
        record("revisit", b"", "WARC-Record-ID: <orphan>", "WARC-Refers-To: <absent>"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [complete[2], complete[1], missing_middle[0], *wrong_length, *unsegmented]
        )
    )
    (tmp_path / "b.gz").write_bytes(
        gzip.compress(b"".join([*complete[:2], missing_middle[2], *missing_first[1:]]))
    )
    (tmp_path / "c.warc").write_bytes(
        b"".join([*conflicting, response("cut", CHUNKED_MESSAGE)[:-20]])
    )

    actual = resolve_revisits(
        stored(read_warc(spark, str(tmp_path))), "payload"
    ).collect()
    assert len(actual) == 8
    assert {
        row.record_id: row.payload or row.fault.split(" in ")[0] for row in actual
    } == {
        "<whole>": b"hello, archive!",
        "<gap>": "missing segment",
        "<headless>": "missing segment",
        "<short>": "wrong total length",
        "<torn>": "conflicting segments",
        "<forged>": "wrong payload digest",
        "<orphan>": "missing original",
        None: "truncated record",
    }


def test_segments_without_origin_are_reported_individually(spark, tmp_path):
    orphan_segments = (
        record(
            "continuation",
            b"lost",
            f"WARC-Record-ID: <{record_id}>",
            "WARC-Segment-Number: 2",
        )
        for record_id in "abc"
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join([*orphan_segments, *build_segments("whole")])
    )
    actual = read_warc(spark, str(tmp_path)).collect()
    assert sorted((row.record_id, row.fault) for row in actual) == [
        *((f"<{record_id}>", "segment without origin") for record_id in "abc"),
        ("<whole>", None),
    ]


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert write_warc(empty_df, f"{tmp_path}/out").count() == 0
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(StorageError):
        write_warc(empty_df, f"{tmp_path}/out")
