"""Parsing and serialization of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import re
from collections.abc import Iterator
from typing import BinaryIO

Headers = dict[str, str]

_MAX_LINE_BYTES = 1 << 20
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


class MalformedRecordError(Exception):
    """Raised for invalid WARC or HTTP data. The message describes the problem."""


def build_http_headers(chunked: bool, length: int) -> bytes:
    framing = "Transfer-Encoding: chunked" if chunked else f"Content-Length: {length}"
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", framing]
    return "\r\n".join([*lines, "", ""]).encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    header_end = _HEAD_END.search(message)
    if header_end is None:
        raise MalformedRecordError("no HTTP header")
    if not _CHUNKED.search(message, 0, header_end.end()):
        return message[header_end.end() :]
    chunks, delimiter = [], header_end
    while delimiter and (size_match := _CHUNK_SIZE.match(message, delimiter.end())):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        end = min(size_match.end() + length, len(message))
        chunks.append(message[size_match.end() : end])
        delimiter = _LINE_END.match(message, end)
    raise MalformedRecordError("bad chunk framing")


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and percent-encoding control characters."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", field) for field in fields
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Lazily yield ``(headers, block)`` for each record. Header names are lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no WARC record")
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not (length.isdecimal() and len(length) <= 10):
            raise MalformedRecordError("no record length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise MalformedRecordError("truncated record")
        yield headers, block


def _parse_headers(stream: BinaryIO) -> Headers:
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def join_segments(
    segments: list[tuple[int | None, bytes]], total_length: int | None
) -> bytes:
    """Reassemble a segmented record's block from ordered ``(segment number, block)`` pairs."""
    segment_numbers = [number for number, _ in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        raise MalformedRecordError("conflicting segments")
    if total_length is None or segment_numbers != list(range(1, len(segments) + 1)):
        raise MalformedRecordError("missing segment")
    block = b"".join(part for _, part in segments)
    if len(block) != total_length:
        raise MalformedRecordError("wrong total length")
    return block
