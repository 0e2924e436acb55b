"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 2**24
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block into a WARC record."""
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    return b"".join(
        [b"WARC/1.1\r\n", header.encode(), _LINE_END, block, _LINE_END, _LINE_END]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and block. Raises ValueError on corrupt input.

    Blocks are read by their Content-Length, so they may contain arbitrary bytes, including other WARC records.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.strip().lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
            raise ValueError("a record is cut short")
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, de-chunked if necessary. Raises ValueError if the framing is malformed."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise ValueError("the head of an HTTP message does not end")
    position = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        end_match = size <= len(message) and _CHUNK_END_PATTERN.match(
            message, size_match.end() + size
        )
        if not end_match:
            break
        chunks.append(message[size_match.end() : end_match.start()])
        position = end_match.end()
    raise ValueError("the chunks of an HTTP message do not end")
