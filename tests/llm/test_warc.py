"""Tests that WARC archives round trip byte for byte and corruption is reported. All pages and corruption are synthetic."""

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.queries import archived_pages
from larder.llm.sql import ARCHIVED_PAGES_SQL
from larder.llm.warc import (
    ArchiveLayout,
    build_page_inventory,
    read_archives,
    write_archives,
)
from larder.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    serialize_record,
)
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import create_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"

EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (4, "http://example.com/ü", "é" * 500),
    (9, "http://example.com/copy", "é" * 500),
    (-7, "http://example.com/copy", "é" * 500),
    (5, "http://example.com/small", "x" * 999),
    (6, "http://example.com/small", "x" * 999),
    (2**62, "http://example.com/long", generate_text(random.Random(1), 100_000)),
]


def build_segment_record(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}-{number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    if number == 1:
        fields = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    last_segment_fields = (
        {} if total_length is None else {"WARC-Segment-Total-Length": total_length}
    )
    return serialize_record(
        fields | {"WARC-Segment-Number": number} | last_segment_fields, block
    )


@settings(database=None, deadline=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(CHUNKED_HEADER + encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_skips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_HEADER
            + b"A;x=1\r\n0123456789\r\n1\r\n!\r\n000\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789!"
    )
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked\r\n")
        == b"Transfer-Encoding: chunked\r\n"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nab", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n", b"f" * 40 + b"\r\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError, match="chunks"):
        extract_http_payload(CHUNKED_HEADER + body)


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[-1],
        (None, "http://example.com", "no id"),
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content", "3 AS response"
    )
    layout = ArchiveLayout(segment_bytes=700, chunk_bytes=97, records_per_file=100)
    write_archives(pages_df, str(tmp_path / "out"), CAPTURE_TIME, layout)

    records_df = read_archives(spark, str(tmp_path / "out"))
    expected = [
        (key, None if key in (4, -7) else (html or "").encode(), None)
        for key, _, html in EDGE_CASE_PAGES
    ]
    assert to_multiset(
        records_df.selectExpr("bigint(fields['warc-page-id'])", "payload", "fault")
    ) == to_multiset(expected)

    archive_paths = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archive_paths) > 5
    for remaining in (path.read_bytes() for path in archive_paths):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\nWARC-Type: ")
                and record.endswith(b"\r\n\r\n")
            )


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    response_fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    valid_segments = [
        build_segment_record(
            "whole", number, b"%d," % number, 24 if number == 11 else None
        )
        for number in range(1, 12)
    ]
    records = [
        *valid_segments[:4:-1],
        valid_segments[7],
        *(
            build_segment_record("gap", 1, b"a"),
            build_segment_record("gap", 3, b"c", 2),
        ),
        *(
            build_segment_record("endless", 1, b"a"),
            build_segment_record("endless", 2, b"b"),
        ),
        *(
            build_segment_record("short", 1, b"a"),
            build_segment_record("short", 2, b"b", 3),
        ),
        build_segment_record("headless", 2, b"b", 1),
        serialize_record(
            response_fields | {"WARC-Record-ID": "unframed"},
            CHUNKED_HEADER + b"5\r\nab",
        ),
        serialize_record(
            {"WARC-Record-ID": "altered", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"x",
        ),
        serialize_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gone",
            },
            b"",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[:5]))
        + gzip.compress(valid_segments[0])[:30]
    )
    records_df = read_archives(spark, str(tmp_path))
    assert {
        row.record_id: row.fault or row.payload for row in records_df.collect()
    } == {
        "whole": b"1,2,3,4,5,6,7,8,9,10,11,",
        "gap": "segments_incomplete",
        "endless": "segments_incomplete",
        "short": "length_mismatch",
        "headless-2": "segments_incomplete",
        "unframed": "bad_http_framing",
        "altered": "digest_mismatch",
        "orphan": None,
        None: "damaged_archive",
    }
    assert to_multiset(build_page_inventory(records_df).select("fault")) == to_multiset(
        [("bad_http_framing",), ("response_missing",)]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_query_matches_reference_sql_on_edge_case_pages(
    spark, tmp_path, without_broadcasts, rows
):
    create_df(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        archived_pages(spark, sample_tables), ARCHIVED_PAGES_SQL, sample_tables
    )
