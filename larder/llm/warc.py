"""Read and write WARC archives, with support for segmented records and chunked HTTP bodies."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.parts import Batches
from larder.llm.rows import deduplicate_by_key
from larder.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from larder.operators.joins import lookup
from larder.session import run_in_parallel
from larder.storage import files
from larder.storage.scratch import materialize, stored_steps

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_RECORDS_PER_BATCH = 256

_RECORDS_SCHEMA = "file string, fields map<string, string>, block binary, fault string"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for WARC output. Each file holds at most about `records_per_file` * `segment_bytes` bytes."""

    revisit_bytes: int = 1000
    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    records_per_file: int = 8192

    def __post_init__(self):
        if (
            min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1
            or self.segment_bytes > 2**23
        ):
            raise ValueError("sizes must be positive, and a segment at most 8 MiB")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a record for each row (page_id, url, html) to `.warc.gz` files in a new folder.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest `page_id` is written as
    the response and the others as revisit records. Responses use chunked encoding and are split into continuation
    records if they exceed one segment. Each record is a separate gzip member; `WARC-Page-ID` identifies the page.

    Null HTML becomes an empty payload. A missing URL becomes `about:blank`; spaces and other unsafe URL characters are
    percent-encoded. Rows with a null `page_id` are dropped, the rest are deduplicated by `page_id`, and other columns
    are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = deduplicate_by_key(pages, "page_id").rows
    # Small pages use their page ID as the content key, so they are never treated as duplicates.
    content_hash = F.when(
        F.length("payload") >= layout.revisit_bytes, F.sha2("payload", 256)
    )
    pages = pages.withColumn(
        "content", F.coalesce(content_hash, F.col("page_id").cast("string"))
    )
    with stored_steps(spark) as steps:
        copy_counts = pages.groupBy("content").agg(
            F.max("page_id").alias("response"), F.count("*").alias("copies")
        )
        pages = lookup(
            pages,
            steps.store(copy_counts.filter("copies > 1").drop("copies")),
            ["content"],
        ).drop("content")
        members = pages.mapInArrow(
            partial(_build_gzip_members, layout, captured), "member binary"
        )
        # The text writer preserves raw bytes and commits files safely, but always appends a line separator.
        # A gzip member under 16 MiB ends with a zero byte, so strip that byte and use it as the separator.
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            folder, compression="none", lineSep="\0"
        )
    paths = [f"{folder}/{name}" for name in files.list_names(spark, folder)]
    run_in_parallel(
        spark,
        (
            partial(files.rename, spark, path, path.removesuffix(".txt") + ".warc.gz")
            for path in paths
        ),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC archives (at most 2 GB each) and return one row per logical record.

    The columns are `file`, `record_id`, `record_type`, `url`, `fields` (headers with lowercase names), `payload` and
    `fault`. Segments are reassembled across files, and only segmented records are shuffled. The payload is the
    de-chunked body for HTTP messages, null for revisit records, and the raw block for all other records.

    Invalid records have a null payload and a `fault` of `segments_incomplete`, `length_mismatch`, `bad_http_framing`
    or `digest_mismatch`. A corrupt file yields the records before the corruption, then one `damaged_archive` row.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented, segments = (
        archives.mapInArrow(partial(_parse_archives, segmented), _RECORDS_SCHEMA)
        for segmented in (False, True)
    )
    records = unsegmented.unionByName(reassemble_segments(segments)).select(
        "*",
        _get_header_field("WARC-Record-ID").alias("record_id"),
        _get_header_field("WARC-Type").alias("record_type"),
        F.btrim(_get_header_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
    )
    block = F.when(
        F.col("fault").isNull() & ~F.col("record_type").eqNullSafe("revisit"),
        F.col("block"),
    )
    is_http = F.lower(_get_header_field("Content-Type")).startswith("application/http")
    decoded = F.arrow_udf(_decode_blocks, "payload binary, fault string")(
        block, is_http, _get_header_field("WARC-Payload-Digest")
    )
    fault = F.coalesce("fault", "opened.fault").alias("fault")
    records = records.withColumn("opened", decoded)
    return records.select(
        "file", "record_id", "record_type", "url", "fields", "opened.payload", fault
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge (file, fields, block) segments into one row per origin record, using the first segment's file and fields.

    Segments must be numbered consecutively from 1 and add up to the total length declared by the last segment.
    Duplicate segments are ignored.
    """
    origin_id = F.coalesce(
        _get_header_field("WARC-Segment-Origin-ID"), _get_header_field("WARC-Record-ID")
    )
    segment_number = _get_header_field("WARC-Segment-Number").try_cast("int")
    records = segments.groupBy(origin_id.alias("origin")).agg(
        F.min_by(
            F.struct("file", "fields"), F.coalesce(segment_number, F.lit(2**31 - 1))
        ).alias("first"),
        F.array_sort(
            F.array_distinct(
                F.collect_list(F.struct(segment_number.alias("number"), "block"))
            )
        ).alias("segments"),
        F.max(_get_header_field("WARC-Segment-Total-Length").try_cast("long")).alias(
            "total"
        ),
    )
    block = F.array_join(F.col("segments.block").cast("array<string>"), "").cast(
        "binary"
    )
    is_complete = (
        F.col("segments.number") == F.sequence(F.lit(1), F.size("segments"))
    ) & F.col("total").isNotNull()
    fault = F.when(~is_complete, "segments_incomplete").when(
        F.length("block") != F.col("total"), "length_mismatch"
    )
    return records.withColumn("block", block).select(
        "first.file", "first.fields", "block", fault.alias("fault")
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return each page's `payload_bytes` and SHA-1 `payload_digest`, computed from the payload that was read.

    Revisit records inherit both values from the referenced response, whose page ID is given in `refers_to`. If that
    response is not in `records`, both are null and `fault` is `response_missing`.
    """
    pages = records.select(
        _get_header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce(_get_header_field("WARC-Refers-To"), "record_id").alias(
            "response_id"
        ),
        "fault",
    )
    pages = materialize(pages.filter(F.col("record_type").isin("response", "revisit")))
    responses, revisits = (
        pages.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = lookup(
        revisits.select("page_id", "record_type", "response_id"),
        originals,
        ["response_id"],
    )
    missing_response_fault = F.when(F.col("payload_bytes").isNull(), "response_missing")
    resolved = resolved.withColumn("fault", F.coalesce("fault", missing_response_fault))
    inventory = responses.unionByName(resolved, allowMissingColumns=True)
    return inventory.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def _get_header_field(name: str) -> Column:
    return F.col("fields")[name.lower()]


def _make_record_id(page_id: int, date: str, segment_number: int = 1) -> str:
    """Build a deterministic record ID, so a revisit can reference its response without looking up the record."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{page_id}/{segment_number}').urn}>"
    )


def _build_page_records(
    layout: ArchiveLayout,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    response: int | None,
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
    }
    origin_fields = common_fields | {
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if response not in (None, page_id):
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(response, date),
        }
        yield serialize_record(
            {"WARC-Type": "revisit", "WARC-Truncated": "length"}
            | origin_fields
            | revisit_fields,
            _HTTP_HEADER,
        )
        return

    block = _HTTP_HEADER + encode_chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, start=1):
        fields = {"WARC-Type": "response"} | origin_fields
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(page_id, date, segment_number),
            } | common_fields
            fields["WARC-Segment-Origin-ID"] = origin_fields["WARC-Record-ID"]
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = segment_number
        if segment_number == len(offsets) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _build_gzip_members(
    layout: ArchiveLayout, captured: datetime, batches: Batches
) -> Batches:
    """Compress each record into a gzip member, omitting the trailing zero byte that the text writer adds back."""
    date = captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            pages = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            records = (
                record
                for page in pages
                for record in _build_page_records(layout, date, **page)
            )
            members = [
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            ]
            if any(member[-1] for member in members):
                raise ValueError("a url is several megabytes long")
            yield pa.record_batch(
                {"member": pa.array([member[:-1] for member in members], pa.binary())}
            )


def _parse_archives(segmented: bool, batches: Batches) -> Batches:
    """Parse each archive and yield either its segmented or its unsegmented records, depending on `segmented`."""

    def iter_records(path: str, content: bytes) -> Iterator[tuple]:
        stream = io.BytesIO(content)
        try:
            for fields, block in parse_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            ):
                if ("warc-segment-number" in fields) == segmented:
                    yield path, list(fields.items()), block, None
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            if not segmented:
                yield path, [], None, "damaged_archive"

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for records in batched(
                iter_records(path.as_py(), content.as_py()), _RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, _RECORD_ARROW_TYPE)
                )


def _decode_blocks(
    blocks: pa.Array, http_flags: pa.Array, digests: pa.Array
) -> pa.Array:
    rows = zip(blocks, http_flags.to_pylist(), digests.to_pylist(), strict=True)
    decoded = (
        _decode_block(block.as_py(), is_http, digest) for block, is_http, digest in rows
    )
    return pa.array(
        decoded,
        pa.struct({"payload": pa.binary(), "fault": pa.string()}),
        size=len(blocks),
    )


def _decode_block(
    block: bytes | None, is_http: bool | None, digest: str | None
) -> tuple[bytes | None, str | None]:
    if block is None:
        return None, None
    try:
        payload = extract_http_payload(block) if is_http else block
    except ValueError:
        return None, "bad_http_framing"
    algorithm, _, expected = (digest or "").upper().partition(":")
    actual = hashlib.sha1(payload).digest()
    if algorithm == "SHA1" and expected not in (
        base64.b32encode(actual).decode(),
        actual.hex().upper(),
    ):
        return None, "digest_mismatch"
    return payload, None
