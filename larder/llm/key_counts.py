"""Annotate every occurrence of a hashed key with that key's corpus-wide count.

A corpus has about as many word windows as words, so one Spark row per window would be several times the size of
the corpus. Instead, keys are packed into binary messages and exchanged in two shuffles:

1. Each slice of documents pre-aggregates its keys and sends each distinct key once, in a request to the key's bucket.
2. Each bucket sums the counts and responds to the requests that contain a key with a total count above 1.
3. Responses are grouped with the slice's receipt, the serialized state that maps occurrences to requested keys.

Spark routes all messages. Bucket size is fixed, so a larger corpus has more buckets and fewer keys per message.
Even a hot key reaches its bucket only once per slice.
"""

import io
from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    to_binary_array,
    compute_partition_count,
    from_binary_array,
    map_parts,
    concat_ranges,
    sum_runs,
)
from larder.llm.rows import UniqueRows
from larder.llm.words import SLICE_BYTES, slices
from larder.operators.sizing import is_shuffled
from larder.storage.scratch import IntermediateTables

# Each bucket is sized for the keys from this many slices' worth of text.
_SLICES_PER_BUCKET = 3

_MAX_COUNT = 2**32 - 1

# `start` is the offset of a message's first key among all keys from its sender. A receipt message has only the
# `receipt` payload and stays in its sender's partition.
_MESSAGES_SCHEMA = (
    "part int, sender long, start long, keys binary, counts binary, receipt binary"
)


@dataclass(frozen=True)
class SliceKeys:
    """The keys that occur in a slice of documents.

    `values` are 64-bit hashes. `routes` are hashes of the same items and determine the bucket; if they are
    independent of `values`, they effectively widen the keys by log2(bucket count) bits. `facts` holds metadata
    arrays that are passed through to the caller with the counts.
    """

    values: np.ndarray
    routes: np.ndarray
    facts: dict[str, np.ndarray]


@dataclass(frozen=True)
class KeyCounts:
    """The corpus-wide count for each key occurrence in a slice and, optionally, the key if its count is at least 2."""

    counts: np.ndarray
    values: np.ndarray | None
    facts: dict[str, np.ndarray]


KeyExtractor = Callable[[pa.RecordBatch], SliceKeys]
SliceFinalizer = Callable[[KeyCounts], pa.RecordBatch]


def count_keys(
    steps: IntermediateTables,
    texts: UniqueRows,
    extract_keys: KeyExtractor,
    finalize: SliceFinalizer,
    schema: str,
    with_values: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call `extract_keys` on each slice of `texts`, count the keys globally, then call `finalize` for each slice."""
    parallelism = texts.rows.sparkSession.sparkContext.defaultParallelism
    buckets = compute_partition_count(
        texts.size, _SLICES_PER_BUCKET * slice_bytes, at_least=parallelism
    )
    # A retried task must emit identical requests, or its receipts would not match the responses to its first attempt.
    ordered_df = (
        texts.rows.sortWithinPartitions("doc_id")
        if is_shuffled(texts.rows)
        else texts.rows
    )
    requests = ordered_df.mapInArrow(
        partial(_emit_count_requests, extract_keys, buckets, slice_bytes),
        _MESSAGES_SCHEMA,
    )
    # Once the responses are materialized, the much larger requests are removed from disk and never recomputed.
    responses = steps.store(
        map_parts(
            requests,
            buckets,
            partial(_answer_count_requests, with_values),
            _MESSAGES_SCHEMA,
        )
    )
    routed_responses = responses.withColumn("part", F.pmod("sender", F.lit(buckets)))
    return map_parts(
        routed_responses,
        buckets,
        partial(_finalize_slices, finalize, with_values),
        schema,
    )


def _emit_count_requests(
    extract_keys: KeyExtractor, buckets: int, slice_bytes: int, batches: Batches
) -> Batches:
    for documents in slices(batches, slice_bytes):
        slice_id = (
            xxhash.xxh3_64_intdigest(documents["doc_id"].to_numpy().tobytes()) >> 1
        )
        yield from _send(slice_id, extract_keys(documents), buckets)


def _answer_count_requests(with_values: bool, bucket: int, batches: Batches) -> Batches:
    requests = yield from _split_off_receipts(batches)
    values, counts, metadata = _unpack_messages(requests)
    yield _build_responses(
        bucket,
        KeyCounts(
            _sum_counts_by_key(values, counts),
            values if with_values else None,
            metadata,
        ),
    )


def _finalize_slices(
    finalize: SliceFinalizer, with_values: bool, _part: int, batches: Batches
) -> Batches:
    messages = pa.Table.from_batches(batches)
    slice_ids = messages["sender"].to_numpy()
    for slice_id in np.unique(slice_ids):
        yield finalize(
            _resolve_occurrence_counts(
                messages.filter(slice_ids == slice_id), with_values
            )
        )


def _build_message_batch(
    partition_ids, senders, starts, keys, counts, receipts=None
) -> pa.RecordBatch:
    def to_binary_column(values) -> pa.Array:
        return (
            pa.nulls(len(partition_ids), pa.binary())
            if values is None
            else pa.array(values, pa.binary())
        )

    columns = {
        "part": pa.array(partition_ids, pa.int32()),
        "sender": pa.array(senders, pa.int64()),
        "start": pa.array(starts, pa.int64()),
        "keys": to_binary_column(keys),
        "counts": to_binary_column(counts),
        "receipt": to_binary_column(receipts),
    }
    return pa.record_batch(columns)


def _order_keys_by_bucket(buckets: np.ndarray, steps_back: np.ndarray) -> np.ndarray:
    """Return the index of each distinct key's first occurrence, sorted by bucket and then by position."""
    first_indices = np.flatnonzero(steps_back == 0)
    return first_indices[np.argsort(buckets[first_indices], kind="stable")]


def _send(sender: int, keys: SliceKeys, bucket_count: int) -> Batches:
    """Yield per-bucket requests with the slice's distinct keys and local counts, followed by the slice's receipt."""
    buckets = ((keys.routes >> 16) % bucket_count).astype(
        np.min_scalar_type(bucket_count)
    )
    # Arrow assigns dictionary codes in order of first occurrence.
    codes = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    steps_back = (np.arange(len(codes)) - first_indices[codes]).astype(np.uint32)
    key_indices = _order_keys_by_bucket(buckets, steps_back)
    local_counts = np.minimum(np.bincount(codes), _MAX_COUNT).astype(np.uint32)[
        codes[key_indices]
    ]

    bucket_ids, starts, lengths = np.unique(
        buckets[key_indices], return_index=True, return_counts=True
    )
    packed = (
        to_binary_array(column, lengths)
        for column in (keys.values[key_indices], local_counts)
    )
    yield _build_message_batch(
        bucket_ids, np.full(len(bucket_ids), sender), starts, *packed
    )
    sender_partition = sender % bucket_count
    buffer = io.BytesIO()
    np.savez(buffer, buckets=buckets, steps_back=steps_back, **keys.facts)
    yield _build_message_batch(
        [sender_partition],
        [sender],
        [0],
        [b""],
        [b""],
        receipts=[zstandard.compress(buffer.getvalue())],
    )


def _split_off_receipts(batches: Batches) -> Generator[pa.RecordBatch, None, pa.Table]:
    """Yield receipts as they arrive and return the remaining request messages as a table."""
    requests = []
    for batch in batches:
        yield batch.filter(batch["receipt"].is_valid())
        requests.append(
            batch.drop_columns("receipt").filter(batch["receipt"].is_null())
        )
    return pa.Table.from_batches(requests)


def _unpack_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the messages' concatenated keys and counts, plus the metadata that `_build_responses` needs."""
    values, lengths = from_binary_array(messages["keys"], np.uint64)
    metadata = {
        "senders": messages["sender"].to_numpy(),
        "starts": messages["start"].to_numpy(),
        "lengths": lengths,
    }
    return values, from_binary_array(messages["counts"], np.uint32)[0], metadata


def _sum_counts_by_key(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count of each element's key, in input order and capped at the uint32 maximum."""
    order = np.argsort(values)
    sorted_values = values[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )
    lengths = np.diff(starts, append=len(values))
    totals = np.empty(len(values), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sum_runs(counts[order], lengths), _MAX_COUNT), lengths
    )
    return totals


def _build_responses(part: int, totals: KeyCounts) -> pa.RecordBatch:
    """Build a response for each request that contains a key with a total count above 1."""
    metadata = totals.facts
    is_repeated = totals.counts > 1
    n_repeated = sum_runs(is_repeated, metadata["lengths"])
    keys = (
        pa.repeat(b"", len(n_repeated))
        if totals.values is None
        else to_binary_array(totals.values[is_repeated], n_repeated)
    )
    counts = to_binary_array(totals.counts, metadata["lengths"])
    return _build_message_batch(
        np.full(len(n_repeated), part),
        metadata["senders"],
        metadata["starts"],
        keys,
        counts,
    ).filter(n_repeated > 0)


def _resolve_occurrence_counts(responses: pa.Table, with_values: bool) -> KeyCounts:
    """Combine one slice's receipt and responses to get the corpus-wide count for each key occurrence."""
    receipts = responses["receipt"].drop_null()
    if len(receipts) != 1:
        raise RuntimeError(
            "the documents changed while their keys were counted; store them first"
        )
    metadata = dict(np.load(io.BytesIO(zstandard.decompress(receipts[0].as_py()))))
    steps_back = metadata.pop("steps_back")
    first_indices = np.arange(len(steps_back)) - steps_back

    totals, lengths = from_binary_array(responses["counts"], np.uint32)
    key_indices = _order_keys_by_bucket(metadata.pop("buckets"), steps_back)[
        concat_ranges(responses["start"].to_numpy(), lengths)
    ]
    counts = np.ones(len(first_indices), np.uint32)
    values = None
    counts[key_indices] = totals
    if with_values:
        values = np.zeros(len(first_indices), np.uint64)
        values[key_indices[totals > 1]] = from_binary_array(
            responses["keys"], np.uint64
        )[0]
        values = values[first_indices]
    return KeyCounts(counts[first_indices], values, metadata)
