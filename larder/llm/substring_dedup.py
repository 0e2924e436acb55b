"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.key_counts import KeyCounts, SliceKeys, count_keys
from larder.llm.parts import to_list_array, lengths_to_offsets, lengths_to_run_ids
from larder.llm.rows import UniqueRows, join_by_id, select_texts_with_size
from larder.llm.words import (
    MAX_WINDOW_LENGTH,
    SLICE_BYTES,
    Words,
    rabin_karp,
    extract_word_ranges,
)
from larder.storage.scratch import materialize, stored_steps

WINDOW_WORDS = 50

_INTERVALS_SCHEMA = "doc_id long, n_words long, n_removed long, intervals array<struct<start: long, stop: long>>"


def find_repeated_intervals(
    documents: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed` and maximal `intervals` [start, stop) of repeated words.

    A word is repeated if it falls in a window of `window` consecutive words that also occurs elsewhere, in the same
    document or another. Every occurrence is flagged, including the first, so exact duplicates lose all their words.
    Windows match if they share a 64-bit hash and a second hash maps them to the same bucket. Because bucket size
    stays constant, about one false positive is expected per 100 TB.

    Texts that are null, empty or shorter than a window have no intervals. Rows with a null `doc_id` are dropped, the
    rest are deduplicated by `doc_id`, and other columns are ignored. Long texts are never split or truncated.
    """
    return _compute_intervals(select_texts_with_size(documents), window, slice_bytes)


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return the output of `find_repeated_intervals` along with each document's remaining `text`.

    Each interval is removed with its trailing whitespace. All other bytes are preserved, and null text stays null.
    """
    texts = select_texts_with_size(documents)
    joined = join_by_id(texts.rows, _compute_intervals(texts, window, slice_bytes))
    starts = F.array_prepend("intervals.stop", 0)
    stops = F.array_append("intervals.start", F.col("n_words"))
    remaining_text = F.when(
        F.col("n_removed") > 0, extract_word_ranges("text", starts, stops)
    )
    return joined.withColumn("text", F.coalesce(remaining_text, "text"))


def _compute_intervals(texts: UniqueRows, window: int, slice_bytes: int) -> DataFrame:
    if not 1 <= window <= MAX_WINDOW_LENGTH:
        raise ValueError(f"a window holds 1 to {MAX_WINDOW_LENGTH} words, not {window}")
    hash_fn = partial(_hash_windows, window)
    merge_fn = partial(_merge_windows, window)
    with stored_steps(texts.rows.sparkSession) as steps:
        return materialize(
            count_keys(
                steps,
                texts,
                hash_fn,
                merge_fn,
                _INTERVALS_SCHEMA,
                slice_bytes=slice_bytes,
            )
        )


def _count_windows(n_words: np.ndarray, window: int) -> np.ndarray:
    return np.maximum(n_words - window + 1, 0)


def _hash_windows(window: int, documents: pa.RecordBatch) -> SliceKeys:
    words = Words.of(documents["text"])
    hashes = words.hashes()
    starts = words.window_starts(_count_windows(words.per_text, window))
    metadata = {"doc_id": documents["doc_id"].to_numpy(), "n_words": words.per_text}
    return SliceKeys(
        rabin_karp(hashes, starts, window),
        rabin_karp(hashes, starts, window, variant=1),
        metadata,
    )


def _merge_windows(window: int, window_counts: KeyCounts) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent repeated windows into intervals."""
    n_words = window_counts.facts["n_words"]
    windows_per_doc = _count_windows(n_words, window)
    repeated_indices = np.flatnonzero(window_counts.counts > 1)
    doc_indices = lengths_to_run_ids(windows_per_doc)[repeated_indices]
    positions = repeated_indices - lengths_to_offsets(windows_per_doc)[doc_indices]

    is_start = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(positions, prepend=0) > window
    )
    starts = positions[is_start]
    stops = positions[np.roll(is_start, -1)] + window
    interval_docs = doc_indices[is_start]
    intervals = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    columns = {
        "doc_id": window_counts.facts["doc_id"],
        "n_words": n_words,
        "n_removed": np.bincount(interval_docs, stops - starts, len(n_words)).astype(
            np.int64
        ),
        "intervals": to_list_array(
            intervals, np.bincount(interval_docs, minlength=len(n_words))
        ),
    }
    return pa.record_batch(columns)
