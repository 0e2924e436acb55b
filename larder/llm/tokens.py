"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

import os
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from larder.llm.parts import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
)
from larder.llm.rows import text_columns
from larder.llm.words import Words, hash_strings, slices

ID_TYPE = np.dtype("<u4")

# Maximum token IDs in each worker's word cache. Frequent words appear early, so entries are never evicted.
_MAX_CACHED_IDS = 4_000_000

# Uncached words are encoded in batches, each followed by this rare separator to mark where its token IDs end.
_WORDS_PER_CALL = 500
_SEPARATOR = "\x7f"

# Covers every kind of whitespace next to letters, punctuation, digits and a combining mark.
_PROBE_TEXT = " The  cat's\tmat,\n\n'll 12 3 \u0301a\x0b-- -\x0cΟΔΟΣ é\r\nend. "

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split into pieces of `max_tokens`; only the last piece may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian unsigned 32-bit integers).
    Null or empty text yields only `eos_id`. Rows with a null `doc_id` are dropped. Duplicate rows are kept, because
    source mixing upsamples documents on purpose. Other columns are ignored. Only the driver reads the tokenizer file.
    """
    if max_tokens < 1:
        raise ValueError(f"a piece holds at least one token, not {max_tokens}")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = documents.select(*text_columns()).dropna(subset="doc_id")
    return texts.mapInArrow(
        partial(_tokenize_and_split, shared, eos_id, max_tokens), _PIECES_SCHEMA
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word, provided the tokenizer ignores whitespace between words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The cache holds sorted 64-bit word hashes, plus each word's offset and length in `_ids`.
        self._hashes = np.empty(0, np.uint64)
        self._ids = np.empty(0, ID_TYPE)
        self._starts = self._lengths = np.empty(0, np.int32)
        self.by_word = np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_each(texts.fill_null("").to_pylist())
        )

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, ID_TYPE) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._encode_each(
            f" {_SEPARATOR} ".join([*batch, ""])
            for batch in batched(words, _WORDS_PER_CALL)
        )
        separator_indices = np.flatnonzero(ids == ids[-1:])
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        hashes, first_indices, inverse = np.unique(
            hash_strings(words.vocabulary), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, side="right")
        ids, (starts, lengths) = self._ids, np.empty((2, len(hashes)), np.int32)
        starts[~is_new], lengths[~is_new] = (
            self._starts[positions[~is_new]],
            self._lengths[positions[~is_new]],
        )

        if is_new.any():
            new_ids, lengths[is_new] = self._encode_together(
                words.vocabulary.take(first_indices[is_new]).to_numpy(False)
            )
            starts[is_new] = len(ids) + lengths_to_offsets(lengths[is_new])[:-1]
            ids = np.concatenate([ids, new_ids])
            if len(ids) <= _MAX_CACHED_IDS:
                columns = [
                    (self._hashes, hashes),
                    (self._starts, starts),
                    (self._lengths, lengths),
                ]
                updated = (
                    np.insert(cached, positions[is_new], incoming[is_new])
                    for cached, incoming in columns
                )
                self._ids, self._hashes, self._starts, self._lengths = ids, *updated

        inverse = inverse[words.codes]
        return ids[concat_ranges(starts[inverse], lengths[inverse])], sum_runs(
            lengths[inverse], words.per_text
        )


def _tokenize_and_split(
    shared: Broadcast, eos_id: int, max_tokens: int, batches: Batches
) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        pa.default_memory_pool().release_unused()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    for documents in slices(batches):
        ids, token_counts = encoder.encode(documents["text"])
        ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], eos_id)
        token_counts = token_counts + 1

        piece_counts = -(-token_counts // max_tokens)
        doc_indices = lengths_to_run_ids(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        columns = {
            "doc_id": documents["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": to_binary_array(ids, lengths),
        }
        yield pa.record_batch(columns)
