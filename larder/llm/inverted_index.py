"""An inverted index stored as self-contained shards plus corpus-level statistics."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.parts import Batches, lengths_to_run_ids
from larder.llm.rows import select_texts
from larder.llm.words import SLICE_BYTES, Words, hash_strings, slices

POSTINGS_PER_SHARD = 1_500_000

_STORED_DTYPES = {
    "doc_ids": "<i8",
    "doc_lengths": "<i8",
    "terms": "<i8",
    "list_lengths": "<i4",
    "documents": "<i4",
    "frequencies": "<i4",
}


class Postings(NamedTuple):
    """Term frequencies for a batch of texts, with one entry per distinct (text, term) pair, ordered by text."""

    texts: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        """Build postings. A term is the 64-bit hash of a lowercased word with surrounding ASCII punctuation trimmed."""
        words = Words.of(texts)
        trimmed = pc.ascii_trim(
            pc.utf8_lower(words.vocabulary), string.punctuation
        ).dictionary_encode()
        term_codes = trimmed.indices.to_numpy()[words.codes]
        is_term = (pc.binary_length(trimmed.dictionary).to_numpy() > 0)[term_codes]
        pairs = (
            lengths_to_run_ids(words.per_text).astype(np.int64) << 32 | term_codes
        )[is_term]
        pairs, frequencies = np.unique(pairs, return_counts=True)
        terms = hash_strings(trimmed.dictionary).view(np.int64)[pairs & 0xFFFFFFFF]
        return cls((pairs >> 32).astype(np.int32), terms, frequencies.astype(np.int32))


class Shard(NamedTuple):
    """The posting lists for a subset of documents, concatenated in `terms` order.

    Documents are numbered by descending length so that adjacent postings have similar scores.
    """

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard to a single row with one compressed binary column per array."""
        arrays = (
            array.astype(_STORED_DTYPES[name], copy=False)
            for name, array in self._asdict().items()
        )
        return pa.record_batch(
            [[zstandard.compress(array.tobytes(), level=1)] for array in arrays],
            names=self._fields,
        )

    @classmethod
    def from_rows(cls, batches: Batches) -> Iterator["Shard"]:
        """Lazily deserialize one shard per row."""
        return (cls(*arrays) for arrays in _decode_shard_arrays(batches, cls._fields))


@dataclass(frozen=True)
class InvertedIndex:
    """A persisted index. `shards` has one row per shard, and `vocabulary` has each term's document frequency."""

    shards: DataFrame
    vocabulary: DataFrame
    shard_count: int
    document_count: int
    mean_length: float

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load the index that `build` wrote to `path`."""
        shards = spark.read.parquet(f"{path}/shards")
        n_shards, n_docs, n_terms = shards.agg(
            F.count("*"), F.sum("document_count"), F.sum("term_count")
        ).first()
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(
            shards, vocabulary, n_shards, n_docs or 0, (n_terms or 1) / (n_docs or 1)
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        postings_per_shard: int = POSTINGS_PER_SHARD,
    ) -> "InvertedIndex":
        """Build a full index in a new directory. Each task shards its own partition, so no text is shuffled.

        Texts that are null or have no words count as documents of length 0 and never match a query. Rows with a
        null `doc_id` are dropped, duplicate `doc_id` values count once, and other columns are ignored.
        """
        spark = documents.sparkSession
        schema = (
            "".join(f"{name} binary, " for name in Shard._fields)
            + "document_count long, term_count long"
        )
        shards = select_texts(documents).mapInArrow(
            partial(_build_shards, postings_per_shard), schema
        )
        shards.write.parquet(f"{path}/shards")
        posting_lists = spark.read.parquet(f"{path}/shards").select(
            "terms", "list_lengths"
        )
        vocabulary = posting_lists.mapInArrow(
            _read_posting_list_lengths, "term long, documents int"
        ).groupBy("term")
        vocabulary.agg(F.sum("documents").alias("documents")).write.parquet(
            f"{path}/vocabulary"
        )
        return cls.open(spark, path)


def _build_shards(postings_per_shard: int, batches: Batches) -> Batches:
    doc_ids, postings = [], []
    # Expect about one posting per ten bytes of text.
    for documents in slices(batches, min(SLICE_BYTES, 10 * postings_per_shard)):
        slice_postings = Postings.of(documents["text"])
        postings.append(
            slice_postings._replace(texts=slice_postings.texts + len(doc_ids))
        )
        doc_ids += documents["doc_id"].to_pylist()
        if (
            len(doc_ids) + sum(len(chunk.terms) for chunk in postings)
            >= postings_per_shard
        ):
            yield _build_inverted_shard(doc_ids, postings)
            doc_ids, postings = [], []
    if doc_ids:
        yield _build_inverted_shard(doc_ids, postings)


def _build_inverted_shard(
    doc_ids: list[int], postings: list[Postings]
) -> pa.RecordBatch:
    text_indices, terms, frequencies = map(np.concatenate, zip(*postings, strict=True))
    doc_lengths = np.bincount(text_indices, frequencies, len(doc_ids)).astype(np.int64)
    length_order = np.argsort(-doc_lengths, kind="stable")
    local_doc_ids = np.argsort(length_order).astype(np.int32)[text_indices]
    order = np.lexsort([local_doc_ids, terms])
    terms, list_lengths = np.unique(terms, return_counts=True)
    sorted_ids = np.array(doc_ids)[length_order]
    shard = Shard(
        sorted_ids,
        doc_lengths[length_order],
        terms,
        list_lengths,
        local_doc_ids[order],
        frequencies[order],
    )
    row = shard.to_row().append_column("document_count", pa.array([len(doc_ids)]))
    return row.append_column("term_count", pa.array([doc_lengths.sum()]))


def _decode_shard_arrays(
    batches: Batches, names: Sequence[str]
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield [
                np.frombuffer(
                    zstandard.decompress(batch[name][row].as_py()), _STORED_DTYPES[name]
                )
                for name in names
            ]


def _read_posting_list_lengths(batches: Batches) -> Batches:
    for arrays in _decode_shard_arrays(batches, ["terms", "list_lengths"]):
        yield pa.record_batch(arrays, names=["term", "documents"])
