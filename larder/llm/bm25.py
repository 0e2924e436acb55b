"""Exact top-k BM25 search over batches of similar queries, with block-max MaxScore pruning in each shard.

A document is fully scored only if its upper bound reaches the threshold, the current k-th best score. Posting lists
that are short or used by few queries in the batch are essential ("leading"): all their postings are visited. The rest
are non-essential ("lagging"): each is bounded by its maximum in a block of similar documents. If those maxima alone
approach a threshold, the block gets per-document bounds from one matrix multiplication for the whole batch. Only the
pivots, documents whose total bound reaches the threshold, are scored. The threshold rises from shard to shard.

Term scores are rounded up to integer units of about 2**-31 of the maximum possible score. Sums are therefore exact
in any order: bounds need no error margin, and identical documents tie regardless of their shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.inverted_index import InvertedIndex, Postings, Shard
from larder.llm.parts import (
    Batches,
    to_binary_array,
    compute_partition_count,
    hash_partition_id,
    lengths_to_offsets,
    lengths_to_run_ids,
    round_robin_partition_id,
    concat_ranges,
    search_in_blocks,
)
from larder.llm.rows import select_texts
from larder.llm.words import slices
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.storage.scratch import materialize, stored_steps

QUERY_TERMS_PER_TASK = 4_000_000

_SHARDS_PER_TASK = 32
_DOCUMENTS_PER_BLOCK = 8

# Batch size limits. A batch holds one upper bound per (query, document) pair in a shard.
_QUERIES_PER_BATCH = 256
_BATCH_CELLS = 2_000_000

# Block maxima are used as bounds up to this fraction of the threshold. Above it they would prune too few documents.
_LOOSE_SHARE = 0.5

# A posting list is long (stored densely) if it covers more than 1 in N of a shard's documents, up to the cell limit.
_LONG_ONE_IN = 64
_LONG_CELLS = 8_000_000

# A long list is non-essential if its term matches more than 1 in N of a batch's (query, document) pairs.
_LAGGING_ONE_IN = 128

# Texts are clustered by which of the most frequent terms they contain. Clustering affects speed, never results.
_KINDS, _TELLING_TERMS, _KIND_PASSES = 16, 256, 4


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring function with corpus-wide statistics."""

    document_count: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    @property
    def unit(self) -> float:
        """The quantization step: the smallest power of 2 at which the maximum term score fits in 31 bits."""
        return 2.0 ** (math.ceil(math.log2(self.idf(0) * (self.k1 + 1))) - 31)

    def idf(self, doc_freqs: np.ndarray | int) -> np.ndarray:
        """Return the inverse document frequency of terms with the given document frequencies."""
        return np.log1p((self.document_count - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def units(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the quantized score of each posting."""
        saturation = term_freqs + self.k1 * (
            1 - self.b + self.b * doc_lengths / self.mean_length
        )
        return np.ceil(
            idf * term_freqs * ((self.k1 + 1) / self.unit) / saturation
        ).astype(np.int32)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    terms_per_task: int = QUERY_TERMS_PER_TASK,
) -> DataFrame:
    """Return the top `k` documents for each (query_id, text) row as `query_id`, 1-based `rank`, `doc_id` and `score`.

    Each distinct query term counts once, regardless of query length. Ties go to the smaller doc_id. Only documents
    sharing a term with the query match, so a null query or one with no terms has no results. Rows with a null
    `query_id` are dropped, queries are deduplicated by `query_id`, and other columns are ignored.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b between 0 and 1")
    scorer = Bm25(index.document_count, index.mean_length, k1, b)
    with stored_steps(queries.sparkSession) as steps:
        texts = select_texts(queries.select(F.col("query_id").alias("doc_id"), "text"))
        terms, term_count = steps.store_counted(
            texts.mapInArrow(_extract_query_terms, "query_id long, term long")
        )
        query_terms = lookup(terms, index.vocabulary, ["term"], "inner").groupBy(
            "query_id"
        )
        query_terms = query_terms.agg(
            F.collect_list(F.struct("term", "documents")).alias("terms")
        )

        num_query_blocks = compute_partition_count(term_count, terms_per_task)
        min_shard_groups = min(
            index.shard_count,
            compute_partition_count(
                queries.sparkSession.sparkContext.defaultParallelism, num_query_blocks
            ),
        )
        num_shard_groups = compute_partition_count(
            index.shard_count, _SHARDS_PER_TASK, at_least=max(min_shard_groups, 1)
        )
        hits = search_in_blocks(
            query_terms.select(
                "query_id",
                "terms.term",
                "terms.documents",
                hash_partition_id(num_query_blocks, "query_id").alias("part"),
            ),
            num_query_blocks,
            index.shards.select(
                *Shard._fields, round_robin_partition_id(num_shard_groups).alias("part")
            ),
            num_shard_groups,
            partial(_search_shards, scorer, k),
            "query_id long, doc_id long, units long",
        )
        top_hits = top_n_per_group(
            hits, ["query_id"], [F.desc("units"), "doc_id"], k, "rank"
        )
        return materialize(
            top_hits.select(
                "query_id",
                "rank",
                "doc_id",
                (F.col("units") * scorer.unit).alias("score"),
            )
        )


class TopK:
    """The running top-k documents, with one row per query. Empty slots have a score of 0."""

    def __init__(self, k: int, num_queries: int = 1):
        self.k = k
        self.doc_ids, self.scores = np.zeros((2, num_queries, 0), np.int64)
        self.thresholds = np.ones(num_queries, np.int64)

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in scored (query, document) pairs. A document that ties the threshold can enter with a smaller ID."""
        occupied = np.nonzero(self.scores)
        queries = np.append(occupied[0], queries)
        doc_ids = np.append(self.doc_ids[occupied], doc_ids)
        scores = np.append(self.scores[occupied], scores)
        counts = np.bincount(queries, minlength=len(self.thresholds))
        top_indices = np.lexsort([doc_ids, -scores, queries])[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, self.k))
        ]
        occupied = np.arange(min(counts.max(), self.k)) < counts[:, None]
        self.doc_ids, self.scores = np.zeros((2, *occupied.shape), np.int64)
        self.doc_ids[occupied], self.scores[occupied] = (
            doc_ids[top_indices],
            scores[top_indices],
        )
        self.thresholds = np.where(counts >= self.k, self.scores[:, -1], 1)


class ShardSearch:
    """Searcher for a single shard. Queries refer to terms by their index in the sorted `terms` array."""

    def __init__(self, shard: Shard, scorer: Bm25, terms: np.ndarray, idf: np.ndarray):
        _, term_indices, list_indices = np.intersect1d(
            terms, shard.terms, assume_unique=True, return_indices=True
        )
        self.lengths = np.zeros(len(terms), np.int64)
        self.lengths[term_indices] = shard.list_lengths[list_indices]
        postings = concat_ranges(
            lengths_to_offsets(shard.list_lengths)[list_indices],
            self.lengths[term_indices],
        )
        documents = shard.documents[postings].astype(np.intp)
        scores = scorer.units(
            np.repeat(idf, self.lengths),
            shard.frequencies[postings],
            shard.doc_lengths[documents],
        )
        self.blocks = compute_partition_count(len(shard.doc_ids), _DOCUMENTS_PER_BLOCK)
        self.width = self.blocks * _DOCUMENTS_PER_BLOCK
        self.scored = self.visited = 0

        long_lists = np.flatnonzero(self.lengths * _LONG_ONE_IN > self.width)
        self.long = long_lists[np.argsort(-self.lengths[long_lists])][
            : _LONG_CELLS // self.width
        ]
        self.long_row = np.full(len(terms), len(self.long))
        self.long_row[self.long] = np.arange(len(self.long))
        rows = lengths_to_run_ids(self.lengths[self.long])
        postings = concat_ranges(
            lengths_to_offsets(self.lengths)[self.long], self.lengths[self.long]
        )

        cluster_order = np.argsort(
            _cluster_texts(documents[postings], rows, len(shard.doc_ids)), kind="stable"
        )
        self.doc_ids = shard.doc_ids[cluster_order]
        documents = np.argsort(cluster_order)[documents]
        # Each posting list is a byte string. A posting packs the document in the high 32 bits and the score in the low.
        self.lists = to_binary_array(documents << 32 | scores, self.lengths).to_numpy(
            zero_copy_only=False
        )
        self.long_scores = np.zeros((len(self.long), self.width), np.int32)
        self.long_scores[rows, documents[postings]] = scores[postings]
        scores_by_offset = (
            self.long_scores[:, offset::_DOCUMENTS_PER_BLOCK]
            for offset in range(_DOCUMENTS_PER_BLOCK)
        )
        self.block_maxima = reduce(np.maximum, scores_by_offset).astype(np.float32)

    def run(
        self, terms: np.ndarray, top_k: TopK, lengths: np.ndarray | None = None
    ) -> None:
        """Update `top_k` with every document in the shard that could qualify. `lengths` splits `terms` into queries."""
        offsets = lengths_to_offsets([len(terms)] if lengths is None else lengths)
        batch_size = compute_partition_count(_BATCH_CELLS, self.width)
        for start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            batch_terms = terms[batch_offsets[0] : batch_offsets[-1]]
            thresholds = top_k.thresholds[start : start + batch_size]
            queries, documents, scores = self._score_pivots(
                batch_terms, np.diff(batch_offsets), thresholds, top_k.k
            )
            if len(queries):
                top_k.offer(start + queries, self.doc_ids[documents], scores)

    def _score_pivots(
        self, terms: np.ndarray, lengths: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, document and score of each pair whose upper bound reaches the query's threshold."""
        query_indices = lengths_to_run_ids(lengths)
        rows = self.long_row[terms]
        pair_counts = (
            np.bincount(rows, minlength=len(self.long) + 1)[:-1]
            * self.lengths[self.long]
        )
        is_nonessential = np.append(
            pair_counts * _LAGGING_ONE_IN > len(lengths) * self.width, False
        )
        nonessential_rows = np.flatnonzero(is_nonessential)
        essential_indices = np.flatnonzero(~is_nonessential[rows])
        term_mask = np.zeros((len(is_nonessential), len(lengths)), bool)
        term_mask[rows, query_indices] = True
        term_mask = term_mask[nonessential_rows].T

        nonessential_bounds = self._lagging_bounds(
            term_mask, nonessential_rows, thresholds
        )
        essential_sums = self._leading_sums(
            terms[essential_indices],
            np.bincount(query_indices[essential_indices], minlength=len(lengths)),
        )
        candidates = []
        for query, (partial_scores, threshold) in enumerate(
            zip(essential_sums, thresholds.tolist(), strict=True)
        ):
            bounds = nonessential_bounds[query].astype(np.int64)
            bounds += partial_scores
            (pivots,) = (bounds >= threshold).nonzero()
            if len(pivots) > 2 * k:
                # The minimum exact score of the k highest-bound pivots is also a valid threshold.
                top_pivots = pivots[np.argpartition(bounds[pivots], -k)[-k:]]
                scores = partial_scores[top_pivots] + self._long_scores_of(
                    nonessential_rows[term_mask[query]], top_pivots
                ).sum(axis=0)
                pivots = pivots[bounds[pivots] >= scores.min()]
            candidates.append((pivots, partial_scores[pivots]))

        queries = lengths_to_run_ids([len(pivots) for pivots, _ in candidates])
        documents, partial_scores = map(np.concatenate, zip(*candidates, strict=True))
        unique_docs, inverse = np.unique(documents, return_inverse=True)
        # float64 represents integers of this magnitude exactly.
        nonessential_scores = term_mask.astype(np.float64) @ self._long_scores_of(
            nonessential_rows, unique_docs
        ).astype(np.float64)
        self.scored += len(documents)
        return (
            queries,
            documents,
            partial_scores + nonessential_scores[queries, inverse].astype(np.int64),
        )

    def _lagging_bounds(
        self,
        term_mask: np.ndarray,
        nonessential_rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each document's score from each query's non-essential posting lists."""
        # Scale up to cover the worst-case rounding error of float32 summation.
        term_mask = term_mask * np.float32(1 + (len(nonessential_rows) + 4) * 2**-23)
        block_bounds = term_mask @ self.block_maxima[nonessential_rows]
        blocks_to_refine = np.flatnonzero(
            (block_bounds > _LOOSE_SHARE * thresholds[:, None]).any(axis=0)
        )
        scores = self.long_scores.reshape(-1, _DOCUMENTS_PER_BLOCK).take(
            nonessential_rows[:, None] * self.blocks + blocks_to_refine, axis=0
        )
        doc_bounds = term_mask @ scores.reshape(
            len(nonessential_rows), len(blocks_to_refine) * _DOCUMENTS_PER_BLOCK
        ).astype(np.float32)
        bounds = np.repeat(block_bounds[:, :, None], _DOCUMENTS_PER_BLOCK, axis=2)
        bounds[:, blocks_to_refine] = doc_bounds.reshape(
            len(term_mask), len(blocks_to_refine), _DOCUMENTS_PER_BLOCK
        )
        return bounds.reshape(len(term_mask), self.width)

    def _leading_sums(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, every document's partial score from that query's slice of `terms`."""
        posting_lists = self.lists[terms].tolist()
        for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
            postings = np.frombuffer(b"".join(posting_lists[start:stop]), np.int64)
            sums = np.zeros(self.width, np.int64)
            np.add.at(sums, postings >> 32, postings & 0xFFFFFFFF)
            self.visited += len(postings)
            yield sums

    def _long_scores_of(self, rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return self.long_scores.take(rows[:, None] * self.width + documents)


def _cluster_texts(
    text_indices: np.ndarray, term_ranks: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return a spherical k-means cluster label for each text, given (text index, term rank by frequency) pairs."""
    is_feature = term_ranks < _TELLING_TERMS
    num_features = min(_TELLING_TERMS, term_ranks.max(initial=0) + 1)
    features = np.zeros((num_texts, num_features), np.float32)
    features[text_indices[is_feature], term_ranks[is_feature]] = 1
    centroids = features[:: compute_partition_count(num_texts, _KINDS)]
    for _ in range(_KIND_PASSES):
        labels = (
            features @ (centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1))
        ).argmax(axis=1)
        centroids = np.eye(_KINDS, dtype=np.float32)[labels].T @ features
    return labels


def _extract_query_terms(batches: Batches) -> Batches:
    for queries in slices(batches):
        postings = Postings.of(queries["text"])
        yield pa.record_batch(
            {"query_id": queries["doc_id"].take(postings.texts), "term": postings.terms}
        )


def _batch_similar_queries(
    term_indices: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of query indices, grouped by cluster and similar query length."""
    term_ranks = np.argsort(np.argsort(-np.bincount(term_indices))).astype(np.int32)
    labels = _cluster_texts(
        lengths_to_run_ids(lengths), term_ranks[term_indices], len(lengths)
    )
    length_order = np.argsort(lengths)
    for label in np.unique(labels):
        members = length_order[labels[length_order] == label]
        yield from np.array_split(
            members, compute_partition_count(len(members), _QUERIES_PER_BATCH)
        )


def _search_shards(scorer: Bm25, k: int, queries: pa.Table, shards: Batches) -> Batches:
    term_lists = queries["term"].combine_chunks()
    terms, first_indices, term_indices = np.unique(
        term_lists.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    idf = scorer.idf(
        queries["documents"].combine_chunks().flatten().to_numpy()[first_indices]
    )
    query_ids = queries["query_id"].to_numpy()
    lengths = term_lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    query_batches = [
        (
            batch,
            term_indices[concat_ranges(offsets[batch], lengths[batch])],
            TopK(k, len(batch)),
        )
        for batch in _batch_similar_queries(term_indices, lengths)
    ]
    for shard in Shard.from_rows(shards):
        searcher = ShardSearch(shard, scorer, terms, idf)
        for batch, batch_terms, top_k in query_batches:
            searcher.run(batch_terms, top_k, lengths[batch])
    for batch, _, top_k in query_batches:
        occupied = np.nonzero(top_k.scores)
        columns = {
            "query_id": query_ids[batch[occupied[0]]],
            "doc_id": top_k.doc_ids[occupied],
            "units": top_k.scores[occupied],
        }
        yield pa.record_batch(columns)
