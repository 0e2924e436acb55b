"""Exact Jaccard similarity self-join on documents' word n-gram sets, using vertical partitioning.

N-grams are ordered globally by ascending frequency, and the ordering is split into fragments. A segment is a
document's n-grams within one fragment. The overlap between two documents is computed per segment, in separate
tasks, and then summed (Rong et al., ICDE 2017).

Prefix filtering prunes the candidates: only pairs that share an n-gram early in the ordering can reach the threshold
(Xiao et al., WWW 2008). An n-gram unique to one document counts towards its set size and is then dropped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.key_counts import KeyCounts, SliceKeys, count_keys
from larder.llm.parts import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
)
from larder.llm.rows import select_texts_with_size
from larder.llm.words import MAX_WINDOW_LENGTH, SLICE_BYTES, Words, rabin_karp
from larder.operators.graphs import connected_components
from larder.operators.joins import lookup
from larder.storage.scratch import IntermediateTables, materialize, stored_steps

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Each fragment spans this many bits of n-gram document frequency.
_FREQUENCY_BITS_PER_FRAGMENT = 2

# Pivot passes continue only while the remaining comparisons per index posting exceed this limit.
_COMPARISONS_PER_POSTING = 16

# Posting lists longer than this are salted across multiple join keys.
_POSTINGS_PER_KEY = 256

# `shared` counts the n-grams that also occur in another set. Only sets that could match have a prefix and segments.
_SETS_SCHEMA = """id long, size long, digest binary, shared long, prefix array<long>,
           segments array<struct<fragment: int, ngrams: binary>>"""


@dataclass(frozen=True)
class _Threshold:
    """Minimum similarity as the fraction `above` / `below`. Methods use integer arithmetic on columns or arrays."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "_Threshold":
        ratio = Fraction(similarity).limit_denominator(10**6)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"a threshold lies above 0 and at most at 1, not at {similarity}"
            )
        return cls(*ratio.as_integer_ratio())

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return -(-size * self.above // self.below)


def cluster_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest doc_id in its cluster).

    Each document becomes a set of shingles of `words` words, lowercased for ASCII only; a shorter text is one shingle.
    Two documents match if their Jaccard similarity is at least `threshold`, and clusters are the connected components
    of the matches. Sets already known to be connected are not compared, so a large cluster takes linear work.

    Texts that are null or have no words have an empty set and form singleton clusters. Rows with a null `doc_id` are
    dropped, duplicate `doc_id` values count once, and other columns are ignored. Texts are never truncated.
    """
    least = _Threshold.of(threshold)
    with stored_steps(documents.sparkSession) as steps:
        members, sets = _deduplicate_sets(steps, documents, words, least, slice_bytes)
        clusters = members.withColumnRenamed("set_id", "component")
        for mapping in _merge_linked_sets(steps, sets, least):
            clusters = steps.store(_relabel_components(clusters, mapping))
        return materialize(
            clusters.select(
                "doc_id", "n_shingles", F.col("component").alias("component_id")
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_bytes: int = SLICE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, with the same shingling, matching and input handling as `cluster_near_duplicates`.

    Documents with identical sets are represented by their smallest doc_id. The first DataFrame maps each `doc_id`
    to its `n_shingles` and its representative, `set_id`. The second has one row (a, b, overlap, similarity), with
    a < b, for each matching pair of representatives.
    """
    least = _Threshold.of(threshold)
    with stored_steps(documents.sparkSession) as steps:
        members, sets = _deduplicate_sets(steps, documents, words, least, slice_bytes)
        postings = _build_prefix_index(sets, least)
        active_postings = steps.store(
            _filter_postings(
                postings, steps.store(_find_active_posting_lists(postings)), least
            )
        )
        matches = _sum_overlaps(
            _generate_cross_component_candidates(active_postings, least), sets, least
        ).select(
            F.least("a.id", "b.id").alias("a"),
            F.greatest("a.id", "b.id").alias("b"),
            "overlap",
            (
                F.col("overlap")
                / (F.col("a.size") + F.col("b.size") - F.col("overlap"))
            ).alias("similarity"),
        )
        return materialize(members), materialize(matches)


def _deduplicate_sets(
    steps: IntermediateTables,
    documents: DataFrame,
    words: int,
    least: _Threshold,
    slice_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representative sets that could have a match."""
    if not 1 <= words <= MAX_WINDOW_LENGTH:
        raise ValueError(f"an n-gram holds 1 to {MAX_WINDOW_LENGTH} words, not {words}")
    shingle = partial(_shingle, words)
    split = partial(_split_into_segments, least)
    texts = select_texts_with_size(documents)
    sets = steps.store(
        count_keys(
            steps,
            texts,
            shingle,
            split,
            _SETS_SCHEMA,
            with_values=True,
            slice_bytes=slice_bytes,
        )
    )
    digest_counts = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    joined = lookup(sets, steps.store(digest_counts.filter("copies > 1")), ["digest"])
    joined = joined.withColumn("set_id", F.coalesce("first", "id"))
    members = joined.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "set_id"
    )
    representatives = joined.filter("id = set_id AND size(prefix) > 0").select("id")
    return members, sets.join(steps.store(representatives), "id", "left_semi")


def _shingle(length: int, documents: pa.RecordBatch) -> SliceKeys:
    """Extract each document's distinct n-grams. Identical sets in a slice are emitted once, under the smallest id."""
    documents = documents.sort_by("doc_id")
    words = Words.of(pc.ascii_lower(documents["text"]))
    window_lengths = np.minimum(words.per_text, length)
    window_counts = np.where(window_lengths > 0, words.per_text - window_lengths + 1, 0)
    hashes = rabin_karp(
        words.hashes(),
        words.window_starts(window_counts),
        np.repeat(window_lengths, window_counts),
    )

    sizes = []
    emitted_counts = []
    digests = []
    ngrams_by_digest = {}
    for start, stop in pairwise(lengths_to_offsets(window_counts)):
        sorted_hashes = np.sort(hashes[start:stop])
        distinct = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        digest = xxhash.xxh3_128_digest(distinct.tobytes())
        sizes.append(len(distinct))
        emitted_counts.append(0 if digest in ngrams_by_digest else len(distinct))
        digests.append(digest)
        ngrams_by_digest.setdefault(digest, distinct)
    metadata = {
        "id": documents["doc_id"].to_numpy(),
        "size": np.array(sizes),
        "listed": np.array(emitted_counts),
        "digest": np.array(digests, "V16"),
    }
    values = np.concatenate(list(ngrams_by_digest.values()))
    return SliceKeys(values, values, metadata)


def _split_into_segments(least: _Threshold, ngrams: KeyCounts) -> pa.RecordBatch:
    """Sort each set's shared n-grams in global order (frequency, then hash) and split them at fragment boundaries."""
    size = ngrams.facts["size"]
    emitted_counts = ngrams.facts["listed"]
    shared = sum_runs(ngrams.counts > 1, emitted_counts)
    # A match must share an n-gram in the prefix, because the suffix alone is too short to reach the threshold.
    prefix_length = np.where(
        shared > 0, np.maximum(shared - least.least_overlap(size) + 1, 0), 0
    )

    set_index = lengths_to_run_ids(emitted_counts)
    mask = (ngrams.counts > 1) & (prefix_length > 0)[set_index]
    set_index = set_index[mask]
    frequency = ngrams.counts[mask]
    hashes = ngrams.values[mask].view(np.int64)
    order = np.lexsort([hashes, frequency, set_index])
    hashes = hashes[order]
    fragment = np.frexp(frequency[order])[1] // _FREQUENCY_BITS_PER_FRAGMENT

    starts = np.flatnonzero(
        np.diff(set_index, prepend=-1) | np.diff(fragment, prepend=-1)
    )
    packed_ngrams = to_binary_array(hashes, np.diff(starts, append=len(hashes)))
    segments = pa.StructArray.from_arrays(
        [fragment[starts], packed_ngrams], ["fragment", "ngrams"]
    )
    prefixes = hashes[
        concat_ranges(np.searchsorted(set_index, np.arange(len(size))), prefix_length)
    ]
    columns = {
        "id": ngrams.facts["id"],
        "size": size,
        "digest": to_binary_array(
            ngrams.facts["digest"].view(np.uint8), np.full(len(size), 16)
        ),
        "shared": shared,
        "prefix": to_list_array(prefixes, prefix_length),
        "segments": to_list_array(
            segments, np.bincount(set_index[starts], minlength=len(size))
        ),
    }
    return pa.record_batch(columns)


def _build_prefix_index(sets: DataFrame, least: _Threshold) -> DataFrame:
    """Build one posting per prefix n-gram. `rest` counts the set's remaining n-grams, including the current one.

    The smaller set in a pair must share a larger fraction of its n-grams, so the first common n-gram
    must be among its earliest postings. The `leads` column flags these leading postings.
    """
    postings = sets.select(
        "id", "size", "shared", F.posexplode("prefix").alias("place", "ngram")
    )
    remaining = F.col("shared") - F.col("place")
    size = F.col("size")
    return postings.select(
        "ngram",
        "id",
        "size",
        F.col("id").alias("component"),
        remaining.alias("rest"),
        least.is_reached(remaining, size, size).alias("leads"),
        (size - F.col("shared")).alias("own"),
    )


def _find_active_posting_lists(postings: DataFrame) -> DataFrame:
    """Find the n-grams that could still connect two components, each with its largest component (`main`) and a `pivot`.

    The pivot is a set with a leading posting, chosen by smallest component and then by fewest rarer n-grams.
    Such a set is likely to be the original that the others were derived from.
    """
    is_leading = F.col("leads")
    rarer_count = F.col("size") - F.col("rest")
    components = postings.groupBy("ngram", "component").agg(
        F.count("*").alias("members"),
        F.min(F.when(is_leading, F.col("size"))).alias("least_size"),
        F.min(
            F.when(
                is_leading,
                F.struct(rarer_count, "own", _posting_struct().alias("posting")),
            )
        ).alias("best"),
    )
    posting_lists = components.groupBy("ngram").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
        F.max(F.struct("members", "component"))["component"].alias("main"),
        F.min(F.when(F.col("best").isNotNull(), F.struct("members", "best")))["best"][
            "posting"
        ].alias("pivot"),
    )
    return posting_lists.filter("outsiders > 0 AND pivot IS NOT NULL")


def _filter_postings(
    postings: DataFrame, active_lists: DataFrame, least: _Threshold
) -> DataFrame:
    """Keep the postings in `active_lists` with enough remaining n-grams to match the list's smallest leading set."""
    joined = lookup(postings, active_lists, ["ngram"], "inner")
    return joined.filter(
        least.is_reached(F.col("rest"), F.col("size"), F.col("least_size"))
    )


def _merge_linked_sets(
    steps: IntermediateTables, sets: DataFrame, least: _Threshold
) -> list[DataFrame]:
    """Find connected components iteratively and return the component mapping from each pass that merged any.

    Pivot passes continue while they at least halve the remaining comparisons. The final pass runs all
    remaining comparisons, so pivot selection affects performance but never the result.
    """
    postings, index_size = steps.store_counted(_build_prefix_index(sets, least))
    columns = postings.columns
    merges = []
    prev_comparisons = math.inf
    while True:
        active_lists = steps.store(_find_active_posting_lists(postings))
        (comparisons,) = active_lists.agg(
            F.sum(F.col("members").cast("double") * F.col("outsiders"))
        ).first()
        if not comparisons:
            return merges
        is_last = comparisons > prev_comparisons / 2 or (
            merges and comparisons <= _COMPARISONS_PER_POSTING * index_size
        )
        active_postings = steps.store(_filter_postings(postings, active_lists, least))
        candidates = (
            _generate_cross_component_candidates(active_postings, least)
            if is_last
            else _generate_pivot_candidates(active_postings, least)
        )
        matches = _sum_overlaps(candidates, sets, least)
        edges, edge_count = steps.store_counted(
            matches.select(*(F.col(f"{side}.component").alias(side) for side in "ab"))
        )
        if edge_count:
            merges.append(connected_components(edges).select("node", "component"))
        if is_last:
            return merges
        postings = active_postings.select(*columns)
        prev_comparisons = comparisons
        if edge_count:
            postings = steps.store(_relabel_components(postings, merges[-1]))


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF("component", "merged_into"), ["component"])
    return joined.withColumn("component", F.coalesce("merged_into", "component")).drop(
        "merged_into"
    )


def _posting_struct() -> Column:
    return F.struct("id", "size", "component", "rest")


def _filter_candidate_pairs(candidates: DataFrame, least: _Threshold) -> DataFrame:
    """Return the distinct posting pairs (`a`, `b`) that span two components and have enough remaining n-grams."""
    can_match = least.is_reached(
        F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
    )
    pairs = candidates.filter(
        (F.col("a.component") != F.col("b.component")) & can_match
    )
    return pairs.select(
        *(F.col(side).dropFields("rest").alias(side) for side in "ab")
    ).distinct()


def _generate_pivot_candidates(listed: DataFrame, least: _Threshold) -> DataFrame:
    return _filter_candidate_pairs(
        listed.select(_posting_struct().alias("a"), F.col("pivot").alias("b")), least
    )


def _generate_cross_component_candidates(
    listed: DataFrame, least: _Threshold
) -> DataFrame:
    """Generate all cross-component candidate pairs with a self-join, salting long posting lists.

    A leading posting outside the main component joins with every posting in its list. One inside it joins only
    with postings outside it, so pairs within the main component are never generated.
    """
    is_outside_main = F.col("component") != F.col("main")
    salt_count = F.ceil(
        F.when(F.col("meets_all"), F.col("members")).otherwise(F.col("outsiders"))
        / _POSTINGS_PER_KEY
    )
    smaller = listed.filter("leads").withColumn("meets_all", is_outside_main)
    smaller = smaller.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    larger = listed.withColumn(
        "meets_all", F.explode(F.array_distinct(F.array(F.lit(True), ~is_outside_main)))
    )
    larger = larger.withColumn("salt", F.pmod(F.xxhash64("id"), salt_count))

    join_keys = ["ngram", "meets_all", "salt"]
    pairs = smaller.select(*join_keys, _posting_struct().alias("a")).join(
        larger.select(*join_keys, _posting_struct().alias("b")), join_keys
    )
    return _filter_candidate_pairs(
        pairs.filter(F.struct("a.size", "a.id") < F.struct("b.size", "b.id")), least
    )


def _sum_overlaps(
    candidates: DataFrame, sets: DataFrame, least: _Threshold
) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that reach the threshold.

    Pivots are hot keys in the second join. Their rows need not be co-located, so AQE can split the skewed partitions.
    """
    segments = sets.select("id", F.inline("segments"))
    segment_pairs = (
        candidates.select("a", "b", F.col("a.id").alias("id"))
        .join(segments, "id")
        .select(
            "a",
            "b",
            F.col("b.id").alias("id"),
            "fragment",
            F.col("ngrams").alias("other_ngrams"),
        )
        .join(segments, ["id", "fragment"])
    )
    partial_overlap = F.arrow_udf(_count_shared_ngrams, "long")(
        "ngrams", "other_ngrams"
    )
    overlaps = (
        segment_pairs.select("a", "b", partial_overlap.alias("overlap"))
        .groupBy("a", "b")
        .sum("overlap")
    )
    overlaps = overlaps.toDF("a", "b", "overlap")
    return overlaps.filter(
        least.is_reached(F.col("overlap"), F.col("a.size"), F.col("b.size"))
    )


def _count_shared_ngrams(segments: pa.Array, other_segments: pa.Array) -> pa.Array:
    """Count the n-grams common to both segments in each row. Assumes neither segment contains duplicates."""

    def unpack(column: pa.Array) -> list[np.ndarray]:
        values, lengths = from_binary_array(column, np.int64)
        return [
            values[start:stop] for start, stop in pairwise(lengths_to_offsets(lengths))
        ]

    merged = (
        np.sort(np.concatenate(pair))
        for pair in zip(unpack(segments), unpack(other_segments), strict=True)
    )
    return pa.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], pa.int64()
    )
