"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from larder.llm import jaccard_join
from larder.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from larder.llm.queries import jaccard_components
from larder.llm.sql import JACCARD_COMPONENTS_SQL
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    replace_random_words,
    create_documents_df,
    generate_text,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, length: int) -> frozenset:
    words = split_words((text or "").translate(LOWER_CASE))
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, min(len(words), 1)))
    )


def links_of(shingle_sets: dict, threshold: str) -> list[tuple]:
    min_similarity = Fraction(threshold)
    pairs = combinations(sorted(key for key in shingle_sets if shingle_sets[key]), 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    return [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= min_similarity
    ]


def compute_expected_clusters(
    texts: dict, shingle_length: int, threshold: str
) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, shingle_length) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in links_of(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def test_handles_edge_case_documents(odd_documents, odd_rows):
    expected = compute_expected_clusters({row[0]: row[1] for row in odd_rows}, 5, "0.8")
    assert to_multiset(
        cluster_near_duplicates(odd_documents, slice_bytes=100_000)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", ["0.3", "0.75", "1"])
def test_finds_all_pairs_at_or_above_threshold(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_KEY", 5)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijkl", range(1, 13), k=rng.randint(0, 9)))
        for _ in range(150)
    ]
    shingle_sets = {doc_id: get_shingles(text, 1) for doc_id, text in enumerate(texts)}
    canonical_ids = {
        doc_id: list(shingle_sets.values()).index(shingles) if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }

    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, texts), 1, float(threshold), slice_bytes=200
    )
    assert to_multiset(members_df) == to_multiset(
        (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id])
        for doc_id in shingle_sets
    )
    assert to_multiset(pairs_df.drop("similarity")) == to_multiset(
        links_of({key: shingle_sets[key] for key in canonical_ids.values()}, threshold)
    )


def test_clusters_dense_groups_and_chains_of_near_duplicates(spark, without_broadcasts):
    rng = random.Random(3)
    original = generate_text(rng, 120)
    variant = replace_random_words(rng, original, 3)
    texts = [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in (original, variant)
        for _ in range(150)
    ]
    texts.append(generate_text(rng, 120))
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 4, 0.85, slice_bytes=20_000
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_clusters(dict(enumerate(texts)), 4, "0.85")
    )


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    candidate_counts = []
    sum_overlaps = jaccard_join._sum_overlaps

    def sum_overlaps_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return sum_overlaps(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_sum_overlaps", sum_overlaps_spy)
    rng = random.Random(4)
    original = generate_text(rng, 200)
    result_df = cluster_near_duplicates(
        create_documents_df(
            spark, [replace_random_words(rng, original, 1) for _ in range(2000)]
        )
    )
    assert to_multiset(result_df.select("component_id")) == {(0,): 2000}
    assert sum(candidate_counts) < 10 * 2000


def test_handles_empty_corpus(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []


def test_rejects_zero_threshold(no_documents):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(no_documents, threshold=0)


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        jaccard_components(spark, sample_tables), JACCARD_COMPONENTS_SQL, sample_tables
    )
