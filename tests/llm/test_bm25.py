"""Test pruned BM25 search against brute-force scoring."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from larder.llm.bm25 import Bm25, ShardSearch, TopK, search
from larder.llm.inverted_index import InvertedIndex, Shard
from larder.llm.queries import best_bm25_matches
from larder.sources.named_tables import read_table
from tests.llm.corpora import create_df, create_documents_df, generate_text, split_words


def count_terms(text: str | None) -> Counter:
    return Counter(
        term
        for word in split_words(text)
        if (term := word.lower().strip(string.punctuation))
    )


def assert_top_k_matches(
    result_df, texts: dict, queries: dict, k: int, k1: float = 1.2, b: float = 0.75
) -> None:
    doc_terms = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freq = Counter(term for terms in doc_terms.values() for term in terms)
    mean_length = sum(terms.total() for terms in doc_terms.values()) / len(doc_terms)

    def score(query: Counter, terms: Counter) -> float:
        norm = k1 * (1 - b + b * terms.total() / mean_length)
        idf = {
            term: math.log1p(
                (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query & terms
        }
        return math.fsum(
            weight * terms[term] * (k1 + 1) / (terms[term] + norm)
            for term, weight in idf.items()
        )

    expected = []
    for query_id, query in sorted(
        (key, count_terms(text)) for key, text in queries.items()
    ):
        # Round so that scores differing only by floating-point evaluation order count as ties.
        top_k = sorted(
            (-round(score(query, terms), 10), doc_id)
            for doc_id, terms in doc_terms.items()
        )[:k]
        expected += [
            (query_id, rank, doc_id, -value)
            for rank, (value, doc_id) in enumerate(top_k, 1)
            if value
        ]
    rows = sorted(result_df.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.score for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def test_handles_edge_case_documents_and_queries(odd_documents, odd_rows, tmp_path):
    texts = {row[0]: row[1] for row in odd_rows}
    index = InvertedIndex.build(odd_documents, str(tmp_path / "index"))
    assert_top_k_matches(
        search(index, odd_documents.withColumnRenamed("doc_id", "query_id"), k=3),
        texts,
        texts,
        3,
    )


@pytest.mark.parametrize(("k", "k1", "b"), [(1, 1.2, 0.75), (25, 2.0, 1.0)])
def test_top_k_is_exact_across_shards_and_query_blocks(
    spark, tmp_path, without_broadcasts, k, k1, b
):
    rng = random.Random(k)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(400)]
    texts += [texts[0]] * 200
    rng.shuffle(texts)
    queries = dict(
        enumerate([*texts[:20], *(generate_text(rng, 2) for _ in range(20)), "unknown"])
    )
    InvertedIndex.build(
        create_documents_df(spark, texts),
        str(tmp_path / "index"),
        postings_per_shard=800,
    )
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    assert index.shard_count > 8
    result_df = search(
        index,
        create_df(spark, queries.items(), "query_id long, text string"),
        k,
        k1,
        b,
        terms_per_task=300,
    )
    assert_top_k_matches(result_df, dict(enumerate(texts)), queries, k, k1, b)


def test_pruning_skips_most_documents(spark, sample_tables, tmp_path):
    index = InvertedIndex.build(
        read_table(spark, sample_tables, "documents"), str(tmp_path / "index")
    )
    (shard,) = Shard.from_rows(index.shards.toArrow().to_batches())
    scorer = Bm25(index.document_count, index.mean_length)
    searcher = ShardSearch(shard, scorer, shard.terms, scorer.idf(shard.list_lengths))
    searcher.run(np.argsort(-shard.list_lengths)[[0, 5, 500, 1000]], TopK(5))
    assert 5 <= searcher.scored < index.document_count / 10


@pytest.mark.parametrize("batch_cells", [4000, 10**6])
def test_shared_posting_lists_are_not_rescanned_per_query(
    spark, tmp_path, monkeypatch, batch_cells
):
    monkeypatch.setattr("larder.llm.bm25._BATCH_CELLS", batch_cells)
    rng = random.Random(3)
    texts = [
        " ".join(f"t{n % 10}w{rng.randrange(40)}" for _ in range(rng.randint(5, 60)))
        for n in range(803)
    ]
    index = InvertedIndex.build(
        create_documents_df(spark, texts).coalesce(1), str(tmp_path / "index")
    )
    (shard,) = Shard.from_rows(index.shards.toArrow().to_batches())
    scorer = Bm25(index.document_count, index.mean_length)
    idf = scorer.idf(shard.list_lengths)
    term_ids = np.repeat(np.arange(len(shard.terms)), shard.list_lengths)
    scores = np.zeros((len(texts), len(idf)), np.int64)
    posting_scores = scorer.units(
        idf[term_ids], shard.frequencies, shard.doc_lengths[shard.documents]
    )
    scores[shard.doc_ids[shard.documents], term_ids] = posting_scores

    query_masks = scores[::10] > 0
    searcher = ShardSearch(shard, scorer, shard.terms, idf)
    top_k = TopK(5, len(query_masks))
    searcher.run(np.nonzero(query_masks)[1], top_k, query_masks.sum(axis=1))
    expected = query_masks @ scores.T
    assert (
        top_k.doc_ids.tolist() == np.argsort(-expected, kind="stable")[:, :5].tolist()
    )
    assert (
        top_k.scores.tolist()
        == np.take_along_axis(expected, top_k.doc_ids, axis=1).tolist()
    )
    assert searcher.visited < (query_masks @ shard.list_lengths).sum() / 10
    assert searcher.scored < expected.size / 50


def test_shard_without_query_terms_returns_no_matches(spark, tmp_path):
    texts = [None, "", "a b", "c", "b b", "!"]
    index = InvertedIndex.build(
        create_documents_df(spark, texts).repartitionByRange(6, "doc_id"),
        str(tmp_path / "index"),
    )
    result_df = search(
        index, create_df(spark, [(1, "b")], "query_id long, text string")
    )
    assert_top_k_matches(result_df, dict(enumerate(texts)), {1: "b"}, 10)


def test_handles_empty_corpus_or_query_set(spark, no_documents, tmp_path):
    queries_df = create_df(spark, [(1, "a b")], "query_id long, text string")
    assert (
        search(
            InvertedIndex.build(no_documents, str(tmp_path / "empty")), queries_df
        ).collect()
        == []
    )
    assert (
        search(
            InvertedIndex.build(
                create_documents_df(spark, ["a"]), str(tmp_path / "one")
            ),
            queries_df.limit(0),
        ).collect()
        == []
    )


def test_query_returns_exact_top_ten(spark, sample_tables):
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 50 == 0}
    assert_top_k_matches(best_bm25_matches(spark, sample_tables), texts, queries, 10)
