"""Test Sainte-Lague apportionment against sequential allocation, and source mixing against its targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    extract_mixed_texts,
    sainte_lague,
)
from larder.llm.queries import mixed_sources, repeating_weights
from tests.comparing import to_multiset
from tests.llm.corpora import create_df, generate_text, split_words


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_apportionment_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
            )
        ] += 1
    assert sainte_lague([Fraction(vote) for vote in votes], seats) == allocated


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_capped_targets(Fraction(800), [5, 2, 1], [30, 300, 2070]) == [
        30,
        300,
        470,
    ]
    assert allocate_capped_targets(
        Fraction(800), [5, 2, 1, 0], [200, 900, 900, 900]
    ) == [200, 400, 200, 0]
    assert allocate_capped_targets(Fraction(800), [5, 2], [0, 100]) == [0, 100]


def test_handles_edge_case_documents(odd_documents, odd_rows):
    mix = mix_sources(odd_documents, repeating_weights)
    rows_by_id = {row.doc_id: row for row in mix.documents.collect()}
    assert {key: row.size for key, row in rows_by_id.items()} == {
        row[0]: len(split_words(row[1])) for row in odd_rows
    }

    sources = ["", "Zeitung", "books", "web", None]
    rows_by_source = [
        [rows_by_id[row[0]] for row in odd_rows if row[3] == source]
        for source in sources
    ]
    sizes = [sum(row.size for row in source_rows) for source_rows in rows_by_source]
    targets = allocate_capped_targets(
        Fraction(sum(sizes)), [5, 2, 1, 5, 2], [3 * size for size in sizes]
    )
    for source_rows, size, target in zip(rows_by_source, sizes, targets, strict=True):
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= mix.block_words
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    texts = {row[0]: row[1] for row in odd_rows}
    word_counts = Counter()
    for row in extract_mixed_texts(odd_documents, mix).collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {
        key: row.taken for key, row in rows_by_id.items() if row.taken
    }


@pytest.fixture(scope="module")
def three_sources(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 200)), "abc"[doc_id % 3])
        for doc_id in range(600)
    ]
    return create_df(spark, rows, "doc_id long, text string, source string")


def test_shards_match_target_mix_and_spans_fill_quotas(three_sources):
    mix = mix_sources(three_sources, {"a": 3, "b": 1}, shards=5, block_words=16)
    quotas = {(row.source, row.shard): row for row in mix.quotas.collect()}
    for shard in range(5):
        assert abs(quotas["a", shard].blocks - 3 * quotas["b", shard].blocks) <= 4
        assert quotas["c", shard].blocks == 0
    word_counts = Counter()
    for span in mix.spans.collect():
        word_counts["abc"[span.doc_id % 3], span.shard] += span.stop - span.start
    assert word_counts == {
        key: 16 * row.blocks for key, row in quotas.items() if row.blocks
    }


def test_selection_depends_on_seed_not_partitioning(three_sources):
    def collect_selection(docs_df, seed):
        return to_multiset(
            mix_sources(docs_df, repeating_weights, share=0.4, seed=seed).documents
        )

    assert (
        collect_selection(three_sources.repartition(7), 1)
        == collect_selection(three_sources, 1)
        != collect_selection(three_sources, 2)
    )


def test_handles_empty_corpus(no_documents):
    mix = mix_sources(no_documents, repeating_weights)
    assert mix.documents.collect() == mix.spans.collect() == mix.quotas.collect() == []


def test_query_preserves_total_word_count(spark, sample_tables):
    corpus_words, sampled_words = (
        mixed_sources(spark, sample_tables).groupBy().sum("size", "taken").first()
    )
    assert sampled_words == pytest.approx(corpus_words, rel=1e-3)
