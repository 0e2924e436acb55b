"""Tests for substring deduplication against a brute-force count of word n-grams."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark import TaskContext

from larder.llm.queries import deduplicated_substrings
from larder.llm.sql import KEPT_WORDS_SQL
from larder.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_intervals,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import create_documents_df, split_words


def deduplicate_brute_force(texts: dict, window: int) -> dict:
    doc_words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    doc_ngrams = {
        key: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for key, words in doc_words.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    expected = {}
    for doc_id, words in doc_words.items():
        removed_indices = {
            i + j
            for i, ngram in enumerate(doc_ngrams[doc_id])
            if counts[ngram] > 1
            for j in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        expected[doc_id] = (
            len(words),
            len(removed_indices),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_words,
        )
    return expected


def index_results_by_doc_id(rows) -> dict:
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            [*map(tuple, row.intervals)],
            split_words(row.text),
        )
        for row in rows
    }


def test_handles_edge_case_documents(odd_documents, odd_rows):
    texts = {row[0]: row[1] for row in odd_rows}
    rows = remove_repeated_substrings(odd_documents, 35, slice_bytes=100_000).collect()
    assert index_results_by_doc_id(rows) == deduplicate_brute_force(texts, 35)
    assert all(row.text == texts[row.doc_id] for row in rows if not row.n_removed)


@pytest.mark.parametrize("window", [1, 7])
def test_removes_duplicates_within_and_across_slices(spark, window):
    rng = random.Random(window)
    vocabulary = "abc" if window > 1 else [str(number) for number in range(2000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(80)]
    rows = remove_repeated_substrings(
        create_documents_df(spark, texts), window, slice_bytes=300
    ).collect()
    assert index_results_by_doc_id(rows) == deduplicate_brute_force(
        dict(enumerate(texts)), window
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_substrings(
        create_documents_df(spark, [" x\n\na b c\ty  z\n", "a\tb\nc"]), 3
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [" x\n\ny  z\n", ""]


def test_task_retry_does_not_double_count_windows(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    texts = ["a b c d", "e f g h", "b c d e", "i j k l"]
    documents_df = create_documents_df(spark, texts)
    intervals_df = find_repeated_intervals(
        documents_df.mapInArrow(fail_once, documents_df.schema), 3
    ).orderBy("doc_id")
    assert [row.n_removed for row in intervals_df.collect()] == [3, 0, 3, 0]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_substrings(no_documents).collect() == []


def test_rejects_zero_window_size(no_documents):
    with pytest.raises(ValueError, match="window"):
        find_repeated_intervals(no_documents, 0)


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        deduplicated_substrings(spark, sample_tables), KEPT_WORDS_SQL, sample_tables
    )
