"""Tests for the ID handling and word splitting shared by all operators."""

from pyspark.sql import functions as F

from larder.llm.rows import deduplicate_by_key, select_texts, exclude_doc_ids
from larder.llm.words import word_count
from tests.comparing import to_multiset
from tests.llm.corpora import create_df, create_documents_df


def test_operators_and_stages_deduplicate_doc_ids_consistently(spark):
    rows = [
        (1, None, "a"),
        (1, "second", "a"),
        (1, "first", "b"),
        (2, None, None),
        (None, "none", "a"),
    ]
    documents_df = create_df(spark, rows, "doc_id long, text string, `odd.name` string")
    assert to_multiset(select_texts(documents_df)) == to_multiset(
        [(1, "first"), (2, None)]
    )
    assert to_multiset(
        exclude_doc_ids(documents_df, documents_df.limit(0))
    ) == to_multiset(rows[2:4])
    assert deduplicate_by_key(documents_df, "doc_id").count == 2


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text intentionally contains invalid UTF-8.
    documents_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert to_multiset(select_texts(documents_df)) == to_multiset([(0, "a\ufffd b")])


def test_word_count_respects_document_boundaries(spark):
    counts_df = create_documents_df(
        spark, ["a b", "c", "", None, " d\x0be\xa0f ", "g"], partitions=1
    ).select(word_count("text"))
    assert [count for (count,) in counts_df.collect()] == [2, 1, 0, 0, 2, 1]
