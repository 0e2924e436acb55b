"""Test importance resampling against held-out labels and expected sampling probabilities."""

import math

import pytest
from pyspark.sql import functions as F

from larder.llm.importance import gumbel_top_k, importance_resample
from larder.llm.queries import quality_selection
from larder.sources.named_tables import read_table
from tests.comparing import to_multiset
from tests.llm.corpora import create_df, split_words

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 2 = 0")
    held_out_df = labels_df.filter("doc_id % 2 = 1")
    eval_df = importance_resample(docs_df, train_df).join(held_out_df, "doc_id")
    keep_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.15


def test_samples_documents_in_proportion_to_weight(spark):
    scores_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "1 AS n_words", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    sample_counts = to_multiset(
        gumbel_top_k(scores_df, 4000).filter("kept").selectExpr("doc_id % 2")
    )
    assert sample_counts.total() == 4000
    assert sample_counts[1,] / 4000 == pytest.approx(0.75, abs=0.025)


def test_handles_edge_case_documents_and_labels(spark, odd_documents, odd_rows):
    labels_df = create_df(
        spark,
        [(20, 1), (20, 1), (21, 1), (22, 1), (12, 0), (23, None), (None, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    rows = importance_resample(odd_documents, labels_df).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in odd_rows
    )
    assert {row[2:] for row in rows if not row.n_words} == {(0.0, None, False)}
    ranked = sorted((row.rank, row.kept) for row in rows if row.n_words)
    assert ranked == [
        (rank, rank <= round(0.75 * len(ranked))) for rank in range(1, len(ranked) + 1)
    ]
    assert to_multiset(rows) == to_multiset(
        importance_resample(odd_documents.repartition(5), labels_df)
    )


def test_keeps_all_non_blank_documents_when_labels_are_empty(
    spark, odd_documents, no_documents
):
    labels_df = create_df(spark, [], LABEL_SCHEMA)
    assert all(
        row.kept == (row.n_words > 0)
        for row in importance_resample(odd_documents, labels_df).collect()
    )
    assert importance_resample(no_documents, labels_df).collect() == []


def test_query_returns_one_row_per_document(spark, sample_tables):
    docs_df = read_table(spark, sample_tables, "documents")
    assert to_multiset(
        quality_selection(spark, sample_tables).select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))
