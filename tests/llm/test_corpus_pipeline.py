"""Test the effect of each pipeline stage and its handling of edge-case and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from larder.sources.named_tables import read_table
from larder.storage.scratch import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, split_words


def run_all_stages(spark, docs_df, data_dir) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    return results


def test_removes_injected_duplicates_and_spam_but_keeps_clean_documents(
    spark, sample_tables
):
    docs_df = read_table(spark, sample_tables, "documents")
    high_quality_df = docs_df.join(
        read_table(spark, sample_tables, "labels").filter("quality = 1"), "doc_id"
    )
    word_pool = [
        word
        for row in high_quality_df.filter("lang = 'en'").sort("doc_id").collect()
        for word in split_words(row.text)
    ]
    rng = random.Random(1)

    def sample_text(num_words: int) -> str:
        return " ".join(rng.choices(word_pool, k=num_words))

    # Synthetic documents: a clean one, its exact and near duplicates, two that share a passage, and spam.
    clean = sample_text(400)
    passage = sample_text(60)
    prefix = sample_text(200)
    suffix = sample_text(200)
    texts = [
        clean,
        clean,
        f"{clean} {sample_text(5)}",
        f"{prefix}\n{passage}",
        f"{passage} {suffix}",
        "BUY!! NOW!! " * 100,
    ]
    injected_df = create_df(
        spark,
        [(-6 + n, text, "en", "src0", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    filtered, deduplicated, trimmed, mixed, packed = run_all_stages(
        spark, docs_df.unionByName(injected_df), sample_tables
    )

    assert {row.doc_id for row in filtered if row.doc_id < 0} == {-6, -5, -4, -3, -2}
    assert {row.doc_id for row in deduplicated if row.doc_id < 0} == {-6, -3, -2}
    assert {row.doc_id: row.text for row in trimmed if row.doc_id < 0} == {
        -6: clean,
        -3: f"{prefix}\n",
        -2: suffix,
    }
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert (
        set(doc_counts) < {row.doc_id for row in trimmed}
        and max(doc_counts.values()) > 1
    )
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    weights = [
        55 * word_counts[source] / word_counts.total() for source in sorted(word_counts)
    ]
    assert weights == pytest.approx([*[5, 2, 1] * 6, 5, 2], abs=0.01)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == doc_counts


@pytest.fixture
def without_labels(spark, tmp_path):
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_documents(
    spark, odd_documents, odd_rows, without_labels, stage
):
    result_df = stage(spark, odd_documents, without_labels)
    assert result_df.dtypes == odd_documents.dtypes
    rows = result_df.collect()
    assert {(row.doc_id, row.lang, row.source) for row in rows} <= {
        (row[0], row[2], row[3]) for row in odd_rows
    }
    assert {value for row in rows for value in row[5:]} == {"clash"}
    keeps_blank_docs = stage in (
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.cut_repeated_passages,
    )
    assert sum(not split_words(row.text) for row in rows) == (
        4 if keeps_blank_docs else 0
    )


def test_empty_corpus_produces_no_sequences(spark, no_documents, without_labels):
    no_documents.write.parquet(f"{without_labels}/documents.parquet")
    assert corpus_pipeline.run(spark, without_labels).collect() == []
