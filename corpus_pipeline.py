"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the last preserve the
columns of `docs`. Every stage drops rows with a null `doc_id` and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.llm.importance import importance_resample
from larder.llm.jaccard_join import cluster_near_duplicates
from larder.llm.mixing import mix_sources, extract_mixed_texts
from larder.llm.packing import pack_pieces
from larder.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER,
    repeating_weights,
)
from larder.llm.rows import with_replaced_text, exclude_doc_ids
from larder.llm.substring_dedup import remove_repeated_substrings
from larder.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from larder.sources.named_tables import read_table
from larder.storage.scratch import materialize, stored_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, dropping texts that are null or have no words. Deduplicates on doc_id."""
    resampled_df = importance_resample(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, resampled_df.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per cluster (80% Jaccard similarity on 5-word shingles) and all texts with no words."""
    return exclude_doc_ids(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 50 or more words, dropping any document that loses all its words."""
    return with_replaced_text(
        docs,
        remove_repeated_substrings(docs).filter("n_removed = 0 OR n_removed < n_words"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero to three rows per document. Texts with no words are dropped."""
    return with_replaced_text(
        docs, extract_mixed_texts(docs, mix_sources(docs, repeating_weights))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids`, sequence and offset of each chunk of each row, including duplicates and empty texts."""
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    with stored_steps(spark) as steps:
        for _, stage in STAGES[:-1]:
            docs = steps.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
