"""Queries that apply each operator to a full table in a folder of Parquet tables."""

from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bm25, warc
from larder.llm.importance import importance_resample
from larder.llm.inverted_index import InvertedIndex
from larder.llm.jaccard_join import cluster_near_duplicates
from larder.llm.language_id import fit_language_model, identify_languages
from larder.llm.mixing import Weights, mix_sources
from larder.llm.packing import pack_pieces
from larder.llm.prefix_forest import find_nearest_neighbours
from larder.llm.sharding import assign_shards
from larder.llm.substring_dedup import remove_repeated_substrings
from larder.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from larder.sources.named_tables import read_table
from larder.storage.scratch import create_scratch_folder, stored_steps

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def repeating_weights(sources: list[str | None]) -> Weights:
    """Assign a weight to each source, cycling through 5, 2, 1."""
    return dict(zip(sources, cycle([5, 2, 1]), strict=False))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words a corpus-sized mixture samples from each document, with at most three epochs per source."""
    return mix_sources(
        read_table(spark, folder, "documents"),
        repeating_weights,
        share=1.0,
        most_epochs=3,
    ).documents


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), words=4, threshold=0.85
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of its remaining words."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def best_bm25_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 50th document. Self-matches are allowed."""
    documents = read_table(spark, folder, "documents")
    queries = documents.filter("doc_id % 50 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    with stored_steps(spark) as steps:
        return bm25.search(
            InvertedIndex.build(documents, f"{steps.folder}/index"), queries, k=10
        )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged `held_out`, are excluded from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page inventory."""
    archive_path = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_path, captured=datetime.now(UTC)
    )
    return warc.build_page_inventory(warc.read_archives(spark, archive_path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning each piece's position and token ID checksum."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against text labelled high quality, and whether it is resampled."""
    return importance_resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in eight shards balanced by byte size, co-locating identical texts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    checksum = {"text_crc32": F.crc32(text_bytes)}
    sharded = assign_shards(
        documents,
        8,
        size=F.length(text_bytes) + 1,
        group=F.col("text"),
        carried=checksum,
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )
