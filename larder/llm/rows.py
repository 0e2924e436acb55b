"""Shared ID handling for the operators: drop rows with a null ID and deduplicate by ID."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.sizing import fits_broadcast, fits_hash_join
from larder.storage.scratch import materialize


class UniqueRows(NamedTuple):
    """A DataFrame with unique IDs, its row count and an upper bound on its size."""

    rows: DataFrame
    count: int
    size: int


def deduplicate_by_key(
    df: DataFrame, key: str, size: Column | None = None
) -> UniqueRows:
    """Drop rows with a null `key` and deduplicate the rest, keeping the row whose JSON representation sorts first.

    An initial aggregation checks for duplicate keys, so full rows are shuffled only when necessary. It
    also sums `size`, which callers use to choose a partition count.
    """
    df = df.filter(F.col(key).isNotNull())
    total_size = F.sum(F.lit(0) if size is None else size)
    row_count, distinct_count, total_size = df.agg(
        F.count("*"), F.count_distinct(key), F.zeroifnull(total_size)
    ).first()
    if distinct_count < row_count:
        first_row = F.min_by(
            F.struct("*"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        df = (
            df.groupBy(F.col(key).alias("key"))
            .agg(first_row.alias("row"))
            .select("row.*")
        )
    return UniqueRows(df, distinct_count, total_size)


def text_columns() -> list[Column]:
    """Return the `doc_id` and `text` columns, with invalid UTF-8 bytes converted to replacement characters."""
    return [
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    ]


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, deduplicated by `doc_id`."""
    return deduplicate_by_key(
        documents.select(*text_columns(), *extra_columns), "doc_id"
    ).rows


def select_texts_with_size(documents: DataFrame) -> UniqueRows:
    """Select `doc_id` and the unmodified `text`, deduplicated by `doc_id`, with size measured in bytes of text."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return deduplicate_by_key(texts, "doc_id", F.octet_length("text"))


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join wide rows to a materialized table with few rows per ID, avoiding a sort-merge join if it is small enough."""
    strategy = (
        "broadcast"
        if fits_broadcast(lookup_df)
        else "shuffle_hash" if fits_hash_join(lookup_df) else "merge"
    )
    return df.join(lookup_df.hint(strategy), key, how)


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    filtered = join_by_id(
        deduplicate_by_key(documents, "doc_id").rows,
        materialize(excluded.select("doc_id")),
        "left_anti",
    )
    return filtered.select(*_quote_column_names(documents))


def with_replaced_text(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace document text via an inner join with `texts` (doc_id, text), recomputing `n_chars` if present."""
    metadata = deduplicate_by_key(documents, "doc_id").rows.drop("text")
    updated = texts.select("doc_id", "text").join(metadata, "doc_id")
    if "n_chars" in documents.columns:
        updated = updated.withColumn(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return updated.select(*_quote_column_names(documents))


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
