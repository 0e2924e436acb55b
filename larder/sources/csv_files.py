"""Parse bronze CSV snapshots, given as (file_path, file_text) rows, into typed and validated records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.arrays import chunk_array
from larder.functions.csv_text import split_fields, split_records
from larder.functions.day_folders import (
    is_data_file,
    extract_day_from_path,
    extract_table_from_path,
)
from larder.functions.parsing import parse_as
from larder.operators.sizing import rebalance


def filter_data_files(files: DataFrame, table: str | None = None) -> DataFrame:
    """Filter to snapshot data files, optionally for a single table, and add their `table_name` and `ds`."""
    path = F.col("file_path")
    if table is not None:
        files = files.filter(path.startswith(f"{table}/"))
    data_files = files.filter(is_data_file(path)).withColumns(
        {"table_name": extract_table_from_path(path), "ds": extract_day_from_path(path)}
    )
    return data_files.filter(F.col("ds").isNotNull())


def split_record_chunks(files: DataFrame) -> DataFrame:
    """Split each file's records into bounded-size chunks that can be parsed independently.

    `file_text` is replaced by `header` (column names), `items` (records) and `items_before` (chunk offset). Every
    file yields at least one row, even if it has no records. A large file's chunks are distributed across tasks.
    """
    passthrough_columns = [name for name in files.columns if name != "file_text"]
    return rebalance(
        files.select(
            *passthrough_columns, split_records(F.col("file_text")).alias("lines")
        )
        .withColumn("header", split_fields(F.get("lines", 0)))
        .select(
            *passthrough_columns,
            "header",
            F.inline(chunk_array(F.col("lines"), skip=1)),
        )
    )


def read_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse data files into one row per record, with its `ds`, `file_path` and `record_no`.

    Schema columns are matched by name against each file's header; missing columns and empty fields
    become null, and extra columns are ignored. An invalid record has a `reject_reason` and keeps its raw text
    in `record`. A file with no records yields one row with a null `record_no`, so it can still be counted.
    Materialize or cache the result before filtering it, or each filter will reparse the text.
    """
    file_columns = ["ds", "file_path"]
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    # Use array functions for logic shared by all columns. Per-column expressions would make Spark
    # generate a method too large for the JVM to JIT-compile, which runs several times slower.
    raw_values = F.transform(
        "positions", lambda position: F.nullif(F.get("fields", position), F.lit(""))
    )
    records = (
        split_record_chunks(files.select(*file_columns, "file_text"))
        .withColumns({"width": F.size("header"), "positions": positions})
        .select(
            *file_columns,
            "width",
            "positions",
            "items_before",
            F.posexplode_outer("items").alias("index", "record"),
        )
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("texts", raw_values)
    )

    values = [
        parse_as(F.get("texts", i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    null_errors = F.array(
        *(
            F.when(F.col("values")[name].isNull(), f"{name}:type")
            for name in schema.names
        )
    )
    type_errors = F.zip_with(
        "texts", null_errors, lambda text, error: F.when(text.isNotNull(), error)
    )
    reason = F.when(F.array_size("fields") != F.col("width"), "field_count").otherwise(
        F.concat_ws("|", type_errors)
    )
    validated = records.withColumn("values", F.struct(*values)).withColumn(
        "reason", reason
    )
    return validated.select(
        *file_columns,
        (F.col("items_before") + F.col("index") + 1).alias("record_no"),
        "values.*",
        F.nullif("reason", F.lit("")).alias("reject_reason"),
        F.when(F.col("reason") != "", F.col("record")).alias("record"),
    )


def is_valid_record() -> Column:
    """Return a predicate that matches valid records in the output of `read_records`."""
    return F.col("record_no").isNotNull() & F.col("reject_reason").isNull()


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, keeping only `ds` and the schema columns."""
    return records.filter(is_valid_record()).drop(
        "file_path", "record_no", "reject_reason", "record"
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the source location, reject reason and raw text of each invalid record."""
    invalid_df = records.filter(F.col("reject_reason").isNotNull())
    return invalid_df.select("ds", "file_path", "record_no", "reject_reason", "record")
