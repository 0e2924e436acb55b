"""Data quality checks on raw bronze CSV files, given as rows of (file_path, file_text)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.calendar import day_sequence
from larder.functions.csv_text import extract_first_line, split_fields
from larder.functions.day_folders import (
    is_data_file,
    extract_day_from_path,
    extract_table_from_path,
)
from larder.functions.parsing import is_decimal, parse_day
from larder.sources.csv_files import filter_data_files, split_record_chunks
from larder.sources.named_tables import read_table
from larder.storage.scratch import materialize

_SNAPSHOT_KEY = ["table_name", "ds"]

# Bit flags for the candidate column types, narrowest first.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _DATE: "date"}


def build_folder_inventory(files: DataFrame) -> DataFrame:
    """Count files and bytes per table for every day in bronze's date range, flagging `missing` days.

    `stray_files` counts files in a day folder that no load reads, such as leftovers from interrupted writes.
    """
    path = F.col("file_path")
    size = F.when(is_data_file(path), F.octet_length("file_text").cast("bigint"))
    stats = materialize(
        files.select(
            extract_table_from_path(path).alias("table_name"),
            extract_day_from_path(path).alias("ds"),
            size.alias("size"),
        )
        .filter(F.col("ds").isNotNull())
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            F.count("size").alias("data_files"),
            F.count_if(F.col("size").isNull()).alias("stray_files"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("largest_bytes"),
        )
    )
    date_bounds = {
        "first": stats.agg(F.min("ds")).scalar(),
        "last": stats.agg(F.max("ds")).scalar(),
    }
    tables = stats.select("table_name").distinct().withColumns(date_bounds)
    expected = tables.select(
        "table_name", F.explode(day_sequence(F.col("first"), F.col("last"))).alias("ds")
    )
    return (
        expected.join(stats, _SNAPSHOT_KEY, "left")
        .fillna(0)
        .withColumn("missing", F.col("data_files") == 0)
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns 'added' or 'removed' in each snapshot relative to the table's previous snapshot."""
    header = F.split(extract_first_line(F.col("file_text")), ",")
    column_names = filter_data_files(files).select(
        *_SNAPSHOT_KEY, F.explode(header).alias("name")
    )
    snapshots = column_names.groupBy(_SNAPSHOT_KEY).agg(
        F.collect_set("name").alias("now")
    )
    window = Window.partitionBy("table_name").orderBy("ds")
    lagged = snapshots.withColumns(
        {"previous_ds": F.lag("ds").over(window), "before": F.lag("now").over(window)}
    )
    changed_columns = F.concat(
        F.array_except("now", "before"), F.array_except("before", "now")
    )
    change_kind = F.when(
        F.array_contains("now", F.col("column_name")), "added"
    ).otherwise("removed")
    return lagged.withColumn("column_name", F.explode(changed_columns)).select(
        *_SNAPSHOT_KEY, "previous_ds", "column_name", change_kind.alias("change_kind")
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each snapshot.

    Records with the wrong number of fields are ignored. A column with no values defaults to string.
    """
    chunks = split_record_chunks(
        filter_data_files(files).select(*_SNAPSHOT_KEY, "file_text")
    )
    records = chunks.withColumn("record", F.explode_outer("items")).withColumn(
        "text", split_fields(F.col("record"))
    )
    # Fall back to an empty array so that arrays_zip still emits the header's column names.
    valid_fields = F.when(
        F.array_size("text") == F.array_size("header"), F.col("text")
    ).otherwise(F.array())
    cells = records.withColumn("text", valid_fields).select(
        *_SNAPSHOT_KEY, F.inline(F.arrays_zip("header", "text"))
    )

    text = F.col("text")
    number = text.try_cast("bigint")
    numeric_mask = (
        F.when(text.contains(".") | number.isNull(), _DOUBLE)
        .when(number.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .otherwise(_BIGINT | _DOUBLE)
    )
    type_mask = (
        F.when(is_decimal(text), numeric_mask)
        .when(parse_day(text).isNotNull(), _DATE)
        .when(text != "", 0)
    )
    column_stats = cells.groupBy(
        *_SNAPSHOT_KEY, F.col("header").alias("column_name")
    ).agg(F.count_if(text != "").alias("filled"), F.bit_and(type_mask).alias("types"))
    candidates = (
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for bit, name in _TYPE_NAMES.items()
    )
    return column_stats.withColumn(
        "inferred_type", F.coalesce(*candidates, F.lit("string"))
    ).drop("types")


def bronze_folder_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the contents of bronze's day folders and the days with no snapshot."""
    return build_folder_inventory(read_table(spark, sf_dir, "bronze_files"))


def bronze_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the columns added or removed between consecutive bronze snapshots."""
    return detect_schema_drift(read_table(spark, sf_dir, "bronze_files"))


def bronze_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each bronze snapshot from all of its values."""
    return infer_types(read_table(spark, sf_dir, "bronze_files"))
