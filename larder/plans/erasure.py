"""Erase clients that no longer exist in the source from an archive of raw CSV snapshots.

An archive is a directory of Parquet files with one (file_id, file_path, file_text) row per raw file. Unlike a lake
table, it retains no previous version: any Parquet file containing an erased record is replaced in place.
"""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.arrays import chunk_array
from larder.functions.csv_text import (
    extract_first_line,
    split_fields,
    split_lines,
    strip_line_ending,
)
from larder.functions.parsing import parse_integer
from larder.operators.joins import lookup
from larder.operators.sizing import rebalance, repartition_if_small
from larder.session import run_in_parallel, get_shuffle_partitions
from larder.sources.named_tables import read_table
from larder.storage import files
from larder.storage.lake import Lake
from larder.storage.scratch import materialize
from larder.storage.tables import BlueGreenTable

RAW_FILES_PER_STORED_FILE = 64

_CLIENT_DATA_PATH_PATTERN = r"\A(?:clients|orders)/"
_ERASURE_SCHEMA = "file_id bigint, erased_records bigint, kept_records bigint"
_REPLACE_BATCH_SIZE = 1000


def erase_unlisted_clients(
    archive_dir: str, clients_df: DataFrame, audit_table: BlueGreenTable
) -> DataFrame:
    """Delete records from the client and order files if their client_id is an integer missing from `clients_df`.

    All other text is preserved byte for byte. Returns `erased_records` and `kept_records` per client or order file.
    Erasures are logged to `audit_table` before any file changes, and each file is replaced atomically, so rerunning
    after an interruption completes the work without duplicate audit records.
    """
    archive_df = clients_df.sparkSession.read.parquet(archive_dir).withColumn(
        "stored_as", F.col("_metadata.file_name")
    )
    scanned_df = materialize(
        _find_unlisted_records(
            archive_df.filter(F.col("file_path").rlike(_CLIENT_DATA_PATH_PATTERN)),
            clients_df,
        )
    )
    counts_df = scanned_df.select(
        "file_id", F.size("erased").cast("long").alias("erased_records"), "kept_records"
    )
    audit_table.replace(
        audit_table.read_or_empty(_ERASURE_SCHEMA)
        .union(counts_df.filter("erased_records > 0"))
        .distinct()
    )

    affected_df = scanned_df.filter(F.size("erased") > 0)
    df = archive_df.join(affected_df, "stored_as", "left_semi").join(
        affected_df.select("file_id", "erased"), "file_id", "left"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "erased"
    )
    retained_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), ""
    )
    df = df.withColumn(
        "lines", F.when(F.col("erased").isNotNull(), split_lines(F.col("file_text")))
    )
    _replace_stored_files(
        archive_dir,
        df.withColumn("file_text", F.coalesce(retained_text, "file_text")).drop(
            "lines", "erased"
        ),
    )
    return counts_df


def _find_unlisted_records(archive_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Return the line indices to delete (`erased`) for each raw file, without persisting any record text."""
    file_keys = ["file_id", "stored_as"]
    text = F.col("file_text")
    id_index = (
        F.array_position(split_fields(extract_first_line(text)), "client_id").cast(
            "int"
        )
        - 1
    )
    chunks_df = rebalance(
        archive_df.select(
            *file_keys,
            id_index.alias("position"),
            F.inline(chunk_array(split_lines(text))),
        )
    )
    record = strip_line_ending(F.col("line"))
    lines_df = chunks_df.select(
        "*", F.posexplode_outer("items").alias("index", "line")
    ).select(
        *file_keys,
        (F.col("items_before") + F.col("index")).alias("index"),
        (record != "").alias("is_filled"),
        parse_integer(F.get(split_fields(record), "position")).alias("client_id"),
    )
    is_unlisted = F.col("client_id").isNotNull() & F.col("is_listed").isNull()
    return (
        lookup(
            lines_df,
            clients_df.select("client_id", F.lit(True).alias("is_listed")),
            ["client_id"],
        )
        .groupBy(*file_keys)
        .agg(
            F.collect_list(F.when(is_unlisted, F.col("index"))).alias("erased"),
            F.greatest(
                F.count_if(F.col("is_filled") & ~is_unlisted) - 1, F.lit(0)
            ).alias("kept_records"),
        )
    )


def _replace_stored_files(archive_dir: str, df: DataFrame) -> None:
    """Overwrite each archive file named in `stored_as` with its rows from `df`."""
    spark = df.sparkSession
    partitioned_df = df.withColumn("stored_as", F.hex("stored_as")).repartition(
        get_shuffle_partitions(spark), "stored_as"
    )
    with files.temporary_folder(spark, archive_dir, "_draft") as staging_dir:
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            f"{staging_dir}/files", partitionBy="stored_as"
        )

        def commit_file(folder: str) -> None:
            (staged_path,) = files.glob_paths(
                spark, f"{staging_dir}/files/{folder}/part-*"
            )
            files.replace_file(
                spark,
                staged_path,
                f"{archive_dir}/{bytes.fromhex(folder.removeprefix('stored_as=')).decode()}",
            )

        for batch in batched(
            files.list_names(spark, f"{staging_dir}/files"), _REPLACE_BATCH_SIZE
        ):
            run_in_parallel(spark, [partial(commit_file, folder) for folder in batch])


def bronze_client_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all raw files, erase clients missing from the source, and return the resulting client and order files."""
    lake = Lake.trial(spark)
    archive_dir = lake.path("bronze", "raw_files")
    raw_files_df = repartition_if_small(
        read_table(spark, sf_dir, "bronze_files")
    ).sortWithinPartitions("file_path")
    raw_files_df.write.option("maxRecordsPerFile", RAW_FILES_PER_STORED_FILE).parquet(
        archive_dir
    )
    counts_df = erase_unlisted_clients(
        archive_dir, read_table(spark, sf_dir, "shop_clients"), lake.erasures
    )
    return counts_df.join(
        spark.read.parquet(archive_dir).select("file_id", "file_text"), "file_id"
    )
