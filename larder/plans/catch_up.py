"""Backfill a table's missed days. All days are loaded into bronze; only the latest into silver and the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.day_folders import format_day_folder_column
from larder.operators.sizing import cluster_for_write
from larder.plans.shop_load import JOB, ShopLoad
from larder.session import run_in_parallel
from larder.sinks.warehouse import Warehouse
from larder.sources.named_tables import read_table
from larder.storage import files
from larder.storage.lake import Lake
from larder.storage.load_log import BRONZE, SILVER, WAREHOUSE, WriteCounts


def backfill_table(
    lake: Lake, table: str, snapshots_df: DataFrame, warehouse: Warehouse | None = None
) -> None:
    """Backfill a table from daily snapshots identified by `ds`.

    A single write stages all date partitions, regardless of their number. Silver and the warehouse are
    skipped if they already contain a later day.
    """
    staging_dir = (
        f"{files.create_temporary_folder(lake.spark, lake.root, 'staging')}/days"
    )
    cluster_for_write(snapshots_df, "ds").write.parquet(staging_dir, partitionBy="ds")
    days = [
        date.fromisoformat(name.removeprefix("ds="))
        for name in files.list_names(lake.spark, staging_dir)
    ]
    schema = snapshots_df.drop("ds").schema

    def load_bronze(day: date) -> None:
        snapshot = lake.bronze(table, day)
        lake.log.single_step(
            JOB,
            day,
            table,
            BRONZE,
            lambda: WriteCounts(snapshot.adopt(f"{staging_dir}/ds={day}", schema)),
        )

    run_in_parallel(lake.spark, [partial(load_bronze, day) for day in days])
    if days and days[-1].isoformat() >= (lake.silver(table).label() or ""):
        ShopLoad(None, lake, days[-1], warehouse).run([table], [SILVER, WAREHOUSE])


def summarize_loaded_days(lake: Lake, table: str) -> DataFrame:
    """Return the bronze folder and the current row count per layer for each loaded day of a table."""

    def get_latest_row_count(layer: str) -> Column:
        return F.max_by("row_count", F.when(F.col("layer") == layer, F.col("attempt")))

    is_current = F.col("ds") == F.lit(lake.silver(table).label()).cast("date")
    steps_df = lake.log.completed_steps(JOB).filter(F.col("table_name") == table)
    return steps_df.groupBy("ds").agg(
        F.concat(F.lit(f"{table}/"), format_day_folder_column(F.col("ds"))).alias(
            "folder"
        ),
        F.zeroifnull(get_latest_row_count(BRONZE)).alias("bronze_rows"),
        F.zeroifnull(F.when(is_current, get_latest_row_count(SILVER))).alias(
            "silver_rows"
        ),
        F.zeroifnull(F.when(is_current, get_latest_row_count(WAREHOUSE))).alias(
            "warehouse_rows"
        ),
    )


def products_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all historical product snapshots and return the resulting row counts per layer."""
    lake = Lake.trial(spark)
    backfill_table(lake, "products", read_table(spark, sf_dir, "product_snapshots"))
    return summarize_loaded_days(lake, "products")
