"""Read the input tables for checks and reports by name, from an export folder or a lake.

    shop_X              table X of the source database, unmodified
    source_catalog      the source database's catalog of relations
    product_snapshots   full snapshots of the products table, with the snapshot date in `ds`
    bronze_files        raw CSV snapshots, one row per file
    oos_responses       raw responses from the out-of-stock service
    oos_history         the feed's silver table

In an export folder, each table is stored as `NAME.parquet`, either a single file or a directory.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import (
    FIRST_LOAD_DAY,
    remap_departments,
    filter_valid_order_lines,
)
from larder.sources.raw_files import read_raw_files
from larder.storage.lake import Lake

SHOP_PREFIX = "shop_"


def export_path(folder: str, name: str) -> str:
    """Return the path of a table in an export folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a lake or an export folder, preserving its schema."""
    lake = Lake(spark, folder)
    return (
        _read_from_lake(lake, name)
        if lake.exists()
        else spark.read.parquet(export_path(folder, name))
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order lines that are valid for reporting."""
    return filter_valid_order_lines(read_table(spark, folder, "shop_orders"))


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the products with the warehouse's department mapping applied."""
    return remap_departments(read_table(spark, folder, "shop_products"))


def get_load_day(spark: SparkSession, folder: str) -> date:
    """Return the date tables should be current through: a lake's latest load date, else the trial run date."""
    lake = Lake(spark, folder)
    return (
        lake.log.read().agg(F.max("ds")).first()[0] if lake.exists() else FIRST_LOAD_DAY
    )


def _read_from_lake(lake: Lake, name: str) -> DataFrame:
    if name.startswith(SHOP_PREFIX):
        table = name.removeprefix(SHOP_PREFIX)
        return lake.bronze(table, lake.bronze_days(table)[-1]).read()
    if name == "product_snapshots":
        days = lake.bronze_days("products")
        snapshots = (
            lake.bronze("products", day).read().withColumn("ds", F.lit(day))
            for day in days
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshots
        )
    if name == "bronze_files":
        return read_raw_files(lake.spark, lake.bronze_root, pattern="*.csv")
    if name == "oos_responses":
        return lake.feed_documents.read().unionByName(lake.feed_errors.read())
    if name == "oos_history":
        return lake.feed_history.read()
    raise ValueError(
        f"a lake holds no table {name!r}; read it from a folder of exports"
    )
