"""Discover the tables to load from the source database's catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.model.shop import resolve_target_table
from larder.sources.named_tables import read_table

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")


def get_base_tables(catalog: DataFrame) -> DataFrame:
    """Return (table_schema, table_name) for the shop's base tables, excluding views and system tables."""
    is_user_table = (F.col("table_type") == "BASE TABLE") & ~F.col("table_schema").isin(
        *SYSTEM_SCHEMAS
    )
    return catalog.filter(is_user_table).select("table_schema", "table_name")


def list_tables(catalog: DataFrame) -> DataFrame:
    """Return one row with the sorted, comma-separated base table names (null if none) and their count."""
    table_names = F.array_join(F.sort_array(F.collect_list("table_name")), ",")
    return get_base_tables(catalog).agg(
        F.when(F.count("*") > 0, table_names).alias("table_list"),
        F.count("*").alias("table_count"),
    )


def route_tables(catalog: DataFrame) -> DataFrame:
    """Map each base table to its warehouse target.

    `collides` flags tables that share a target. `splits` flags names containing a comma, which would be
    split incorrectly in a comma-separated list.
    """
    routed = get_base_tables(catalog).withColumn(
        "target", resolve_target_table(F.col("table_name"))
    )
    return routed.select(
        "*",
        (F.count("*").over(Window.partitionBy("target")) > 1).alias("collides"),
        F.col("table_name").contains(",").alias("splits"),
    )


def catalog_table_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source's base tables as a comma-separated list."""
    return list_tables(read_table(spark, sf_dir, "source_catalog"))


def catalog_table_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target of each source base table, flagging tables that would overwrite each other."""
    return route_tables(read_table(spark, sf_dir, "source_catalog"))
