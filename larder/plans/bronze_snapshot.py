"""Ingest the shop tables into bronze as CSV and compute control totals from the written files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from larder.functions.day_folders import format_day_folder
from larder.model.shop import SHOP_TABLES
from larder.plans.shop_load import create_trial_load
from larder.storage.load_log import BRONZE
from larder.storage.snapshots import SnapshotFormat


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return the row count, null count and total string length per column, used to detect data loss in a copy."""

    def build_totals(field: StructField) -> Column:
        value = F.col(field.name)
        is_string = isinstance(field.dataType, StringType)
        code_points = F.zeroifnull(F.sum(F.length(value))) if is_string else F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            code_points.cast("bigint").alias("code_points"),
        )

    return df.agg(F.array(*map(build_totals, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def shop_bronze_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each shop table as CSV, rerun the same day's load, and return the column totals of the files."""
    load = create_trial_load(spark, sf_dir, bronze_format=SnapshotFormat.CSV)
    load.run(SHOP_TABLES, [BRONZE])
    load.run(SHOP_TABLES, [BRONZE])
    report_dfs = (
        compute_column_totals(load.lake.bronze(table, load.day).read()).select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(f"{table}/{format_day_folder(load.day)}").alias("folder"),
            "row_count",
            "null_count",
            "code_points",
        )
        for table in SHOP_TABLES
    )
    return reduce(DataFrame.unionByName, report_dfs)
