"""Replay historical order snapshots into a date-partitioned fact table to measure how much each load rewrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.model.shop import get_csv_schema, filter_valid_order_lines
from larder.model.warehouse import FACT_ORDERS
from larder.operators.days import get_distinct_days
from larder.operators.validation import filter_valid_rows
from larder.sinks.changed_days import replace_changed_days
from larder.sources.csv_files import filter_data_files, get_valid_records, read_records
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.scratch import create_scratch_folder
from larder.storage.tables import DatePartitionedTable, create_empty_df

_REWRITE_SCHEMA = "ds date, order_date date, rows_before bigint, rows_after bigint"


def replay_order_snapshots(
    fact_table: DatePartitionedTable, files_df: DataFrame
) -> DataFrame:
    """Publish each CSV order snapshot in sequence, and return the order dates rewritten by each load (`ds`)."""
    # Partition by snapshot date so that each iteration reads only its own partition.
    staging_table = DatePartitionedTable(
        fact_table.spark, create_scratch_folder(fact_table.spark, "snapshots")
    )
    staging_table.replace(
        read_records(filter_data_files(files_df, "orders"), get_csv_schema("orders"))
    )
    rewrites_df = create_empty_df(fact_table.spark, StructType.fromDDL(_REWRITE_SCHEMA))
    for day in get_distinct_days(staging_table.read()):
        order_lines_df = filter_valid_order_lines(
            get_valid_records(staging_table.read_days([day]))
        )
        diff_df = replace_changed_days(
            fact_table, filter_valid_rows(order_lines_df, FACT_ORDERS)
        )
        rewrites_df = rewrites_df.unionByName(
            diff_df.filter("differ").drop("differ").withColumn("ds", F.lit(day))
        )
    return rewrites_df


def fact_orders_changed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order dates changed by each daily snapshot, which are the only partitions its load rewrites."""
    fact_table = Lake.trial(spark).daily_table(
        "warehouse", FACT_ORDERS.name, FACT_ORDERS.dated_by
    )
    return replay_order_snapshots(fact_table, read_table(spark, sf_dir, "bronze_files"))
