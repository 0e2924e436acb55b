"""Load the calendar dimension into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import calendar_attributes, day_sequence
from larder.model.shop import FIRST_LOAD_DAY
from larder.model.warehouse import DIM_TIME
from larder.sinks.warehouse import LakeWarehouse, Warehouse
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.load_log import WAREHOUSE, WriteCounts

JOB = "calendar"


def build_calendar(orders_df: DataFrame, stockouts_df: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest order or stock-out date."""
    dates_df = orders_df.select(F.col("order_date").alias("day")).union(
        stockouts_df.select("feed_date")
    )
    date_range_df = dates_df.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    calendar_df = date_range_df.select(
        F.explode(day_sequence(F.col("first"), F.col("last"))).alias("action_date")
    )
    return calendar_df.withColumns(calendar_attributes(F.col("action_date"))).select(
        DIM_TIME.columns
    )


def load_calendar(
    lake: Lake,
    warehouse: Warehouse,
    orders_df: DataFrame,
    stockouts_df: DataFrame,
    day: date,
) -> None:
    """Overwrite the calendar dimension and record the step in the load log under `day`."""

    def overwrite_calendar() -> WriteCounts:
        row_count = warehouse.replace(
            DIM_TIME.name, build_calendar(orders_df, stockouts_df), DIM_TIME
        )
        return WriteCounts(row_count, target=DIM_TIME.name)

    lake.log.single_step(JOB, day, "time", WAREHOUSE, overwrite_calendar)


def dim_time_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the calendar for the date range of the orders and stock-out feed, and return the published table."""
    lake = Lake.trial(spark)
    warehouse = LakeWarehouse(lake)
    orders_df = read_table(spark, sf_dir, "shop_orders")
    stockouts_df = read_table(spark, sf_dir, "oos_history")
    load_calendar(lake, warehouse, orders_df, stockouts_df, FIRST_LOAD_DAY)
    return warehouse.read(DIM_TIME.name)
