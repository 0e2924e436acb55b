"""Trial run of the relational warehouse: publish two days of products to one table with a declared schema."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from larder.model.shop import FIRST_LOAD_DAY, remap_departments
from larder.model.warehouse import DIM_PRODUCTS
from larder.operators.days import filter_latest_day
from larder.plans.shop_load import JOB
from larder.sinks.database import DatabaseWarehouse
from larder.sinks.warehouse import Warehouse, publish
from larder.sources.named_tables import read_table
from larder.sources.sqlite import shared_database
from larder.storage.lake import Lake
from larder.storage.load_log import WAREHOUSE
from larder.storage.scratch import materialize


def publish_products(
    lake: Lake, warehouse: Warehouse, products_df: DataFrame, day: date
) -> None:
    """Publish a day's source products directly to the warehouse and log the row counts."""
    remapped_df = remap_departments(products_df)
    lake.log.single_step(
        JOB,
        day,
        "products",
        WAREHOUSE,
        lambda: publish(lake, warehouse, remapped_df, DIM_PRODUCTS, day),
    )


def warehouse_database_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the latest snapshot and then the current products to a trial database, and return the final table."""
    lake = Lake.trial(spark)
    previous_df = (
        filter_latest_day(read_table(spark, sf_dir, "product_snapshots"))
        .drop("ds")
        .distinct()
    )
    with shared_database(spark) as database:
        warehouse = DatabaseWarehouse(database)
        publish_products(
            lake, warehouse, previous_df, FIRST_LOAD_DAY - timedelta(days=1)
        )
        publish_products(
            lake, warehouse, read_table(spark, sf_dir, "shop_products"), FIRST_LOAD_DAY
        )
        return materialize(warehouse.read(DIM_PRODUCTS.name))
