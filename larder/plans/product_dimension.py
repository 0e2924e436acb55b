"""Track the product dimension's history, which the daily load's full overwrite discards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import (
    FIRST_LOAD_DAY,
    PRODUCT_ATTRIBUTES,
    PRODUCT_SCHEMA,
    remap_departments,
)
from larder.operators.days import filter_latest_day
from larder.operators.versions import (
    join_as_of,
    merge_snapshot,
    compute_snapshot_changes,
    build_version_history,
)
from larder.sources.named_tables import read_lines, read_table
from larder.storage.lake import Lake
from larder.storage.tables import BlueGreenTable


def initialize_dimension(dimension: BlueGreenTable, snapshots: DataFrame) -> int:
    """Initialize a mergeable dimension from the latest snapshot, and return its row count."""
    products = remap_departments(filter_latest_day(snapshots)).distinct()
    audit_columns = [
        F.lit("keep").alias("merge_action"),
        F.col("ds").alias("updated_on"),
    ]
    return dimension.replace(
        products.select("product_id", *PRODUCT_ATTRIBUTES, *audit_columns)
    )


def merge_products(dimension: BlueGreenTable, products: DataFrame, day: date) -> int:
    """Merge the day's source products into the dimension, retaining deleted products, and return its row count.

    Days must be merged in chronological order: an older snapshot would revert later changes.
    """
    if day.isoformat() < (dimension.label() or ""):
        raise ValueError(
            f"the dimension already holds {dimension.label()}, which is later than {day}"
        )
    existing = dimension.read_or_empty(
        f"{PRODUCT_SCHEMA}, merge_action string, updated_on date"
    )
    merged = merge_snapshot(
        existing, remap_departments(products), "product_id", PRODUCT_ATTRIBUTES, day
    )
    return dimension.replace(merged, label=day.isoformat())


def product_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of the source product table."""
    return compute_snapshot_changes(
        read_table(spark, sf_dir, "product_snapshots"), "product_id", PRODUCT_ATTRIBUTES
    )


def dim_products_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge today's products into yesterday's dimension, rerun the merge, and return the dimension."""
    dimension = Lake.trial(spark).merged_products
    initialize_dimension(dimension, read_table(spark, sf_dir, "product_snapshots"))
    products = read_table(spark, sf_dir, "shop_products")
    merge_products(dimension, products, FIRST_LOAD_DAY)
    merge_products(dimension, products, FIRST_LOAD_DAY)
    return dimension.read()


def dim_products_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 dimension holding every product version with its validity range."""
    snapshots = remap_departments(read_table(spark, sf_dir, "product_snapshots"))
    dimension = Lake.trial(spark).table("warehouse", "dim_products_history")
    dimension.replace(
        build_version_history(snapshots, "product_id", PRODUCT_ATTRIBUTES)
    )
    return dimension.read()


def orders_as_of_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order line to its product's aisle and department as of the order date."""
    lines = read_lines(spark, sf_dir).select(
        "order_id", "product_id", "quantity", "order_date"
    )
    snapshots = remap_departments(read_table(spark, sf_dir, "product_snapshots"))
    return join_as_of(
        lines, "order_date", snapshots, "product_id", ["aisle_id", "department_id"]
    )
