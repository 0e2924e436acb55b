"""Referential integrity checks. The warehouse does not enforce foreign keys, so orphan keys are detected here."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import add_new_aisles, add_new_departments
from larder.sources.named_tables import read_products, read_table

# The referencing table's name, its DataFrame, the join key, and the referenced dimension with the same key column.
ForeignKey = tuple[str, DataFrame, str, DataFrame]


def find_orphan_keys(foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Return the values of each foreign key that are missing from its dimension, with their row counts.

    Rows are aggregated by key before the join, so a hot key contributes only one row to it.
    """

    def find_orphans(
        table: str, df: DataFrame, key: str, dimension_df: DataFrame
    ) -> DataFrame:
        counts = df.select(key).dropna().groupBy(key).count()
        return counts.join(dimension_df.select(key), key, "left_anti").select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).alias("missing_id"),
            F.col("count").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphans(*foreign_key) for foreign_key in foreign_keys),
    )


def star_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the foreign keys in orders, stock-outs and products that would have no dimension row after a load."""
    orders = read_table(spark, sf_dir, "shop_orders")
    products = read_products(spark, sf_dir)
    aisles = add_new_aisles(read_table(spark, sf_dir, "shop_aisles"))
    departments = add_new_departments(read_table(spark, sf_dir, "shop_departments"))
    return find_orphan_keys(
        [
            (
                "shop_orders",
                orders,
                "client_id",
                read_table(spark, sf_dir, "shop_clients"),
            ),
            ("shop_orders", orders, "product_id", products),
            (
                "shop_orders",
                orders,
                "store_id",
                read_table(spark, sf_dir, "shop_stores"),
            ),
            (
                "oos_history",
                read_table(spark, sf_dir, "oos_history"),
                "product_id",
                products,
            ),
            ("shop_products", products, "aisle_id", aisles),
            ("shop_products", products, "department_id", departments),
        ]
    )
