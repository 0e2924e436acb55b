"""Detect duplicate keys in published dimensions, which cause star joins to fan out and overcount facts.

Source ids are unique, but the load appends aisles and departments without checking for id collisions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_table_spec
from larder.sources.shop import ExportSource, ShopSource


def find_ambiguous_keys(source: ShopSource) -> DataFrame:
    """Return each duplicate dimension key with its `dimension_rows`, `fact_rows` and `overcounted_units`."""

    def get_published_rows(table: str) -> DataFrame:
        return get_table_spec(table).published(source.read(table))

    sales = (
        get_published_rows("orders")
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .join(get_published_rows("products"), "product_id")
    )

    def find_duplicate_keys(table: str, key: str) -> DataFrame:
        duplicates = (
            get_published_rows(table).groupBy(key).count().filter(F.col("count") > 1)
        )
        totals = sales.groupBy(key).agg(
            F.sum("lines").alias("lines"), F.sum("units").alias("units")
        )
        return duplicates.join(totals, key, "left").select(
            F.lit(get_table_spec(table).target).alias("target"),
            F.col(key).alias("row_id"),
            F.col("count").alias("dimension_rows"),
            F.zeroifnull("lines").alias("fact_rows"),
            F.zeroifnull(F.col("units") * (F.col("count") - 1)).alias(
                "overcounted_units"
            ),
        )

    return find_duplicate_keys("aisles", "aisle_id").unionByName(
        find_duplicate_keys("departments", "department_id")
    )


def star_ambiguous_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report aisle and department ids that would be duplicated in the warehouse, and the sales double-counted."""
    return find_ambiguous_keys(ExportSource(spark, sf_dir))
