"""Monthly sales by department and aisle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import month_start
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.operators.rollups import rollup_totals
from larder.sources.named_tables import read_lines, read_products

_LEVELS = ["order_month", "department_id", "aisle_id"]
_GRAINS = ["total", "month", "department", "aisle"]


def rollup_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, units and exact distinct order and client counts by month, department and aisle, and overall.

    `grain` distinguishes subtotals from unmatched products, whose department and aisle are also null.
    """
    product_hierarchy = products.select("product_id", "department_id", "aisle_id")
    enriched_lines = lookup(lines, product_hierarchy, ["product_id"]).withColumn(
        "order_month", month_start("order_date")
    )
    sums = {"line_count": F.lit(1), "units": F.col("quantity")}
    distinct_counts = {"order_count": "order_id", "client_count": "client_id"}
    totals = rollup_totals(enriched_lines, _LEVELS, sums, distinct_counts)
    return totals.select(
        F.get(F.lit(_GRAINS), "depth").alias("grain"), *_LEVELS, *sums, *distinct_counts
    )


def find_best_sellers(
    lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by units sold per aisle and month, breaking ties by lowest product ID."""
    by_month_and_product = lines.groupBy(
        month_start("order_date").alias("order_month"), "product_id"
    )
    products_with_aisle = products.filter(F.col("aisle_id").isNotNull())
    sales = by_month_and_product.agg(F.sum("quantity").alias("units")).join(
        products_with_aisle, "product_id"
    )
    top_products = top_n_per_group(
        sales,
        ["order_month", "aisle_id"],
        [F.desc("units"), "product_id"],
        top_n,
        "product_rank",
    )
    return top_products.select(
        "order_month", "aisle_id", "product_rank", "product_id", "product_name", "units"
    )


def department_units_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly sales by department and aisle, with subtotals and a grand total."""
    return rollup_sales(read_lines(spark, sf_dir), read_products(spark, sf_dir))


def top_products_per_aisle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five best-selling products per aisle and month."""
    return find_best_sellers(read_lines(spark, sf_dir), read_products(spark, sf_dir))
