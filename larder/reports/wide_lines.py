"""A denormalized table of order lines with their dimension names, for tools that do not support joins."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import (
    add_new_aisles,
    add_new_departments,
    remap_departments,
    filter_valid_order_lines,
)
from larder.operators.joins import lookup
from larder.operators.rules import Rule
from larder.operators.sizing import broadcast_room
from larder.session import default_settings
from larder.sources.shop import ExportSource, ShopSource
from larder.storage.lake import Lake
from larder.storage.scratch import materialize, materialize_and_count

DENORMALIZED_COLUMNS = [
    "order_id",
    "order_date",
    "quantity",
    "client_id",
    "fullname",
    "product_id",
    "product_name",
    "aisle",
    "department",
    "store_name",
]


def _completed(names: DataFrame, key: str, add_rows: Rule) -> DataFrame:
    """Append the rows from `add_rows` whose key is not already in `names`, so each id maps to one name."""
    return names.unionByName(add_rows(names.limit(0)).join(names, key, "left_anti"))


def _find_hot_products(lines: DataFrame, products: DataFrame, most: int) -> DataFrame:
    """Return up to `most` products with the highest order line counts."""
    line_counts = materialize(
        lines.groupBy("product_id").agg(F.count("*").alias("lines"))
    )
    # Safe to collect: n order lines produce at most sqrt(2n) distinct line counts.
    histogram = sorted(line_counts.groupBy("lines").count().collect(), reverse=True)
    running_totals = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (
            row.lines
            for row, total in zip(histogram, running_totals, strict=True)
            if total > most
        ),
        0,
    )
    return materialize(
        products.join(
            line_counts.filter(F.col("lines") > cutoff), "product_id", "left_semi"
        )
    )


def denormalize_lines(source: ShopSource) -> DataFrame:
    """Join order lines to their dimensions, returning exactly one row per line. Unmatched ids get null names.

    Shuffling by product splits orders across partitions, so it writes far more bytes than shuffling by client. If the
    product table is too large to broadcast, hot products are broadcast and only other lines are shuffled by product.
    """
    aisles = _completed(source.read("aisles"), "aisle_id", add_new_aisles)
    departments = _completed(
        source.read("departments"), "department_id", add_new_departments
    )
    joined = lookup(remap_departments(source.read("products")), aisles, ["aisle_id"])
    joined = lookup(joined, departments, ["department_id"])
    products, product_count = materialize_and_count(
        joined.select("product_id", "product_name", "aisle", "department")
    )
    clients = source.read("clients").select("client_id", "fullname")
    stores = source.read("stores").select("store_id", "store_name")

    def enrich(
        lines: DataFrame, join_products: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        enriched = join_products(lookup(lines, clients, ["client_id"]))
        return lookup(enriched, stores, ["store_id"], skewed_like=lines).select(
            DENORMALIZED_COLUMNS
        )

    def enrich_via_lookup(lines: DataFrame) -> DataFrame:
        return enrich(
            lines, lambda df: lookup(df, products, ["product_id"], skewed_like=lines)
        )

    lines = filter_valid_order_lines(source.read("orders"))
    broadcast_fraction = broadcast_room(products)
    if not 0 < broadcast_fraction < 1:
        return enrich_via_lookup(lines)
    hot_products = _find_hot_products(
        lines, products, int(broadcast_fraction * product_count)
    )
    hot_ids = F.broadcast(hot_products.select("product_id"))
    hot_df, cold_df = (
        lines.join(hot_ids, "product_id", how) for how in ("left_semi", "left_anti")
    )
    return enrich(
        hot_df, lambda df: df.join(F.broadcast(hot_products), "product_id")
    ).union(enrich_via_lookup(cold_df))


def read_wide_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build denormalized order lines from the tables in `folder`, for the caller to write."""
    return denormalize_lines(ExportSource(spark, folder))


def order_lines_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the denormalized reporting table and return it."""
    table = Lake.trial(spark).table("reports", "order_lines_wide")
    # The table is mostly name columns whose cardinality is too high for Parquet dictionary encoding.
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        table.replace(read_wide_lines(spark, sf_dir))
    return table.read()
