"""Maintain referential integrity between order facts and the client dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import normalize_name
from larder.model.shop import get_table_spec
from larder.operators.joins import lookup
from larder.operators.rules import remap_keys
from larder.session import run_in_parallel
from larder.sources.named_tables import read_lines, read_table
from larder.storage.lake import Lake
from larder.storage.scratch import materialize
from larder.storage.tables import BlueGreenTable

UNKNOWN_NAME = "unknown"
SAMPLE_FRACTION = 0.1


def add_inferred_members(dimension: BlueGreenTable, order_lines_df: DataFrame) -> int:
    """Insert a placeholder for each client ID missing from the dimension, and return the number inserted."""
    missing_df = (
        order_lines_df.select("client_id")
        .distinct()
        .join(dimension.read(), "client_id", "left_anti")
    )
    return dimension.append(
        missing_df.withColumns(
            {"fullname": F.lit(UNKNOWN_NAME), "inferred": F.lit(True)}
        )
    )


def complete_clients(
    dimension: BlueGreenTable, clients_df: DataFrame, order_lines_df: DataFrame
) -> int:
    """Overwrite the dimension with the source clients, add inferred members, and return the number inferred."""
    dimension.replace(clients_df.withColumn("inferred", F.lit(False)))
    return add_inferred_members(dimension, order_lines_df)


def find_duplicate_clients(clients_df: DataFrame) -> DataFrame:
    """Map each duplicate client ID (`old_key`) to the lowest ID (`new_key`) with the same normalized name and area.

    Only IDs that change are returned. Clients without a name or an area are never remapped.
    """
    match_keys = ["name", "location_area_id"]
    normalized_df = clients_df.withColumn(
        "name", F.nullif(normalize_name(F.col("fullname")), F.lit(""))
    ).dropna(subset=match_keys)
    duplicates_df = (
        normalized_df.groupBy(match_keys)
        .agg(F.min("client_id").alias("new_key"), F.count("*").alias("registrations"))
        .filter(F.col("registrations") > 1)
    )
    return (
        lookup(normalized_df, materialize(duplicates_df), match_keys, "inner")
        .filter(F.col("client_id") != F.col("new_key"))
        .select(F.col("client_id").alias("old_key"), "new_key")
    )


def merge_duplicate_clients(
    order_lines_df: DataFrame, clients_df: DataFrame
) -> DataFrame:
    """Remap order lines to each client's earliest registration, keeping the original ID in `source_client_id`."""
    remap = remap_keys("client_id", materialize(find_duplicate_clients(clients_df)))
    return remap(order_lines_df.withColumn("source_client_id", F.col("client_id")))


def is_sampled(client_id: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return a deterministic sampling predicate based only on a hash of the client ID."""
    return F.xxhash64(client_id.cast("bigint")) / 2.0**64 + 0.5 < fraction


def extract_client_sample(
    lake: Lake,
    clients_df: DataFrame,
    orders_df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Write a sample of clients with all their order rows, and return each sampled client with its `line_count`."""
    in_sample = is_sampled(F.col("client_id"), fraction)
    client_sample_df = clients_df.filter(in_sample)
    clients_table = lake.table("sample", "clients")
    orders_table = lake.table("sample", "orders")
    # Pre-filter orders with the same predicate, so the semi join only has to remove orders with unknown clients.
    order_sample_df = lookup(
        orders_df.filter(in_sample),
        client_sample_df.select("client_id"),
        ["client_id"],
        "left_semi",
    )
    run_in_parallel(
        lake.spark,
        [
            lambda: clients_table.replace(client_sample_df),
            lambda: orders_table.replace(order_sample_df.select(orders_df.columns)),
        ],
    )
    line_counts_df = orders_table.read().groupBy("client_id").count()
    joined_df = clients_table.read().join(line_counts_df, "client_id", "left")
    return joined_df.select(
        "client_id", "fullname", F.zeroifnull("count").alias("line_count")
    )


def dim_clients_inferred_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the client dimension, including inferred members for clients found only in orders."""
    clients_df = get_table_spec("clients").refine(
        read_table(spark, sf_dir, "shop_clients")
    )
    dimension = Lake.trial(spark).complete_clients
    complete_clients(dimension, clients_df, read_lines(spark, sf_dir))
    return dimension.read()


def orders_client_remap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order lines with duplicate client registrations merged under one ID."""
    merged_df = merge_duplicate_clients(
        read_lines(spark, sf_dir), read_table(spark, sf_dir, "shop_clients")
    )
    return merged_df.select(
        "order_id",
        "source_client_id",
        "client_id",
        "product_id",
        "quantity",
        "order_date",
    )


def client_sample_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract a deterministic 10% sample of clients, with their orders, for a test warehouse."""
    clients_df = read_table(spark, sf_dir, "shop_clients")
    orders_df = read_table(spark, sf_dir, "shop_orders")
    return extract_client_sample(Lake.trial(spark), clients_df, orders_df)
