"""Market basket analysis. A basket is the set of distinct products in one order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.graphs import connected_components, page_rank
from larder.operators.itemsets import Baskets, find_frequent_itemsets
from larder.operators.joins import join_pair_attributes
from larder.session import run_in_parallel
from larder.sources.named_tables import read_lines
from larder.storage.scratch import materialize

# Minimum support count: a product pair is frequent if at least this many baskets contain both.
MIN_SHARED_BASKETS = 3

# A frequent pair is linked if the Jaccard similarity of its products' baskets is at least 1 / LINK_RATIO.
LINK_RATIO = 20

# A frequent itemset needs support of at least 1 / FREQUENT_RATIO and at least FREQUENT_FLOOR baskets.
FREQUENT_RATIO, FREQUENT_FLOOR = 100_000, 5

PAGERANK_ITERATIONS = 20


def _select_basket_items(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )


def _count_pairs_and_products(baskets: Baskets) -> tuple[DataFrame, DataFrame]:
    """Return frequent pairs as (a, b, together, baskets_a, baskets_b) and all products as (item, baskets)."""
    pairs, product_counts = run_in_parallel(
        baskets.small.sparkSession,
        [
            lambda: materialize(baskets.frequent_pairs(MIN_SHARED_BASKETS)),
            lambda: materialize(baskets.item_counts()),
        ],
    )
    return join_pair_attributes(pairs, product_counts, "item", "inner"), product_counts


def mine_pair_rules(order_lines: DataFrame) -> DataFrame:
    """Return association rules for frequent product pairs, with lift and the confidence in each direction."""
    baskets = Baskets.pack(_select_basket_items(order_lines))
    pairs, _ = _count_pairs_and_products(baskets)
    confidence_ab = F.col("together") / F.col("baskets_a")
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "together",
        confidence_ab.alias("confidence_ab"),
        (F.col("together") / F.col("baskets_b")).alias("confidence_ba"),
        (confidence_ab * baskets.count() / F.col("baskets_b")).alias("lift"),
    )


def find_product_components(order_lines: DataFrame) -> DataFrame:
    """Assign each sold product to a connected component of linked products, identified by its minimum product ID."""
    pairs, product_counts = _count_pairs_and_products(
        Baskets.pack(_select_basket_items(order_lines))
    )
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    edges = materialize(
        pairs.filter(F.col("together") * LINK_RATIO >= union_size).select("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "item")
    return product_counts.join(components, "item", "left").select(
        F.col("item").alias("product_id"),
        F.coalesce("component", "item").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def compute_centrality(order_lines: DataFrame) -> DataFrame:
    """Compute PageRank for each product in a frequent pair, weighting edges by shared basket count."""
    pairs = Baskets.pack(_select_basket_items(order_lines)).frequent_pairs(
        MIN_SHARED_BASKETS
    )
    edges = materialize(pairs.withColumnRenamed("together", "weight"))
    return page_rank(edges, PAGERANK_ITERATIONS).withColumnRenamed("node", "product_id")


def mine_frequent_product_sets(order_lines: DataFrame) -> DataFrame:
    """Return every frequent itemset of two or more products with its exact support count."""
    basket_count = order_lines.select("order_id").distinct().count()
    min_support = max(math.ceil(basket_count / FREQUENT_RATIO), FREQUENT_FLOOR)
    return find_frequent_itemsets(_select_basket_items(order_lines), min_support).toDF(
        "product_ids", "set_size", "basket_count"
    )


def basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with their confidence and lift."""
    return mine_pair_rules(read_lines(spark, sf_dir))


def copurchase_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group products by direct or transitive co-purchase links."""
    return find_product_components(read_lines(spark, sf_dir))


def copurchase_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's co-purchase centrality, a proxy for how many baskets a stockout would affect."""
    return compute_centrality(read_lines(spark, sf_dir))


def frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sets of two or more products that are frequently bought in the same order."""
    return mine_frequent_product_sets(read_lines(spark, sf_dir))
