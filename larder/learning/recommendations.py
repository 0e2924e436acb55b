"""Product recommendations. Groceries are mostly repeat purchases, so a client's own history is the main signal."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.learning.demand import HOLDOUT_START_WEEK
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.sources.named_tables import read_lines
from larder.storage.scratch import materialize

HALF_LIFE_DAYS = 180

# Pseudo-count of order lines added for each client, distributed across products by overall popularity.
PRIOR_LINES = 100

# Weights are scaled to integers so that sums do not depend on task completion order and ties stay deterministic.
_LINE_WEIGHT_SCALE = 100_000


def recommend(lines: DataFrame, cut_off: date, count: int = 10) -> DataFrame:
    """Return the top `count` products for each client with order lines before `cut_off`, with a `bought_later` flag.

    A product's score is the client's time-decayed line count plus the product's share of the prior. A product the
    client never bought can only rank if it is among the `count` most popular, so the others are not scored.
    """
    is_before_cutoff = F.col("order_date") < cut_off
    half_lives = F.datediff(F.lit(cut_off), "order_date") / HALF_LIFE_DAYS
    weight = (F.pow(F.lit(0.5), half_lives) * _LINE_WEIGHT_SCALE).cast("bigint")
    purchases = materialize(
        lines.groupBy("client_id", "product_id").agg(
            F.sum(F.when(is_before_cutoff, weight)).alias("own"),
            F.bool_or(~is_before_cutoff).alias("bought_later"),
        )
    )
    history = purchases.filter(F.col("own").isNotNull())
    popularity = materialize(
        history.groupBy("product_id").agg(F.sum("own").alias("popularity"))
    )
    best_sellers = dict(
        popularity.orderBy(F.desc("popularity"), "product_id").take(count)
    )
    is_best_seller = F.col("product_id").isin(list(best_sellers))

    best_seller_map = F.map_from_arrays(
        _to_bigint_array(best_sellers.keys()), _to_bigint_array(best_sellers.values())
    )
    popular_candidates = (
        history.select("client_id")
        .distinct()
        .select("*", F.explode(best_seller_map).alias("product_id", "popularity"))
    )
    candidates = popular_candidates.join(
        purchases.filter(is_best_seller), ["client_id", "product_id"], "left"
    ).unionByName(
        lookup(history.filter(~is_best_seller), popularity, ["product_id"], "inner")
    )

    popularity_share = F.try_divide(
        "popularity", popularity.agg(F.sum("popularity")).scalar()
    )
    scored = candidates.withColumn(
        "score",
        F.zeroifnull("own")
        + PRIOR_LINES * _LINE_WEIGHT_SCALE * F.zeroifnull(popularity_share),
    )
    top_products = top_n_per_group(
        scored, ["client_id"], [F.desc("score"), "product_id"], count, "product_rank"
    )
    return top_products.select(
        "client_id", "product_rank", "product_id", "bought_later"
    ).fillna({"bought_later": False})


def _to_bigint_array(values: Iterable[int]) -> Column:
    return F.lit(list(values)).cast("array<bigint>")


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten products per client, evaluated on the holdout weeks before the load date."""
    return recommend(read_lines(spark, sf_dir), HOLDOUT_START_WEEK)
