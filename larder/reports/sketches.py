"""Approximate reports built on fixed-size sketches with known error rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import month_start
from larder.sources.named_tables import read_lines
from larder.storage.lake import Lake

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_HLL_BITS = 13

PERCENTILES = (50, 90, 95, 99)


def summarize_store_days(lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of buyers for each store and day."""
    return lines.groupBy("store_id", "order_date").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("client_id", _HLL_BITS).alias("clients"),
    )


def estimate_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate each store's daily, monthly and all-time distinct buyers by merging the daily sketches."""
    store_col = "store_id"
    month_col = "month"
    day_col = "order_date"
    periods = summaries.withColumn(month_col, month_start(day_col)).groupingSets(
        [[store_col, month_col, day_col], [store_col, month_col], [store_col]],
        store_col,
        month_col,
        day_col,
    )
    # A sketch's estimate depends on insertion order until it is merged with another dense sketch.
    # A self-union makes the estimate depend only on the registers, so the result is deterministic.
    client_sketch = F.hll_union_agg("clients")
    estimates = periods.agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union(client_sketch, client_sketch)).alias(
            "client_estimate"
        ),
    )
    grain = (
        F.when(F.col(day_col).isNotNull(), "day")
        .when(F.col(month_col).isNotNull(), "month")
        .otherwise("all")
    )
    return estimates.select(
        store_col,
        grain.alias("grain"),
        F.coalesce(day_col, month_col).alias("period_start"),
        "line_count",
        "client_estimate",
    )


def estimate_order_size_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of units per order, grouped by each order's earliest month, within 0.1% rank error."""
    orders = lines.groupBy("order_id").agg(
        month_start(F.min("order_date")).alias("order_month"),
        F.sum("quantity").alias("size"),
    )
    monthly_stats = orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        F.lit(list(PERCENTILES)).alias("percent_level"),
        F.percentile_approx(
            "size", [percentile / 100 for percentile in PERCENTILES], accuracy=1000
        ).alias("size_estimate"),
    )
    quantiles = monthly_stats.select(
        "order_month",
        "order_count",
        F.inline(F.arrays_zip("percent_level", "size_estimate")),
    )
    return quantiles.select(
        "order_month", "percent_level", "order_count", "size_estimate"
    )


def approx_distinct_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily summaries, then use them to estimate distinct buyers per store and period."""
    summary_table = Lake.trial(spark).table("reports", "store_day_buyers")
    summary_table.replace(summarize_store_days(read_lines(spark, sf_dir)))
    return estimate_buyers(summary_table.read())


def approx_order_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order size for each month."""
    return estimate_order_size_quantiles(read_lines(spark, sf_dir))
