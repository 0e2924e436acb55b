"""Product reports: moving demand, ABC classification and reorder rates.

Order lines are aggregated before windowing, so even a best seller's window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ordering import with_preceding_sums
from larder.sources.named_tables import read_lines

# A product qualifies for a class if higher-ranked products account for less than this percentage of all units.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_moving_demand(lines: DataFrame) -> DataFrame:
    """Compute units per product for each day with sales, plus rolling and cumulative sums over calendar days."""
    daily_units = lines.groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("units")
    )
    product_window = Window.partitionBy("product_id").orderBy("day")

    def sum_units_between(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum("units").over(product_window.rangeBetween(start, end))
        )

    rolling_sums = {
        "units_7d": sum_units_between(-6, 0),
        "units_28d": sum_units_between(-27, 0),
        "units_previous_7d": sum_units_between(-13, -7),
        "units_to_date": sum_units_between(Window.unboundedPreceding, 0),
    }
    return (
        daily_units.withColumn("day", F.unix_date("order_date"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def compute_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all products with positive unit sales and assign ABC classes by cumulative share of units."""
    units = F.col("units")
    product_units = (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .filter(units > 0)
    )
    ranked = with_preceding_sums(
        product_units,
        [F.desc("units"), "product_id"],
        {"products_before": F.lit(1), "units_before": units},
    ).withColumn("total", product_units.agg(F.sum(units)).scalar())

    def is_prior_share_below(percent: int) -> Column:
        return (
            F.col("units_before").cast("decimal(20)") * 100
            < F.col("total").cast("decimal(20)") * percent
        )

    abc_class = (
        F.when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "units",
        (F.col("products_before") + 1).alias("product_rank"),
        ((F.col("units_before") + units) / F.col("total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_reorder_rates(lines: DataFrame) -> DataFrame:
    """Compute the share of each product's buyers who reordered on a later day, and the exact median gap in days."""
    purchases = lines.select("product_id", "client_id", "order_date").distinct()
    purchase_window = Window.partitionBy("product_id", "client_id").orderBy(
        "order_date"
    )
    numbered_purchases = purchases.select(
        "product_id",
        F.row_number().over(purchase_window).alias("purchase_no"),
        F.datediff("order_date", F.lag("order_date").over(purchase_window)).alias(
            "gap"
        ),
    )
    # Spark's median keeps one counter per distinct gap, so its memory use is bounded by the date range.
    product_stats = numbered_purchases.groupBy("product_id").agg(
        F.count_if(F.col("purchase_no") == 1).alias("buyers"),
        F.count_if(F.col("purchase_no") == 2).alias("repeat_buyers"),
        F.median("gap").alias("median_gap_days"),
    )
    reorder_rate = (F.col("repeat_buyers") / F.col("buyers")).alias("reorder_rate")
    return product_stats.select(
        "product_id", "buyers", "repeat_buyers", reorder_rate, "median_gap_days"
    )


def product_moving_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily units per product, with 7-day and 28-day rolling sums and the prior week for comparison."""
    return compute_moving_demand(read_lines(spark, sf_dir))


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify products as A, B or C for inventory prioritization."""
    return compute_abc_classes(read_lines(spark, sf_dir))


def product_reorder_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's reorder rate and median days between purchases."""
    return compute_reorder_rates(read_lines(spark, sf_dir))
