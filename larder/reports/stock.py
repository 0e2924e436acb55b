"""Out-of-stock reports: affected products, stock-out duration and sales impact.

A product is out of stock on a day if the feed history reports it at least once for that day. Observed days
are the days on which the feed was loaded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.calendar import day_array, is_in_days
from larder.model.shop import FIRST_ORDER_DAY, select_out_of_stock_reports
from larder.operators.days import get_distinct_days
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.sources.named_tables import read_lines, read_products, read_table
from larder.storage.scratch import materialize


def find_stock_out_periods(history: DataFrame) -> DataFrame:
    """Merge each product's consecutive out-of-stock days into periods, with the gap since the previous period."""
    reports = select_out_of_stock_reports(history)
    product_window = Window.partitionBy("product_id")
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the period.
    period_id = F.unix_date("oos_date") - F.row_number().over(
        product_window.orderBy("oos_date")
    )
    periods = (
        reports.distinct()
        .withColumn("spell", period_id)
        .groupBy("product_id", "spell")
        .agg(F.min("oos_date").alias("start_date"), F.max("oos_date").alias("end_date"))
    )
    previous_end = F.lag("end_date").over(product_window.orderBy("start_date"))
    return periods.drop("spell").withColumns(
        {
            "days_out": F.datediff("end_date", "start_date") + 1,
            "days_since_previous": F.datediff("start_date", previous_end) - 1,
            "still_open": F.col("end_date") == reports.agg(F.max("oos_date")).scalar(),
        }
    )


def compute_department_oos_rates(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the fraction of each department's products that were out of stock on each observed day."""
    days = get_distinct_days(history)
    reports = (
        select_out_of_stock_reports(history)
        .filter(is_in_days("oos_date", days))
        .distinct()
    )
    oos_counts = reports.join(products, "product_id").select(
        "oos_date", "department_id", F.lit(1).alias("out_count")
    )
    product_counts = products.groupBy("department_id").agg(
        F.count("*").alias("product_count")
    )
    return (
        product_counts.withColumn("oos_date", F.explode(day_array(days)))
        .unionByName(oos_counts, allowMissingColumns=True)
        .groupBy("oos_date", "department_id")
        .agg(
            F.sum("product_count").alias("product_count"),
            F.count("out_count").alias("out_count"),
        )
        .withColumn("oos_rate", F.col("out_count") / F.col("product_count"))
    )


def estimate_lost_units(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate each product's lost units as expected minus actual sales on its out-of-stock days, based on its
    sales rate on the other observed days. The loss is never negative, and is null if the product was never in stock.
    """
    days = get_distinct_days(history.filter(F.col("ds") >= FIRST_ORDER_DAY))
    sales = lines.select(
        "product_id",
        F.col("order_date").alias("day"),
        "quantity",
        F.lit(False).alias("is_out"),
    )
    reports = select_out_of_stock_reports(history).select(
        "product_id", "oos_date", F.lit(0), F.lit(True)
    )
    is_oos, units = F.col("is_out"), F.col("units")
    totals = (
        sales.union(reports)
        .filter(is_in_days("day", days))
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"), F.bool_or(is_oos).alias("is_out"))
        .groupBy("product_id")
        .agg(
            F.count_if(is_oos).cast("int").alias("days_out"),
            (len(days) - F.count_if(is_oos)).cast("int").alias("days_in"),
            F.sum(F.when(is_oos, units)).alias("units_out"),
            F.sum(F.when(is_oos, 0).otherwise(units)).alias("units_in"),
        )
        .filter(F.col("days_out") > 0)
    )
    shortfall = F.col("units_in") * F.col("days_out") - F.col("units_out") * F.col(
        "days_in"
    )
    return totals.withColumn(
        "lost_units", F.try_divide(F.greatest(shortfall, F.lit(0)), "days_in")
    )


def find_substitutes(
    lines: DataFrame, products: DataFrame, history: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` substitutes that each product's buyers chose most often while it was out of stock.

    A visit is one client's order lines in one aisle on one day. The client's preferred product is assumed to be
    the one they bought the most units of on their previous visit. If it is out of stock and absent from the
    current visit, every product in that visit counts as one switch.
    """
    visit_keys = ["client_id", "aisle_id", "order_date"]
    lines_with_aisle = lookup(
        lines,
        products.select("product_id", "aisle_id").dropna(),
        ["product_id"],
        "inner",
    )
    purchases = materialize(
        lines_with_aisle.groupBy(*visit_keys, "product_id").agg(
            F.sum("quantity").alias("units")
        )
    )

    top_products = top_n_per_group(
        purchases, visit_keys, [F.desc("units"), "product_id"], 1, "rank"
    )
    visit_window = Window.partitionBy("client_id", "aisle_id").orderBy("order_date")
    preferred = top_products.select(
        *visit_keys, F.lag("product_id").over(visit_window).alias("wanted_id")
    ).dropna()
    reports = (
        select_out_of_stock_reports(history).toDF("wanted_id", "order_date").distinct()
    )
    skew_reference = purchases.withColumnRenamed("product_id", "wanted_id")
    oos_visits = materialize(
        lookup(
            preferred, reports, reports.columns, "left_semi", skewed_like=skew_reference
        )
    )

    candidates = materialize(lookup(purchases, oos_visits, visit_keys, "inner"))
    fulfilled_visits = candidates.filter(
        F.col("product_id") == F.col("wanted_id")
    ).select(visit_keys)
    switches = (
        lookup(candidates, fulfilled_visits, visit_keys, "left_anti")
        .groupBy(
            F.col("wanted_id").alias("product_id"),
            F.col("product_id").alias("substitute_id"),
        )
        .agg(F.count("*").alias("switches"))
    )
    ranked = top_n_per_group(
        switches,
        ["product_id"],
        [F.desc("switches"), "substitute_id"],
        top_n,
        "substitute_rank",
    )
    return ranked.select("product_id", "substitute_rank", "substitute_id", "switches")


def oos_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the daily out-of-stock reports into stock-out periods."""
    return find_stock_out_periods(read_table(spark, sf_dir, "oos_history"))


def oos_rate_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each department's out-of-stock rate for each loaded day."""
    return compute_department_oos_rates(
        read_table(spark, sf_dir, "oos_history"), read_products(spark, sf_dir)
    )


def oos_lost_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the unit sales each product lost while it was out of stock."""
    return estimate_lost_units(
        read_lines(spark, sf_dir), read_table(spark, sf_dir, "oos_history")
    )


def oos_substitutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top same-aisle substitutes bought while each product was out of stock."""
    history = read_table(spark, sf_dir, "oos_history")
    return find_substitutes(
        read_lines(spark, sf_dir), read_products(spark, sf_dir), history
    )
