"""Detect row count anomalies against prior weeks, which usually indicate a missing, partial or duplicate load."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.calendar import days_between
from larder.operators.days import create_days_df, get_distinct_days, get_expected_range
from larder.sources.named_tables import get_load_day, read_table
from larder.storage.lake import Lake
from larder.storage.scratch import materialize

BASELINE_WEEKS = 4

# A day is anomalous if its row count is above baseline * TOLERANCE or below baseline / TOLERANCE.
TOLERANCE = 1.5


def check_daily_volumes(
    tables: Mapping[str, DataFrame], last_days: Mapping[str, date]
) -> DataFrame:
    """Classify each table's `row_count` for every day with data and every expected day up to its `last_days` entry.

    Each input must have a single date column. The baseline, `usual_rows`, is the median count for the same weekday
    over the previous four weeks, ignoring empty days. `verdict` is 'missing', 'low', 'high' or 'normal', or null
    for a day with rows but no baseline. Null dates and dates outside the table's expected range are 'unexpected'.
    """
    labeled_dfs = (
        df.toDF("day").withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    # Aggregating to one row per table and day bounds the window partitions by the number of days.
    counts = materialize(
        reduce(DataFrame.unionByName, labeled_dfs).groupBy("table_name", "day").count()
    )
    observed_counts = counts.dropna().collect()

    def build_expected_days(name: str) -> DataFrame:
        date_range = get_expected_range(
            (row.day for row in observed_counts if row.table_name == name),
            last_days[name],
        )
        days = create_days_df(counts.sparkSession, days_between(*date_range))
        return days.toDF("day").withColumns(
            {"table_name": F.lit(name), "is_expected": F.lit(True)}
        )

    calendar = reduce(DataFrame.unionByName, map(build_expected_days, tables)).join(
        counts, ["table_name", "day"], "full"
    )
    weekday_window = Window.partitionBy("table_name", F.weekday("day")).orderBy(
        F.unix_date("day")
    )
    baseline_window = weekday_window.rangeBetween(-7 * BASELINE_WEEKS, -1)
    row_count = F.col("count")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(row_count.isNull(), "missing")
        .when(F.col("is_expected").isNull(), "unexpected")
        .when(row_count * TOLERANCE < baseline, "low")
        .when(row_count > baseline * TOLERANCE, "high")
        .when(baseline.isNotNull(), "normal")
    )
    median = F.when(
        F.col("is_expected"), F.percentile("count", 0.5).over(baseline_window)
    )
    return calendar.withColumn("usual_rows", median).select(
        "table_name",
        "day",
        F.zeroifnull(row_count).alias("row_count"),
        baseline,
        verdict.alias("verdict"),
    )


def daily_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check row counts against their baselines: orders by order date, feed responses and history by load day.

    Every table should have data through the load day, except the history in an export folder, which ends where
    the responses begin.
    """
    date_columns = {
        "shop_orders": "order_date",
        "oos_responses": "ds",
        "oos_history": "ds",
    }
    tables = {
        name: read_table(spark, sf_dir, name).select(column)
        for name, column in date_columns.items()
    }
    last_days = dict.fromkeys(tables, get_load_day(spark, sf_dir))
    if not Lake(spark, sf_dir).exists():
        response_range = get_expected_range(
            get_distinct_days(tables["oos_responses"]), last_days["oos_responses"]
        )
        history_days = [
            day
            for day in get_distinct_days(tables["oos_history"])
            if day <= response_range.last
        ]
        last_days["oos_history"] = max(
            [response_range.first - timedelta(days=1), *history_days]
        )
    return check_daily_volumes(tables, last_days)
