"""Helpers for working with the distinct dates in a table.

Date cardinality is bounded by the calendar (about 36,500 per century) regardless of row count, so
distinct dates are safe to collect or broadcast.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import day_array

# A gap longer than this starts a new run of dates.
MAX_GAP_DAYS = 92


class DayRange(NamedTuple):
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date


def get_expected_range(days: Iterable[date], end_date: date) -> DayRange:
    """Return the range a daily table should cover, from the start of its longest run of dates to `end_date`.

    Using the longest run stops an outlier, such as a placeholder decades earlier, from extending the range.
    """
    runs = []
    for day in sorted(day for day in set(days) if day <= end_date):
        if not runs or (day - runs[-1][-1]).days > MAX_GAP_DAYS:
            runs.append([])
        runs[-1].append(day)
    return DayRange(max(reversed(runs), key=len, default=[end_date])[0], end_date)


def get_distinct_days(df: DataFrame, date_col: str = "ds") -> list[date]:
    """Return the distinct non-null values of a date column in ascending order."""
    return sorted(day for (day,) in df.select(date_col).dropna().distinct().collect())


def filter_latest_day(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `ds`."""
    (latest_ds,) = df.agg(F.max("ds")).first()
    return df.filter(F.col("ds") == F.lit(latest_ds))


def create_days_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with the given dates in a single `ds` column."""
    return spark.range(1, numPartitions=1).select(
        F.explode(day_array(days)).alias("ds")
    )


def get_adjacent_days(df: DataFrame) -> DataFrame:
    """Return each distinct `ds` with the `previous_ds` and `next_ds` present in the data, marked for broadcast."""
    days = (
        df.select("ds").distinct().agg(F.sort_array(F.collect_list("ds")).alias("days"))
    )
    adjacent_days = F.transform(
        "days",
        lambda day, index: F.struct(
            day.alias("ds"),
            F.get("days", index - 1).alias("previous_ds"),
            F.get("days", index + 1).alias("next_ds"),
        ),
    )
    return F.broadcast(days.select(F.inline(adjacent_days)))
