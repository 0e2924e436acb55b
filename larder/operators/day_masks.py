"""Event dates encoded as one integer bitmask per key and month.

Setting a bit is idempotent, so events are deduplicated before the shuffle and may arrive in any order.
Each monthly mask also covers the `lookback_days` (at most 31) before the month, so any day's trailing window
can be read from a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import month_start


def build_month_bitmasks(
    df: DataFrame, key_col: str, date_col: str, lookback_days: int
) -> DataFrame:
    """Aggregate events into (key, month, mask) rows. Supports both batch and streaming DataFrames."""
    offsets = F.sequence(
        F.lit(0),
        F.months_between(
            month_start(F.date_add(date_col, lookback_days)), month_start(date_col)
        ).cast("int"),
    )
    exploded = df.withColumn("ahead", F.explode(offsets)).withColumn(
        "month", F.add_months(month_start(date_col), "ahead")
    )
    day_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.datediff(date_col, "month") + lookback_days,
    )
    return exploded.groupBy(key_col, "month").agg(F.bit_or(day_bit).alias("mask"))


def build_trailing_bitmasks(
    masks: DataFrame, key_col: str, lookback_days: int
) -> DataFrame:
    """Return (key, day, pattern) for each day with an event on that day or in the preceding `lookback_days`.

    The pattern's highest bit, at index `lookback_days`, is the day itself; bit 0 is the earliest day.
    """
    offsets = F.sequence(F.lit(0), F.dayofmonth(F.last_day("month")) - 1)
    pattern = F.call_function("shiftright", F.col("mask"), F.col("offset")).bitwiseAND(
        2 ** (lookback_days + 1) - 1
    )
    return (
        masks.withColumn("offset", F.explode(offsets))
        .select(
            key_col,
            F.date_add("month", "offset").alias("day"),
            pattern.alias("pattern"),
        )
        .filter(F.col("pattern") != 0)
    )
