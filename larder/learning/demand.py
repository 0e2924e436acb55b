"""Weekly demand forecasting by exponential smoothing, with the decay factor selected by backtesting."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.named_tables import read_lines
from larder.storage.scratch import materialize

HOLDOUT_START_WEEK = date(2021, 10, 18)

# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98)

# Average a new product's sales over at least this many weeks, so one early sale does not inflate its rate.
_MIN_AGE_WEEKS = 4

# Weights are scaled to integers so sums are deterministic regardless of task completion order.
_WEIGHT_SCALE = 1_000_000


def forecast_demand(lines: DataFrame, first_week: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual units for `weeks` weeks from `first_week`, for each product sold before then.

    Order lines from `first_week` onward are used only for `actual_units` and do not leak into the forecast.
    """
    week = F.col("week")
    weekly_sales = materialize(
        lines.withColumn(
            "week", F.floor(F.datediff("order_date", F.lit(first_week)) / 7)
        )
        .filter(week < weeks)
        .groupBy("product_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )
    decay = choose_decay(weekly_sales.filter(week < 0), weeks)
    forecasts = weekly_sales.groupBy("product_id").agg(
        _smooth_weekly_demand(decay, origin=0).alias("forecast_units"),
        F.array(
            *(_sum_weighted_units(week == offset) for offset in range(weeks))
        ).alias("actuals"),
    )
    return (
        forecasts.filter(F.col("forecast_units").isNotNull())
        .select("*", F.posexplode("actuals").alias("week", "actual_units"))
        .withColumn("week_start", F.date_add(F.lit(first_week), 7 * week))
        .select("product_id", "week_start", "actual_units", "forecast_units")
    )


def choose_decay(history: DataFrame, weeks: int) -> float:
    """Return the decay factor with the lowest absolute error in a backtest on the last `weeks` weeks of history."""
    actual = _sum_weighted_units(F.col("week") >= -weeks)
    abs_errors = [
        F.abs(weeks * _smooth_weekly_demand(decay, origin=-weeks) - actual).cast(
            "decimal(24,4)"
        )
        for decay in DECAYS
    ]
    product_errors = history.groupBy("product_id").agg(
        F.array(*abs_errors).alias("misses")
    )
    total_errors = product_errors.agg(
        *(F.zeroifnull(F.sum(F.get("misses", n))) for n in range(len(DECAYS)))
    ).first()
    return min(zip(total_errors, DECAYS, strict=True))[1]


def _sum_weighted_units(condition: Column, weight: Column | int = 1) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("units") * weight)))


def _smooth_weekly_demand(decay: float, origin: int) -> Column:
    """Return a product's weighted mean weekly units before `origin` (missing weeks as 0); null if no prior sales."""
    weeks_ago = origin - F.col("week")
    weight = (F.pow(F.lit(decay), weeks_ago - 1) * _WEIGHT_SCALE).cast("bigint")
    age = F.greatest(F.max(weeks_ago), F.lit(_MIN_AGE_WEEKS))
    total_weight = _WEIGHT_SCALE * (1 - F.pow(F.lit(decay), age)) / (1 - decay)
    return F.when(
        F.max(weeks_ago) > 0,
        F.greatest(_sum_weighted_units(weeks_ago > 0, weight), F.lit(0)) / total_weight,
    )


def product_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the last four full weeks before the load date."""
    return forecast_demand(read_lines(spark, sf_dir), HOLDOUT_START_WEEK)
