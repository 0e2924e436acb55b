"""Next-day stock-out probability, modelled as a Markov chain over each product's recent stock-out pattern."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import day_array, days_between
from larder.model.shop import select_out_of_stock_reports
from larder.operators.day_masks import build_month_bitmasks, build_trailing_bitmasks
from larder.sources.named_tables import read_table
from larder.storage.scratch import materialize

HOLDOUT_START_DAY = date(2021, 8, 16)
LOOKBACK_DAYS = 7

# Pseudo-count, in days, that shrinks a rare pattern's rate toward the rate of its broader class.
_SMOOTHING_DAYS = 20

_NUM_PATTERNS = 2**LOOKBACK_DAYS


def forecast_stock_outs(
    history: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Return the daily `risk` and actual `was_out` from `first_day` on, for each product with an earlier stock-out.

    The model is fitted on days before `first_day`, and each prediction uses only the days preceding it.
    """
    masks = materialize(
        build_month_bitmasks(
            select_out_of_stock_reports(history),
            "product_id",
            "oos_date",
            LOOKBACK_DAYS,
        )
    )
    product_days = build_trailing_bitmasks(masks, "product_id", LOOKBACK_DAYS).select(
        "product_id",
        F.col("day").alias("risk_date"),
        F.col("pattern").bitwiseAND(_NUM_PATTERNS - 1).cast("int").alias("recent"),
        (F.col("pattern") >= _NUM_PATTERNS).alias("was_out"),
    )
    training = product_days.filter(F.col("risk_date") < first_day)
    risks = F.lit(fit_risks(training, first_day))

    last_day = first_day + timedelta(days=horizon_days - 1)
    products = training.select("product_id").distinct()
    date_spine = products.withColumn(
        "risk_date", F.explode(day_array(days_between(first_day, last_day)))
    )
    observed = product_days.filter(F.col("risk_date").between(first_day, last_day))
    return date_spine.join(observed, date_spine.columns, "left").select(
        *date_spine.columns,
        F.col("was_out").eqNullSafe(True).alias("was_out"),
        F.get(risks, F.zeroifnull("recent")).alias("risk"),
    )


def fit_risks(training: DataFrame, end_date: date) -> list[float]:
    """Estimate the next-day stock-out probability for each `recent` pattern.

    `training` omits days with no stock-out on the day or in its lookback; their count is inferred from the period length.
    """
    rows = (
        training.rollup("recent")
        .agg(
            F.count("*").alias("days"),
            F.count_if("was_out").alias("outs"),
            (
                F.count_distinct("product_id")
                * F.datediff(F.lit(end_date), F.min("risk_date"))
            ).alias("span"),
        )
        .collect()
    )
    day_counts = Counter({row.recent: row.days for row in rows})
    oos_counts = Counter({row.recent: row.outs for row in rows})
    day_counts[0] += sum(row.span - row.days for row in rows if row.recent is None)

    # Patterns with the same bit length have the same number of days since the last stock-out.
    class_day_counts = Counter()
    class_oos_counts = Counter()
    for pattern in range(_NUM_PATTERNS):
        class_day_counts[pattern.bit_length()] += day_counts[pattern]
        class_oos_counts[pattern.bit_length()] += oos_counts[pattern]

    def estimate_risk(pattern: int) -> float:
        class_rate = (class_oos_counts[pattern.bit_length()] + 1) / (
            class_day_counts[pattern.bit_length()] + 2
        )
        return (oos_counts[pattern] + _SMOOTHING_DAYS * class_rate) / (
            day_counts[pattern] + _SMOOTHING_DAYS
        )

    return [estimate_risk(pattern) for pattern in range(_NUM_PATTERNS)]


def oos_risk_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's next-day stock-out risk and actual outcome for the last two weeks of history."""
    return forecast_stock_outs(
        read_table(spark, sf_dir, "oos_history"), HOLDOUT_START_DAY
    )
