"""Client RFM scoring and cohort retention reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.calendar import month_start
from larder.model.shop import FIRST_LOAD_DAY
from larder.sources.named_tables import read_lines
from larder.storage.scratch import materialize

SCORE_LEVELS = 5


def compute_rfm_scores(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Score each buyer's recency, order count and units from 1 to 5 by the share of buyers ranked strictly lower.

    Score thresholds come from a histogram of each metric to avoid a global sort of buyers. The histograms stay
    small: recency is bounded by the date range, and counts summing to n have under 2 * sqrt(n) + 1 distinct values.
    """
    buyers = materialize(
        lines.groupBy("client_id").agg(
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "volume_score": F.col("units"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    metric_window = Window.partitionBy("name")
    rank_columns = {
        "worse": F.sum("count").over(metric_window.orderBy("merit")) - F.col("count"),
        "buyers": F.sum("count").over(metric_window),
    }
    by_score = histogram.withColumns(rank_columns).groupBy(
        "name", F.expr(f"1 + {SCORE_LEVELS} * worse div buyers").alias("score")
    )
    thresholds = by_score.agg(F.min("merit").alias("least_merit")).collect()

    def score_metric(name: str) -> Column:
        eligible_scores = (
            F.when(metrics[name] >= row.least_merit, row.score)
            for row in thresholds
            if row.name == name
        )
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active clients and retention for cohorts defined by first order month."""
    active_months = lines.select(
        "client_id", month_start("order_date").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("client_id"))
    activity = materialize(
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .count()
    )

    cohorts = activity.filter(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("count").alias("cohort_size"),
        F.months_between(activity.agg(F.max("month")).scalar(), "cohort_month")
        .cast("int")
        .alias("age"),
    )
    cohort_periods = cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    )
    active_clients = F.zeroifnull("count")
    return (
        cohort_periods.withColumn("month", F.add_months("cohort_month", "months_since"))
        .join(activity, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            active_clients.alias("active_clients"),
            (active_clients / F.col("cohort_size")).alias("retention"),
        )
    )


def client_rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and volume scores as of `FIRST_LOAD_DAY`."""
    return compute_rfm_scores(read_lines(spark, sf_dir), FIRST_LOAD_DAY)


def client_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of each month's first-time buyers who order again in each later month."""
    return compute_cohort_retention(read_lines(spark, sf_dir))
