"""Timeliness and reliability checks for the out-of-stock feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.calendar import day_sequence
from larder.operators.days import DayRange, get_distinct_days, get_expected_range
from larder.sources import feed
from larder.sources.named_tables import get_load_day, read_table
from larder.storage.scratch import materialize

# Daily feed outcomes, from worst to best. The first three leave a gap that a retry may fill.
OUTCOMES = ["not_asked", "failed", "invalid", "no_data", "data"]
GAP_OUTCOMES = OUTCOMES[:3]

# The outcome of a day outside the expected range, regardless of its responses.
UNEXPECTED = "unexpected"


def compute_report_lag(history: DataFrame) -> DataFrame:
    """Count each day's stock-outs by the number of days until they were first reported.

    `known_share` is the cumulative fraction of that day's stock-outs reported within that lag.
    """
    first_reports = (
        history.dropna().groupBy("feed_date", "product_id").agg(F.min("ds").alias("ds"))
    )
    lag = F.datediff("ds", "feed_date").alias("lag_days")
    lag_counts = first_reports.groupBy("feed_date", lag).agg(
        F.count("*").alias("product_count")
    )
    day_window = Window.partitionBy("feed_date")
    cumulative_count = F.sum("product_count").over(day_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "known_share", cumulative_count / F.sum("product_count").over(day_window)
    )


def compute_daily_outcomes(responses: DataFrame, expected_range: DayRange) -> DataFrame:
    """Return the number of `responses` and the best `outcome` for every feed and expected day.

    Responses outside the expected range add one row for their own feed and day only.
    """
    outcome_rank = F.array_position(
        F.lit(OUTCOMES), feed.response_status(F.col("body"))
    ).cast("int")
    ranked_responses = responses.select(
        "feed_id", "ds", F.lit(1).alias("responses"), outcome_rank.alias("merit")
    )
    date_spine = (
        responses.select("feed_id")
        .distinct()
        .withColumn("ds", F.explode(day_sequence(*map(F.lit, expected_range))))
    )
    best_outcome = F.element_at(F.lit(OUTCOMES), F.coalesce(F.max("merit"), F.lit(1)))
    outcome = F.when(F.col("ds").between(*expected_range), best_outcome).otherwise(
        UNEXPECTED
    )
    return (
        ranked_responses.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("feed_id", "ds")
        .agg(F.count("responses").alias("responses"), outcome.alias("outcome"))
    )


def find_feed_gaps(responses: DataFrame, expected_range: DayRange) -> DataFrame:
    """Return each feed's expected days with neither data nor a "no data" response, plus its unexpected days."""
    return compute_daily_outcomes(responses, expected_range).filter(
        F.col("outcome").isin(*GAP_OUTCOMES, UNEXPECTED)
    )


def summarize_feed_health(responses: DataFrame, expected_range: DayRange) -> DataFrame:
    """Summarize each feed's day counts by outcome, repeated requests, longest gap and last day with data."""
    outcome = F.col("outcome")
    last_non_gap_day = F.max(F.when(~outcome.isin(GAP_OUTCOMES), F.col("ds"))).over(
        Window.partitionBy("feed_id").orderBy("ds")
    )
    gap_start = F.greatest(last_non_gap_day, F.date_sub(F.lit(expected_range.first), 1))
    gap_days = F.when(
        outcome.isin(GAP_OUTCOMES), F.datediff("ds", gap_start)
    ).otherwise(0)
    return (
        compute_daily_outcomes(responses, expected_range)
        .withColumn("gap_days", gap_days)
        .groupBy("feed_id")
        .agg(
            *(
                F.count_if(outcome == name).alias(f"{name}_days")
                for name in (*reversed(OUTCOMES), UNEXPECTED)
            ),
            (F.sum("responses") - F.count_if(F.col("responses") > 0)).alias(
                "repeated_requests"
            ),
            F.max("gap_days").alias("longest_gap_days"),
            F.max(F.when(outcome == "data", F.col("ds"))).alias("last_data_ds"),
        )
    )


def find_withdrawn_reports(responses: DataFrame) -> DataFrame:
    """Return the stock-outs that appear in a load day's superseded documents but in none of its latest ones.

    Rerunning the day removes them from silver, whereas the streaming ingest keeps them.
    """
    documents = materialize(feed.get_all_documents(responses))
    latest_ids = materialize(feed.get_latest_responses(documents).select("response_id"))

    def get_reports(how: str) -> DataFrame:
        return feed.get_valid_elements(
            feed.read_elements(documents.join(latest_ids, "response_id", how))
        ).distinct()

    return get_reports("left_anti").join(
        get_reports("left_semi"), ["ds", "feed_date", "product_id"], "left_anti"
    )


def oos_report_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the stock-out reporting lag, which indicates when a day's facts are complete."""
    return compute_report_lag(read_table(spark, sf_dir, "oos_history"))


def _read_responses_and_range(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DayRange]:
    responses = read_table(spark, sf_dir, "oos_responses")
    return responses, get_expected_range(
        get_distinct_days(responses), get_load_day(spark, sf_dir)
    )


def oos_feed_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed's days that still lack a valid response, and out-of-range days that have responses."""
    return find_feed_gaps(*_read_responses_and_range(spark, sf_dir))


def oos_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report reliability metrics for each feed."""
    return summarize_feed_health(*_read_responses_and_range(spark, sf_dir))


def oos_withdrawn_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stock-outs that the service reported, then omitted when the same day was requested again."""
    return find_withdrawn_reports(read_table(spark, sf_dir, "oos_responses"))
