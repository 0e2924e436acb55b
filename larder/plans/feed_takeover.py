"""Migrate a legacy silver feed dataset written by append-only loads that did not record their load days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import is_in_days
from larder.operators.days import get_distinct_days
from larder.plans.feed_load import TABLE, FeedLoad
from larder.session import run_in_parallel
from larder.storage.load_log import SILVER, WriteCounts
from larder.storage.scratch import materialize

JOB = "oos_takeover"


def import_history(load: FeedLoad, folder: str, day: date) -> DataFrame:
    """Import Parquet rows (date, product_id) from `folder` into silver, using each row's date as its load day.

    Rows that contain a null or fall on a day already loaded from the feed are quarantined. A later feed load
    overwrites a day's imported rows, so runs are idempotent and order-independent. The folder is not modified.
    Returns the counts of rows read, quarantined, dropped as duplicates and imported, which are also stored under `day`.
    """
    lake = load.lake
    counts = lake.table(f"status/{JOB}", day.isoformat())
    reason = (
        F.when(F.col("date").isNull(), "date_missing")
        .when(F.col("product_id").isNull(), "product_id_missing")
        .when(is_in_days("date", load.loaded_days()), "day_already_loaded")
    )

    def import_rows() -> WriteCounts:
        df = lake.spark.read.parquet(folder).select(
            "date", F.col("product_id").cast("long"), reason.alias("reason")
        )
        row_counts = materialize(df.groupBy(df.columns).count())
        rows = row_counts.filter("reason IS NULL").selectExpr(
            "date AS feed_date", "product_id", "date AS ds"
        )
        if load.silver.exists():
            # Preserve any rows already imported for these days from another history.
            rows = materialize(
                rows.unionByName(
                    load.silver.read_days(get_distinct_days(rows))
                ).distinct()
            )
        quarantine = lake.table(f"quarantine/{JOB}", day.isoformat())
        writes = [
            lambda: load.silver.replace_days(rows),
            lambda: quarantine.replace(df.filter("reason IS NOT NULL")),
        ]
        run_in_parallel(lake.spark, writes)

        is_imported = F.col("reason").isNull()
        occurrences = F.col("count")
        metrics = {
            "rows_read": F.sum(occurrences),
            "quarantined_rows": F.sum(F.when(~is_imported, occurrences)),
            "repeated_rows": F.sum(F.when(is_imported, occurrences - 1)),
            "adopted_rows": F.count_if(is_imported),
        }
        counts.replace(
            row_counts.agg(
                *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items())
            )
        )
        return WriteCounts(
            *counts.read().select("adopted_rows", "quarantined_rows").first()
        )

    lake.log.single_step(JOB, day, TABLE, SILVER, import_rows)
    return counts.read()
