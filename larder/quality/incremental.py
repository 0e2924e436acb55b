"""Evaluate whether an incremental extract by order id could replace the full daily snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_csv_schema
from larder.operators.deltas import compute_snapshot_deltas
from larder.sources.csv_files import (
    filter_data_files,
    get_valid_records,
    is_valid_record,
    read_records,
)
from larder.sources.named_tables import read_table
from larder.storage.scratch import materialize


def compute_incremental_misses(files: DataFrame) -> DataFrame:
    """Simulate an incremental extract of ids above the high-water mark for each orders snapshot after the first.

    The extract would read only `fetched_rows` out of `snapshot_rows`. It would not capture `missed_inserts`,
    whose id is null or not above the mark, or `missed_deletes`. An updated row counts as one of each.
    """
    records = materialize(
        read_records(filter_data_files(files, "orders"), get_csv_schema("orders"))
    )
    daily_marks = materialize(_compute_high_water_marks(records))
    # There is only one high-water mark per day, so the table is small enough to broadcast.
    deltas = compute_snapshot_deltas(get_valid_records(records), daily_marks).join(
        F.broadcast(daily_marks), "ds"
    )
    order_id = F.col("order_id")
    high_water_id = F.col("high_water_id")
    delta = F.col("delta")
    is_fetched = order_id.isNotNull() & (
        high_water_id.isNull() | (order_id > high_water_id)
    )

    def count_changed_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.abs(delta)))

    counts = {
        "fetched_rows": count_changed_rows(is_fetched),
        "missed_inserts": count_changed_rows(~is_fetched & (delta > 0)),
        "missed_deletes": count_changed_rows(delta < 0),
    }
    changes = deltas.groupBy("ds").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        daily_marks.filter("is_later")
        .drop("is_later")
        .join(changes, "ds", "left")
        .fillna(0, list(counts))
    )


def _compute_high_water_marks(records: DataFrame) -> DataFrame:
    """Return each snapshot's valid row count and the maximum order id across all earlier snapshots."""
    snapshots = records.groupBy("ds").agg(
        F.count_if(is_valid_record()).alias("snapshot_rows"),
        F.max(F.when(is_valid_record(), F.col("order_id"))).alias("last_id"),
    )
    sorted_snapshots = snapshots.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("days")
    )
    return sorted_snapshots.select(
        "days", F.posexplode("days").alias("earlier", "day")
    ).select(
        "day.ds",
        F.array_max(F.slice("days.last_id", 1, "earlier")).alias("high_water_id"),
        "day.snapshot_rows",
        (F.col("earlier") > 0).alias("is_later"),
    )


def orders_incremental_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much an incremental extract by order id would save each day, and the changes it would miss."""
    return compute_incremental_misses(read_table(spark, sf_dir, "bronze_files"))
