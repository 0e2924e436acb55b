"""Build silver tables from bronze snapshots delivered as raw CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import is_in_days
from larder.functions.day_folders import format_day_folder
from larder.model.shop import get_csv_schema, get_table_spec
from larder.operators.days import create_days_df, get_distinct_days
from larder.operators.deltas import (
    apply_deltas,
    count_row_occurrences,
    multisets_equal,
    compute_snapshot_deltas,
)
from larder.session import run_in_parallel
from larder.sources.csv_files import (
    get_invalid_records,
    filter_data_files,
    get_valid_records,
    read_records,
)
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.load_log import SILVER, WriteCounts
from larder.storage.scratch import materialize

JOB = "csv_refresh"


class CsvRefresh:
    """Refreshes the tables derived from one source table's raw files, given as (file_path, file_text) rows."""

    def __init__(self, lake: Lake, table: str, files_df: DataFrame):
        self.lake = lake
        self.spec = get_table_spec(table)
        self.schema = get_csv_schema(table)
        self.files = filter_data_files(files_df, table)
        self.silver = lake.silver(table)
        self.silver_by_day = lake.daily_table("silver/shop_by_day", table)
        self.replica = lake.table("silver/replica", table)
        self.deltas = lake.daily_table("silver/deltas", table)
        self.quarantine = lake.daily_table("quarantine/csv", table)
        self.day_counts = lake.table("status/csv_days", table)

    def refresh_latest(self) -> DataFrame:
        """Overwrite the silver table from the latest snapshot and return it. Older files are not parsed.

        If there are no snapshots, silver is left unchanged. The refresh fails if silver contains a later day.
        """
        (day,) = self.files.agg(F.max("ds")).first()
        if day is not None:
            self.lake.log.single_step(
                JOB, day, self.spec.name, SILVER, lambda: self._refresh(day)
            )
        return self.silver.read_or_empty(self.schema.toDDL())

    def rebuild_days(self) -> DataFrame:
        """Overwrite each snapshot's partition in the date-partitioned silver table, and return that table."""
        records_df = materialize(read_records(self.files, self.schema))
        days = get_distinct_days(records_df)
        silver_df = self.spec.refine(get_valid_records(records_df))
        run_in_parallel(
            self.lake.spark,
            [
                lambda: self.silver_by_day.replace_days(silver_df, days),
                lambda: self.quarantine.replace_days(
                    get_invalid_records(records_df), days
                ),
            ],
        )
        counts_df = count_by_day(records_df, self.silver_by_day.read_days(days))
        self.day_counts.replace_where(is_in_days("ds", days), counts_df)
        return self.silver_by_day.read()

    def replicate(self) -> DataFrame:
        """Incrementally update the replica of a keyless table, and return all deltas to date.

        The replica stores each distinct row with its count in `copies`. It is initialized from the first snapshot,
        updated with all later deltas, and then verified against the latest snapshot. Snapshots older than the
        previous run's high-water mark are not parsed again.
        """
        watermark = self.replica.label()
        files_df = (
            self.files.filter(F.col("ds") >= date.fromisoformat(watermark))
            if watermark
            else self.files
        )
        records_df = materialize(read_records(files_df, self.schema))
        days = get_distinct_days(records_df)
        valid_df = get_valid_records(records_df)
        if watermark and watermark not in map(str, days):
            raise FileNotFoundError(
                f"the snapshot of {watermark}, which the copy of {self.spec.name} holds, is gone"
            )

        def get_snapshot(day: date) -> DataFrame:
            return count_row_occurrences(valid_df.filter(F.col("ds") == day).drop("ds"))

        writes = [
            lambda: self.deltas.replace_days(
                compute_snapshot_deltas(
                    valid_df, create_days_df(self.lake.spark, days)
                ),
                days[1:],
            ),
            lambda: self.quarantine.replace_days(get_invalid_records(records_df), days),
        ]
        if days and not watermark:
            writes.append(
                lambda: self.replica.replace(
                    get_snapshot(days[0]), label=days[0].isoformat()
                )
            )
        run_in_parallel(self.lake.spark, writes)
        if days[1:]:
            updated_df = apply_deltas(
                self.replica.read(), self.deltas.read_days(days[1:])
            )
            self.replica.replace(updated_df, label=days[-1].isoformat())
        if days and not multisets_equal(self.replica.read(), get_snapshot(days[-1])):
            raise RuntimeError(
                f"the copy of {self.spec.name} differs from its snapshot of {days[-1]}"
            )
        return self.deltas.read()

    def _refresh(self, day: date) -> WriteCounts:
        self.lake.refuse_stale_silver(self.spec.name, day)
        files_df = self.files.filter(
            F.col("file_path").startswith(f"{self.spec.name}/{format_day_folder(day)}/")
        )
        records_df = materialize(read_records(files_df, self.schema))
        silver_df = self.spec.refine(get_valid_records(records_df).drop("ds"))
        written_count, rejected_count = run_in_parallel(
            self.lake.spark,
            [
                lambda: self.silver.replace(silver_df, label=day.isoformat()),
                lambda: self.quarantine.replace_days(
                    get_invalid_records(records_df), [day]
                ),
            ],
        )
        return WriteCounts(written_count, rejected_count)


def count_by_day(
    records_df: DataFrame, silver_df: DataFrame, **silver_sums: str
) -> DataFrame:
    """Return file, record, invalid record and silver row counts per `ds`, plus any named sums of silver columns."""
    source_counts_df = records_df.groupBy("ds").agg(
        F.count_if(F.coalesce("record_no", F.lit(1)) == 1).alias("file_count"),
        F.count("record_no").alias("records"),
        F.count("reject_reason").alias("bad_records"),
    )
    sum_exprs = (F.sum(column).alias(name) for name, column in silver_sums.items())
    silver_counts_df = silver_df.groupBy("ds").agg(
        F.count("*").alias("silver_rows"), *sum_exprs
    )
    return source_counts_df.join(silver_counts_df, "ds", "left").fillna(0)


def _create_trial_refresh(spark: SparkSession, sf_dir: str, table: str) -> CsvRefresh:
    return CsvRefresh(
        Lake.trial(spark), table, read_table(spark, sf_dir, "bronze_files")
    )


def orders_silver_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh silver orders from the latest CSV snapshot and return them."""
    return _create_trial_refresh(spark, sf_dir, "orders").refresh_latest()


def products_silver_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh silver products from the latest CSV snapshot and return them."""
    return _create_trial_refresh(spark, sf_dir, "products").refresh_latest()


def clients_silver_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver clients for every day that has a CSV snapshot and return them."""
    return _create_trial_refresh(spark, sf_dir, "clients").rebuild_days()


def order_snapshot_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order rows added and removed between consecutive CSV snapshots, verified on a replica."""
    return _create_trial_refresh(spark, sf_dir, "orders").replicate()
