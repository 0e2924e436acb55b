"""Streaming ingestion of bronze order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_csv_schema, filter_valid_order_lines
from larder.plans.csv_refresh import count_by_day
from larder.session import run_in_parallel
from larder.sources.csv_files import (
    get_invalid_records,
    filter_data_files,
    get_valid_records,
    read_records,
)
from larder.sources.named_tables import read_table
from larder.sources.raw_files import read_raw_files
from larder.storage.batch_table import BatchTable
from larder.storage.lake import Lake
from larder.storage.scratch import cached
from larder.streaming.job import StreamJob

_COUNT_COLUMNS = ("file_count", "records", "bad_records", "silver_rows", "units")


class OrderFilesIngest(StreamJob):
    """Reads a (file_path, file_text) stream, appends valid rows to silver by date and quarantines invalid records."""

    name = "order_files"
    inputs = ["file_path string, file_text string"]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.schema = get_csv_schema("orders")
        quarantine_schema = "ds date, file_path string, record_no int, reject_reason string, record string"
        counts_schema = ", ".join(
            ["ds date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        self.silver = BatchTable(
            lake.spark, self.path("silver"), f"ds date, {self.schema.toDDL()}", "ds"
        )
        self.quarantine = BatchTable(
            lake.spark, self.path("quarantine"), quarantine_schema, "ds", by_month=True
        )
        self.counts = BatchTable(
            lake.spark, self.path("counts"), counts_schema, "ds", by_month=True
        )

    def watch(self, root: str) -> list[DataFrame]:
        """Stream the raw CSV files that arrive under a bronze folder."""
        return [read_raw_files(self.lake.spark, root, "*.csv", self._reader())]

    def transform(self, files: DataFrame) -> DataFrame:
        """Filter to the data files that belong to an orders snapshot."""
        return filter_data_files(files, "orders").select("ds", "file_path", "file_text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse the batch's files once, and append the valid order lines, invalid records and daily counts."""
        with cached(read_records(batch_df, self.schema)) as records:
            order_lines = filter_valid_order_lines(get_valid_records(records))
            run_in_parallel(
                self.lake.spark,
                [
                    lambda: self.silver.write(order_lines, batch_id),
                    lambda: self.quarantine.write(
                        get_invalid_records(records), batch_id
                    ),
                    lambda: self.counts.write(
                        count_by_day(records, order_lines, units="quantity"), batch_id
                    ),
                ],
            )

    def result(self) -> DataFrame:
        """Return daily totals of files, records, invalid records, and the rows and units written to silver."""
        return (
            self.counts.read()
            .groupBy("ds")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )


def stream_order_files_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all bronze files as a stream, and return the daily counts for the order files."""
    return OrderFilesIngest(Lake.trial(spark)).replay(
        read_table(spark, sf_dir, "bronze_files")
    )
