"""Directory layout of the data lake."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import SparkSession

from larder.functions.day_folders import format_day_folder, parse_folder_day
from larder.storage import files
from larder.storage.load_log import LoadLog, StaleLoadError
from larder.storage.scratch import create_scratch_folder
from larder.storage.snapshots import Snapshot
from larder.storage.tables import DatePartitionedTable, BlueGreenTable
from larder.storage.tiered_table import TieredTable


@dataclass(frozen=True)
class Lake:
    """A data lake root with one folder per zone: bronze, silver, warehouse, quarantine and so on."""

    spark: SparkSession
    root: str

    @classmethod
    def trial(cls, spark: SparkSession) -> Self:
        """Create an empty temporary lake in the shared scratch folder, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def exists(self) -> bool:
        """Return whether any load has run against this lake."""
        return files.exists(self.spark, self.log.path)

    @property
    def log(self) -> LoadLog:
        """The log of all loads into this lake."""
        return LoadLog(self.spark, f"{self.root}/load_log")

    def path(self, zone: str, name: str) -> str:
        """Return the path of a dataset in a zone."""
        return f"{self.root}/{zone}/{files.encode_folder_name(name)}"

    def table(self, zone: str, name: str) -> BlueGreenTable:
        """Return a table that is overwritten in full."""
        return BlueGreenTable(self.spark, self.path(zone, name))

    def daily_table(
        self, zone: str, name: str, date_column: str = "ds"
    ) -> DatePartitionedTable:
        """Return a table that is partitioned by `date_column` and overwritten by partition."""
        return DatePartitionedTable(self.spark, self.path(zone, name), date_column)

    @property
    def bronze_root(self) -> str:
        """The root folder of the shop snapshots, laid out as `TABLE/Y/Y_M/Y_M_D`."""
        return f"{self.root}/bronze/shop"

    def bronze(self, table: str, day: date) -> Snapshot:
        """Return a shop table's bronze snapshot for the given date."""
        return Snapshot(
            self.spark,
            f"{self.bronze_root}/{files.encode_folder_name(table)}/{format_day_folder(day)}",
        )

    def bronze_days(self, table: str) -> list[date]:
        """Return the sorted dates of a shop table's complete snapshots. Raise FileNotFoundError if there are none."""
        folders = files.glob_paths(
            self.spark, f"{self.bronze_root}/{files.encode_folder_name(table)}/*/*/*"
        )
        days = sorted({day for folder in folders if (day := parse_folder_day(folder))})
        complete_days = [day for day in days if self.bronze(table, day).is_complete()]
        if not complete_days:
            raise FileNotFoundError(
                f"no snapshot of {table!r} has been completed in {self.root}"
            )
        return complete_days

    def silver(self, table: str) -> BlueGreenTable:
        """Return the silver table that holds a shop table's latest cleaned rows."""
        return self.table("silver/shop", table)

    def refuse_stale_silver(self, table: str, day: date) -> None:
        """Raise StaleLoadError if the silver table was loaded for a date later than `day`."""
        loaded_day = self.silver(table).label()
        if loaded_day and loaded_day > day.isoformat():
            raise StaleLoadError(
                f"silver {table} holds {loaded_day}; only a restore takes it back to {day}"
            )

    def rejects(self, target: str, day: date) -> BlueGreenTable:
        """Return the quarantine table of rows rejected from a warehouse table on one load date."""
        return self.table(
            f"quarantine/warehouse/{files.encode_folder_name(target)}", day.isoformat()
        )

    @property
    def feed_documents(self) -> DatePartitionedTable:
        """Bronze: the latest response with data for each feed and day."""
        return self.daily_table("bronze/oos", "documents")

    @property
    def feed_errors(self) -> DatePartitionedTable:
        """Bronze: the latest response without data for each feed and day."""
        return self.daily_table("bronze/oos", "errors")

    @property
    def feed_history(self) -> DatePartitionedTable:
        """Silver: the distinct stock-outs for each load date."""
        return self.daily_table("silver", "oos")

    @property
    def feed_quarantine(self) -> DatePartitionedTable:
        """Feed document elements that failed schema validation."""
        return self.daily_table("quarantine", "oos_elements")

    @property
    def distinct_stock_outs(self) -> TieredTable:
        """Stock-outs deduplicated by product and date."""
        return TieredTable(
            self.spark, self.path("warehouse", "fact_oos_distinct"), "oos_date"
        )

    @property
    def merged_products(self) -> BlueGreenTable:
        """The product dimension, including products deleted from the source."""
        return self.table("warehouse", "dim_products_merged")

    @property
    def complete_clients(self) -> BlueGreenTable:
        """The client dimension, with a placeholder for each buyer missing from the source."""
        return self.table("warehouse", "dim_clients_complete")

    @property
    def erasures(self) -> BlueGreenTable:
        """The number of records deleted from each raw file by each client erasure."""
        return self.table("status", "erasures")
