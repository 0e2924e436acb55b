"""Alerts for products that stay out of stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import select_out_of_stock_reports
from larder.operators.day_masks import build_month_bitmasks, build_trailing_bitmasks
from larder.sources.feed import HISTORY_SCHEMA
from larder.sources.named_tables import read_table
from larder.storage.batch_table import BatchTable
from larder.storage.lake import Lake
from larder.storage.scratch import cached
from larder.streaming.job import StreamJob

ALERT_DAYS = 7


class StockAlerts(StreamJob):
    """Emit one alert for each day ending a 7-day out-of-stock window, in the batch that completes the window."""

    name = "stock_alerts"
    inputs = [HISTORY_SCHEMA]

    # State grows with the number of products, so use RocksDB to keep it off the executor heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = "product_id bigint, alert_date date"
        self.alerts = BatchTable(
            lake.spark, self.path("alerts"), schema, "alert_date", by_month=True
        )

    def transform(self, history_df: DataFrame) -> DataFrame:
        """Aggregate out-of-stock days into one bitmask per product and month."""
        return build_month_bitmasks(
            select_out_of_stock_reports(history_df),
            "product_id",
            "oos_date",
            ALERT_DAYS - 1,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Derive alerts from the updated bitmasks and append those not already emitted."""
        windows_df = build_trailing_bitmasks(batch_df, "product_id", ALERT_DAYS - 1)
        full_windows_df = windows_df.filter(F.bit_count("pattern") == ALERT_DAYS)
        with cached(
            full_windows_df.select("product_id", F.col("day").alias("alert_date"))
        ) as alerts_df:
            self.alerts.write_new(alerts_df, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()


def stream_oos_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the full out-of-stock history, and return the resulting alerts."""
    return StockAlerts(Lake.trial(spark)).replay(
        read_table(spark, sf_dir, "oos_history")
    )
