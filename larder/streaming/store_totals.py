"""Daily totals per store, updated incrementally as order lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import ORDER_SCHEMA, filter_valid_order_lines
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.tables import BlueGreenTable
from larder.streaming.job import StreamJob

_TOTAL_COLUMNS = ("line_count", "units_sold", "units_returned")
_SCHEMA = ", ".join(
    [
        "store_id bigint",
        "order_date date",
        *(f"{name} bigint" for name in _TOTAL_COLUMNS),
    ]
)


class StoreTotals(StreamJob):
    """Aggregate order lines by order date. The state and the output table hold one row per store and day."""

    name = "store_totals"
    inputs = [ORDER_SCHEMA]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.totals = BlueGreenTable(lake.spark, self.path("totals"))

    def transform(self, orders_df: DataFrame) -> DataFrame:
        """Compute running totals per store and order date."""
        quantity = F.col("quantity").cast("bigint")
        return (
            filter_valid_order_lines(orders_df)
            .groupBy("store_id", "order_date")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
                F.sum(F.greatest(-quantity, F.lit(0))).alias("units_returned"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals. Totals never decrease, so the maximum is the latest value."""
        grouped = self.result().unionByName(batch_df).groupBy("store_id", "order_date")
        self.totals.replace(
            grouped.agg(*(F.max(name).alias(name) for name in _TOTAL_COLUMNS))
        )

    def result(self) -> DataFrame:
        """Return the stored totals."""
        return self.totals.read_or_empty(_SCHEMA)


def stream_store_daily_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all order rows, and return the line count, units sold and units returned per store and day."""
    return StoreTotals(Lake.trial(spark)).replay(
        read_table(spark, sf_dir, "shop_orders")
    )
