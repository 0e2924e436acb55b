"""Streaming detection of order lines placed on a day when the feed reports their product out of stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import (
    ORDER_SCHEMA,
    filter_valid_order_lines,
    select_out_of_stock_reports,
)
from larder.operators.joins import lookup
from larder.session import run_in_parallel
from larder.sources.feed import HISTORY_SCHEMA
from larder.sources.named_tables import read_table
from larder.storage.batch_table import BatchTable
from larder.storage.lake import Lake
from larder.storage.scratch import cached
from larder.streaming.job import StreamJob

_JOIN_KEYS = ["product_id", "order_date"]


class OutOfStockOrders(StreamJob):
    """Joins the order stream with the out-of-stock stream, regardless of arrival order or lateness.

    Without a watermark, Spark's stream-stream join would keep every order line in its state store indefinitely.
    Instead, both sides are stored in Parquet partitioned by month, and each batch reads back only the dates it
    contains. A line is matched once: on arrival if its report exists, or else by the first report for its join key.
    """

    name = "orders_while_out"
    inputs = [ORDER_SCHEMA, HISTORY_SCHEMA]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        line_schema = ORDER_SCHEMA
        report_schema = "product_id bigint, order_date date"
        self.lines = BatchTable(
            lake.spark, self.path("lines"), line_schema, "order_date", by_month=True
        )
        self.reports = BatchTable(
            lake.spark, self.path("reports"), report_schema, "order_date", by_month=True
        )
        self.matches = BatchTable(
            lake.spark, self.path("matches"), line_schema, "order_date", by_month=True
        )

    def transform(self, orders: DataFrame, history: DataFrame) -> DataFrame:
        """Union valid order lines with out-of-stock reports. Report rows have a null `order_id`."""
        reports = select_out_of_stock_reports(history).toDF(*_JOIN_KEYS)
        return filter_valid_order_lines(orders).unionByName(
            reports, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's order lines and previously unseen reports, then append the resulting matches."""
        is_order_line = F.col("order_id").isNotNull()
        with cached(batch_df.filter(~is_order_line).select(_JOIN_KEYS)) as reports:
            line_days, report_days = run_in_parallel(
                self.lake.spark,
                [
                    lambda: self.lines.write(batch_df.filter(is_order_line), batch_id),
                    lambda: self.reports.write_new(reports, batch_id),
                ],
            )
        new_lines = self.lines.read(line_days, since=batch_id)
        known_reports = self.reports.read(line_days)
        earlier_lines = self.lines.read(report_days, before=batch_id)
        immediate_matches = lookup(new_lines, known_reports, _JOIN_KEYS, "left_semi")
        late_matches = lookup(
            earlier_lines,
            self.reports.read(report_days, since=batch_id),
            _JOIN_KEYS,
            "left_semi",
        )
        self.matches.write(late_matches.unionByName(immediate_matches), batch_id)

    def result(self) -> DataFrame:
        """Return all order lines matched so far."""
        return self.matches.read()


def stream_orders_while_oos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all orders and stock-out history, and return the lines placed while their product was out of stock."""
    orders = read_table(spark, sf_dir, "shop_orders")
    history = read_table(spark, sf_dir, "oos_history")
    return OutOfStockOrders(Lake.trial(spark)).replay(orders, history)
