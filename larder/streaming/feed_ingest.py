"""Streaming ingestion of out-of-stock feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import run_in_parallel
from larder.sources import feed
from larder.sources.named_tables import read_table
from larder.storage.batch_table import BatchTable
from larder.storage.lake import Lake
from larder.storage.scratch import cached
from larder.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingests stock-outs from feed responses, deduplicated by (product, date).

    Invalid elements and error documents, which have no `element_index`, are quarantined. Each batch is deduplicated
    against the stored stock-outs for only the dates it contains, so nothing accumulates in Spark's state store.
    """

    name = "feed_ingest"
    inputs = [feed.RESPONSE_SCHEMA]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        stock_out_schema = "product_id bigint, oos_date date"
        quarantine_schema = "response_id bigint, ds date, element_index int, reason string, element string"
        self.stock_outs = BatchTable(
            lake.spark,
            self.path("stock_outs"),
            stock_out_schema,
            "oos_date",
            by_month=True,
        )
        self.quarantine = BatchTable(
            lake.spark, self.path("quarantine"), quarantine_schema, "ds", by_month=True
        )

    def transform(self, responses: DataFrame) -> DataFrame:
        """Drop responses with a null body and classify the rest in a `kind` column."""
        responses_with_body = responses.select("response_id", "ds", "body").filter(
            F.col("body").isNotNull()
        )
        return responses_with_body.withColumn("kind", feed.classify_body(F.col("body")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's new stock-outs, and quarantine its errors and invalid elements."""
        has_data = F.col("kind") == feed.DATA
        errors = batch_df.filter(~has_data).withColumnsRenamed(
            {"kind": "reason", "body": "element"}
        )
        with cached(batch_df), cached(
            feed.read_elements(batch_df.filter(has_data))
        ) as elements:
            stock_outs = feed.get_valid_elements(elements).select(
                "product_id", F.col("feed_date").alias("oos_date")
            )
            rejects = feed.get_invalid_elements(elements).unionByName(
                errors, allowMissingColumns=True
            )
            run_in_parallel(
                self.lake.spark,
                [
                    lambda: self.stock_outs.write_new(stock_outs, batch_id),
                    lambda: self.quarantine.write(rejects, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        """Return the deduplicated stock-outs."""
        return self.stock_outs.read()


def stream_oos_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all stored responses as a stream, and return the distinct (product, date) stock-outs."""
    return FeedIngest(Lake.trial(spark)).replay(
        read_table(spark, sf_dir, "oos_responses")
    )
