"""Maintain the current product dimension from out-of-order snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import PRODUCT_ATTRIBUTES, PRODUCT_SCHEMA, remap_departments
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.tables import BlueGreenTable
from larder.streaming.job import StreamJob

_SCHEMA = f"{PRODUCT_SCHEMA}, first_ds date, last_ds date"

# Compact recent changes into the base table once they exceed this fraction of its row count.
_COMPACTION_RATIO = 0.1


class ProductUpsert(StreamJob):
    """Upsert each product's attributes from its latest `ds`, tracking first-seen and last-seen dates.

    Each batch is merged into a small change table (`recent`) to avoid rewriting the base table (`settled`).
    The merge is idempotent, so the job can safely restart after a failure between any two writes.
    """

    name = "product_upsert"
    inputs = [f"{PRODUCT_SCHEMA}, ds date"]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.settled = BlueGreenTable(lake.spark, self.path("dim_products"))
        self.recent = BlueGreenTable(lake.spark, self.path("recent_changes"))

    def transform(self, snapshots_df: DataFrame) -> DataFrame:
        """Convert snapshot rows to dimension rows, with `first_ds` and `last_ds` both set to `ds`."""
        date_cols = [F.col("ds").alias("first_ds"), F.col("ds").alias("last_ds")]
        return remap_departments(snapshots_df).select(
            "product_id", *PRODUCT_ATTRIBUTES, *date_cols
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch, keeping the latest record per product so that late and duplicate rows are safe."""
        change_count = self.recent.replace(
            _merge_products(self.recent.read_or_empty(_SCHEMA), batch_df)
        )
        if (
            change_count
            > _COMPACTION_RATIO * self.settled.read_or_empty(_SCHEMA).count()
        ):
            self.settled.replace(self.result())
            self.recent.replace(self.recent.read().limit(0))

    def result(self) -> DataFrame:
        """Return the current dimension by merging the base table with recent changes."""
        return _merge_products(
            self.settled.read_or_empty(_SCHEMA), self.recent.read_or_empty(_SCHEMA)
        )


def _merge_products(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*PRODUCT_ATTRIBUTES), "last_ds").alias("latest")
    grouped = existing_df.unionByName(updates_df).groupBy("product_id")
    merged_df = grouped.agg(
        latest, F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds")
    )
    return merged_df.select("product_id", "latest.*", "first_ds", "last_ds")


def stream_dim_products_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all product snapshots, and return the current dimension."""
    return ProductUpsert(Lake.trial(spark)).replay(
        read_table(spark, sf_dir, "product_snapshots")
    )
