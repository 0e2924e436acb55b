"""A streaming sink table with exactly-once appends."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.calendar import is_in_days, month_start
from larder.operators.days import get_distinct_days
from larder.operators.sizing import cluster_for_write
from larder.storage import files
from larder.storage.tables import create_empty_df, read_partitions


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by the day or month of the date column `day`, then by batch id.

    After a restart, Spark replays the unfinished micro-batch with the same id and rows. The replay overwrites
    its own partitions, so no rows are lost or duplicated.
    """

    spark: SparkSession
    path: str
    columns: str
    day: str
    by_month: bool = False

    def write(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write the rows under `batch_id` and return the distinct dates written."""
        df = df.to(StructType.fromDDL(self.columns)).withColumn(
            "batch_id", F.lit(batch_id)
        )
        if self.by_month:
            df = df.withColumn("month", month_start(self.day))
        write_metrics = Observation()
        (
            cluster_for_write(df, self._period)
            .observe(write_metrics, F.collect_set(self.day).alias("days"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.path, mode="overwrite", partitionBy=[self._period, "batch_id"]
            )
        )
        return write_metrics.get["days"]

    def write_new(self, df: DataFrame, batch_id: int) -> list[date]:
        """Like `write`, but deduplicate within the batch and against earlier ones, scanning only the dates in `df`."""
        existing_df = self.read(get_distinct_days(df, self.day), before=batch_id)
        return self.write(
            df.distinct().join(existing_df, existing_df.columns, "left_anti"), batch_id
        )

    def read(
        self,
        days: Iterable[date] | None = None,
        since: int = 0,
        before: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` and to batch ids in the range [`since`, `before`)."""
        schema = StructType.fromDDL(self.columns)
        predicate = (
            F.col("batch_id") >= since
            if before is None
            else F.col("batch_id").between(since, before - 1)
        )
        paths = [self.path]
        if days is not None:
            days = sorted(days)
            predicate &= is_in_days(self.day, days)
            periods = sorted(
                {day.replace(day=1) if self.by_month else day for day in days}
            )
            paths = [f"{self.path}/{self._period}={period}" for period in periods]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = read_partitions(
            self.spark, self.path, paths, f"{self.columns}, batch_id bigint"
        )
        return df.filter(predicate).select(schema.names)

    @property
    def _period(self) -> str:
        return "month" if self.by_month else self.day
