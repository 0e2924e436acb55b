"""Base class for streaming jobs, providing checkpointing and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from larder.session import default_settings, run_in_parallel
from larder.storage import files
from larder.storage.lake import Lake
from larder.storage.scratch import create_scratch_folder

# Maximum input file bytes per core in a micro-batch, which bounds the batch size when processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables are stored in a lake.

    `inputs` declares the schema of each input stream. No job sets a watermark, so late-arriving rows are
    never dropped.
    """

    name: ClassVar[str]
    inputs: ClassVar[Sequence[str]]
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, lake: Lake):
        self.lake = lake
        self.batch_bytes = (
            _BATCH_BYTES_PER_CORE * lake.spark.sparkContext.defaultParallelism
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups that a batch updated."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, which each action recomputes. Must be idempotent when the latest batch is retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def watch(self, *folders: str) -> list[DataFrame]:
        """Return the job's input streams, one file source per folder."""
        return self._parquet_streams(folders)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Trigger at interval `every` if given; otherwise stop once caught up."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.lake.path("progress", self.name))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        with default_settings(self.lake.spark, self.settings):
            return writer.start()

    def replay(self, *tables: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay stored tables through the job, for example to backfill a new lake, and return its result.

        Each table is split into `deliveries` chunks regardless of row order. For each chunk, the job restarts
        from its checkpoint and stops once it has caught up.
        """
        spark = self.lake.spark
        staging_dirs = [
            f"{create_scratch_folder(spark, 'deliveries')}/rows" for _ in tables
        ]
        input_dirs = [create_scratch_folder(spark, "inbox") for _ in tables]
        run_in_parallel(
            spark,
            [
                partial(_write_deliveries, *pair, deliveries)
                for pair in zip(tables, staging_dirs, strict=True)
            ],
        )
        streams = self._parquet_streams(input_dirs)
        for delivery_id in range(deliveries):
            for staging_dir, input_dir in zip(staging_dirs, input_dirs, strict=True):
                if files.exists(spark, f"{staging_dir}/delivery={delivery_id}"):
                    files.rename(
                        spark,
                        f"{staging_dir}/delivery={delivery_id}",
                        f"{input_dir}/{delivery_id}",
                    )
            self.start(*streams).awaitTermination()
        return self.result()

    def path(self, table: str) -> str:
        """Return the path of one of the job's tables."""
        return self.lake.path(f"streams/{self.name}", table)

    def _reader(self) -> DataStreamReader:
        # By default, Spark silently skips files more than a week older than the newest file it has seen.
        return self.lake.spark.readStream.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        )

    def _parquet_streams(self, folders: Sequence[str]) -> list[DataFrame]:
        if len(folders) != len(self.inputs):
            raise ValueError(
                f"{self.name} reads {len(self.inputs)} folders, not {len(folders)}"
            )
        return [
            self._reader().schema(schema).parquet(folder, recursiveFileLookup=True)
            for schema, folder in zip(self.inputs, folders, strict=True)
        ]


def _write_deliveries(rows: DataFrame, folder: str, deliveries: int) -> None:
    chunked_df = rows.withColumn(
        "delivery", F.monotonically_increasing_id() % deliveries
    )
    chunked_df.write.parquet(folder, partitionBy="delivery")
