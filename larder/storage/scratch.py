"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.session import default_settings
from larder.storage import files

_STEP_SETTINGS = {
    # A materialized step's shuffle files are never read again, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # An Arrow batch sent to Python is held in several buffers at once, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, get_shared_folder(spark), f"larder-{purpose}"
    )


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call `write_fn` on the rows and return the number written, without a second scan.

    The count is observed in the write tasks themselves, where Spark counts a retried task only once.
    """
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    return IntermediateTables(
        create_scratch_folder(rows.sparkSession, "step")
    ).store_counted(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, truncating lineage and giving Spark accurate size stats."""
    return IntermediateTables(create_scratch_folder(rows.sparkSession, "step")).store(
        rows
    )


@dataclass(frozen=True)
class IntermediateTables:
    """Storage for intermediate tables that are read only by later steps of the same job."""

    folder: str

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize rows as Parquet and return the resulting DataFrame and its row count."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        row_count = write_and_count(
            rows, lambda observed_df: observed_df.write.parquet(path)
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as Parquet and return the resulting DataFrame."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[IntermediateTables]:
    """Yield storage for intermediate tables that is deleted on exit. Use `materialize` for results needed later."""
    with default_settings(spark, _STEP_SETTINGS):
        with files.temporary_folder(
            spark, get_shared_folder(spark), "larder-steps"
        ) as folder:
            yield IntermediateTables(folder)


@contextmanager
def cached(rows: DataFrame, eagerly: bool = True) -> Iterator[DataFrame]:
    """Cache rows until the context exits. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        if eagerly:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
