"""Parquet tables that can be replaced atomically, so readers never see a partial write."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.sizing import cluster_for_write
from larder.session import limit_listing_parallelism
from larder.storage import files
from larder.storage.scratch import write_and_count


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_partitions(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given partition folders of a Parquet table."""
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).option("basePath", root).parquet(*folders)


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    label: str | None


@dataclass(frozen=True)
class BlueGreenTable:
    """A table stored in two folders, `blue` and `green`. The one with the higher version is live.

    A replacement overwrites the inactive folder and writes its version marker last. New data can therefore
    be derived from the current version, an interrupted write leaves that version live, and storage never
    exceeds two copies of the table. A DataFrame from `read` stays valid through one replacement. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._live_number() > 0

    def label(self) -> str | None:
        """Return the live version's label, such as its load date, or None if there is none."""
        return self._live().label if self.exists() else None

    def read(self) -> DataFrame:
        """Read the live version of the table."""
        version = self._live()
        return self._read(version, [self._folder(version.number)])

    def read_or_empty(self, schema_ddl: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_empty_df(self.spark, StructType.fromDDL(schema_ddl))
        )

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with `df` and return the row count."""
        version_number = self._live_number() + 1
        row_count = self._write(df, self._folder(version_number))
        metadata = {"schema": df.schema.toNullable().jsonValue(), "label": label}
        files.create_text(
            self.spark, self._marker(version_number), json.dumps(metadata)
        )
        return row_count

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching `condition` with `df`. Meant for small tables: it rewrites the whole table."""
        if self.exists():
            df = self.read().filter(~condition.eqNullSafe(True)).unionByName(df)
        self.replace(df)

    def append(self, df: DataFrame) -> int:
        """Append `df` to the live version and return the number of rows written."""
        if not self.exists():
            return self.replace(df)
        version = self._live()
        return self._write(
            df.to(version.schema), self._folder(version.number), mode="append"
        )

    def _read(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        return read_partitions(
            self.spark, self._folder(version.number), folders, version.schema
        ).to(version.schema)

    def _write(self, df: DataFrame, folder: str, mode: str = "overwrite") -> int:
        return write_and_count(
            df, lambda observed_df: observed_df.write.parquet(folder, mode=mode)
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{'blue' if version_number % 2 else 'green'}"

    def _marker(self, version_number: int) -> str:
        return f"{self._folder(version_number)}/_version/{version_number}.json"

    def _live_number(self) -> int:
        markers = files.glob_paths(
            self.spark, f"{self.path}/{{blue,green}}/_version/*.json"
        )
        return max((int(PurePosixPath(marker).stem) for marker in markers), default=0)

    def _live(self) -> _Version:
        version_number = self._live_number()
        if not version_number:
            raise FileNotFoundError(f"no table has been completed at {self.path}")
        metadata = json.loads(files.read_text(self.spark, self._marker(version_number)))
        return _Version(
            version_number, StructType.fromJson(metadata["schema"]), metadata["label"]
        )


@dataclass(frozen=True)
class DatePartitionedTable(BlueGreenTable):
    """A table partitioned by the date column named in `day`."""

    day: str = "ds"

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days`, without listing any other partition."""
        version = self._live()
        folders = self._stored_folders(version, days)
        return (
            self._read(version, folders)
            if folders
            else create_empty_df(self.spark, version.schema)
        )

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Partitions in `days` with no rows in `df` are truncated, so a rerun that produces nothing does not
        leave stale rows behind. All other partitions are unchanged.
        """
        if not self.exists():
            return self.replace(df)
        version = self._live()
        observation = Observation()
        (
            cluster_for_write(df.to(version.schema), self.day)
            .observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set(self.day).alias("days"),
            )
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._folder(version.number), mode="overwrite", partitionBy=self.day
            )
        )
        metrics = observation.get
        for folder in self._stored_folders(version, set(days) - set(metrics["days"])):
            create_empty_df(self.spark, version.schema).drop(self.day).write.parquet(
                folder, mode="overwrite"
            )
        return metrics["rows"]

    def _write(self, df: DataFrame, folder: str, mode: str = "overwrite") -> int:
        def write_partitioned(observed_df: DataFrame) -> None:
            writer = observed_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder, mode=mode, partitionBy=self.day)

        return write_and_count(cluster_for_write(df, self.day), write_partitioned)

    def _stored_folders(self, version: _Version, days: Iterable[date]) -> list[str]:
        folders = (
            f"{self._folder(version.number)}/{self.day}={day.isoformat()}"
            for day in sorted(set(days))
        )
        return [folder for folder in folders if files.exists(self.spark, folder)]
