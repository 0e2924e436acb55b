"""Daily bronze snapshots of source tables, stored in one folder per table and date."""

import json
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.storage import files
from larder.storage.scratch import write_and_count

# Leading and trailing whitespace is significant, and quoted values may span multiple lines.
_CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default CSV formats would truncate timestamps to milliseconds.
_CSV_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A multi-line CSV file is not splittable and is read by a single task, so limit the file size.
_CSV_ROWS_PER_FILE = 2_000_000

_METADATA_FILE = "_snapshot.json"


class SnapshotFormat(StrEnum):
    """The file format of a snapshot. Parquet is lossless; CSV reads empty strings back as null."""

    PARQUET = "parquet"
    CSV = "csv"


@dataclass(frozen=True)
class Snapshot:
    """A table's snapshot folder for one date. It is complete only once its write has finished.

    Past dates cannot be re-extracted, so a new snapshot is fully written to a staging folder before it is
    swapped in, and the previous one is backed up in the month's hidden `_replaced` folder.
    """

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, file_format: SnapshotFormat = SnapshotFormat.PARQUET
    ) -> int:
        """Overwrite the snapshot with `df` and return the row count."""

        def write_files(folder: str, observed_df: DataFrame) -> None:
            writer = observed_df.write.format(file_format.value)
            if file_format is SnapshotFormat.CSV:
                # An unquoted null in a single-column table would be an empty line, which readers skip.
                writer = writer.options(
                    **_CSV_DIALECT,
                    **_CSV_TIME_FORMATS,
                    quoteAll=len(df.columns) == 1,
                    maxRecordsPerFile=_CSV_ROWS_PER_FILE,
                )
            writer.save(folder)

        with files.temporary_folder(
            self.spark, self.path.rpartition("/")[0], "_draft"
        ) as staging_folder:
            row_count = write_and_count(
                df, partial(write_files, f"{staging_folder}/rows")
            )
            self._switch_to(f"{staging_folder}/rows", df.schema, file_format)
        return row_count

    def adopt(self, staging_folder: str, schema: StructType) -> int:
        """Move staged Parquet files into place as the snapshot and return the row count."""
        self._switch_to(staging_folder, schema, SnapshotFormat.PARQUET)
        return self.read().count()

    def is_complete(self) -> bool:
        """Return whether the folder holds a finished write, either from this library or an external job's CSV."""
        if files.exists(self.spark, self._description):
            return True
        has_csv = any(
            ".csv" in name for name in files.list_names(self.spark, self.path)
        )
        return has_csv and files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the snapshot with the source schema.

        CSV with a header written by an external job has no stored schema, so its schema is inferred.
        """
        if not self.is_complete():
            raise FileNotFoundError(f"no snapshot has been completed at {self.path}")
        if not files.exists(self.spark, self._description):
            return self.read_inferred()
        metadata = json.loads(files.read_text(self.spark, self._description))
        options = (
            {**_CSV_DIALECT, **_CSV_TIME_FORMATS}
            if metadata["format"] == SnapshotFormat.CSV
            else {}
        )
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.options(**options).load(
            self.path, metadata["format"], schema
        )

    def read_inferred(self) -> DataFrame:
        """Read a CSV snapshot with schema inference, which costs an extra pass over the data."""
        return self.spark.read.options(**_CSV_DIALECT, inferSchema=True).csv(self.path)

    @property
    def _description(self) -> str:
        return f"{self.path}/{_METADATA_FILE}"

    def _switch_to(
        self, folder: str, schema: StructType, file_format: SnapshotFormat
    ) -> None:
        metadata = {"format": file_format.value, "schema": schema.jsonValue()}
        files.create_text(
            self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
        )
        with ExitStack() as rollback:
            if files.exists(self.spark, self.path):
                month_folder, _, day = self.path.rpartition("/")
                backup_path = f"{month_folder}/_replaced/{day}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
                files.rename(self.spark, self.path, backup_path)
                rollback.callback(files.rename, self.spark, backup_path, self.path)
            files.rename(self.spark, folder, self.path)
            rollback.pop_all()
