"""Helpers that query scratch databases in the shared folder from a subprocess, as a separate executor would."""

import subprocess
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from larder.storage import files
from larder.storage.scratch import get_shared_folder

_QUERY_SCRIPT = "import sqlite3, sys; print(*sqlite3.connect(sys.argv[1]).execute(sys.argv[2]).fetchone())"


def count_rows_in_subprocess(spark: SparkSession, schema: str, table: str) -> list[int]:
    """Return the table's row count in each currently open scratch database."""
    paths = Path(files.absolute_path(spark, get_shared_folder(spark))).glob(
        f"*/{schema}.db"
    )
    sql = f"SELECT COUNT(*) FROM {table}"
    return [
        int(subprocess.check_output([sys.executable, "-c", _QUERY_SCRIPT, path, sql]))
        for path in paths
    ]


def track_row_counts_on_read(
    spark: SparkSession, monkeypatch, reader_cls: type, schema: str
) -> dict[str, list[int]]:
    """Patch `reader_cls.read` to record, per table, the row counts visible to another process at read time."""
    row_counts, original_read = {}, reader_cls.read

    def read_with_tracking(self, table):
        row_counts[table] = count_rows_in_subprocess(spark, schema, table)
        return original_read(self, table)

    monkeypatch.setattr(reader_cls, "read", read_with_tracking)
    return row_counts
