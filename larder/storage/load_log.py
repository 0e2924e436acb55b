"""Persistent log of load steps, used to resume interrupted loads."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.storage import files
from larder.storage.tables import create_empty_df

logger = logging.getLogger(__name__)

BRONZE, SILVER, WAREHOUSE = LAYERS = ("bronze", "silver", "warehouse")

LOG_SCHEMA = (
    "job string, ds date, attempt int, table_name string, layer string, target string, status string, "
    "row_count bigint, rejected_rows bigint, error string, ended_at timestamp"
)


class StaleLoadError(RuntimeError):
    """Raised when a step would write one load date's rows in place of another's."""


@dataclass(frozen=True)
class WriteCounts:
    """The number of rows a step wrote to its target table and to quarantine."""

    rows: int
    rejected: int = 0
    target: str | None = None


@dataclass(frozen=True)
class LoadLog:
    """A log stored as one small JSON file per step, which Spark can read as a table."""

    spark: SparkSession
    path: str

    def begin(
        self,
        job: str,
        day: date,
        tables: Sequence[str] | None = None,
        resume: bool = True,
    ) -> "Attempt":
        """Start the next attempt for a job and load date. If `resume` is false, close any interrupted one first.

        Attempts on different `tables` are independent and may run concurrently.
        """
        folder = self._folder(job, day)
        if not resume:
            Attempt(self.spark, folder, job, day, tables).finish()
        return Attempt(self.spark, folder, job, day, tables)

    def single_step(
        self,
        job: str,
        day: date,
        table: str,
        layer: str,
        action: Callable[[], WriteCounts],
    ) -> WriteCounts:
        """Run and log a single-step load."""
        attempt = self.begin(job, day, [table])
        counts = attempt.step(table, layer, action)
        attempt.finish()
        return counts

    def read(self) -> DataFrame:
        """Return all log entries: 'done', 'failed' or 'refused' for a step, and 'finished' for a closed load."""
        return self._read(self.path)

    def completed_steps(self, job: str, day: date | None = None) -> DataFrame:
        """Return a job's successful steps for one load date or all dates. Only the matching folder is listed."""
        return self._read(self._folder(job, day)).filter(F.col("status") == "done")

    def _read(self, folder: str) -> DataFrame:
        if not files.exists(self.spark, folder):
            return create_empty_df(self.spark, StructType.fromDDL(LOG_SCHEMA))
        return self.spark.read.schema(LOG_SCHEMA).json(folder, recursiveFileLookup=True)

    def _folder(self, job: str, day: date | None) -> str:
        return f"{self.path}/{files.encode_folder_name(job)}/{day or ''}"


class Attempt:
    """A single load attempt. Tracks the steps completed by earlier, unfinished attempts for the same date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str,
        day: date,
        tables: Sequence[str] | None,
    ):
        self._spark = spark
        self._folder = folder
        self._job = job
        self._day = day
        self._tables = tables
        file_names = files.list_names(spark, folder)
        entries = [
            json.loads(files.read_text(spark, f"{folder}/{name}"))
            for name in file_names
        ]
        end_markers = [entry for entry in entries if entry["status"] == "finished"]

        def is_closed(step: dict) -> bool:
            closed_scopes = (
                marker["tables"]
                for marker in end_markers
                if marker["attempt"] >= step["attempt"]
            )
            return any(
                scope is None or step["table_name"] in scope for scope in closed_scopes
            )

        self.number = 1 + max((entry["attempt"] for entry in entries), default=0)
        self._completed = {
            (entry["table_name"], entry["layer"])
            for entry in entries
            if entry["status"] == "done" and not is_closed(entry)
        }

    def inherits(self, table: str, layer: str) -> bool:
        """Return whether an earlier, unfinished attempt already completed this step."""
        return (table, layer) in self._completed

    def step(
        self, table: str, layer: str, action: Callable[[], WriteCounts]
    ) -> WriteCounts:
        """Run a step and log its row counts. Exceptions are logged and re-raised."""
        name = f"{layer}-{files.encode_folder_name(table)}"
        step_fields = {"table_name": table, "layer": layer}
        try:
            counts = action()
        except Exception as error:
            status = "refused" if isinstance(error, StaleLoadError) else "failed"
            self._record(
                name,
                **step_fields,
                status=status,
                error=f"{type(error).__name__}: {error}",
            )
            logger.error("%s %s: %s %s %s", self._job, self._day, layer, table, status)
            raise
        count_fields = {
            "target": counts.target,
            "row_count": counts.rows,
            "rejected_rows": counts.rejected,
        }
        self._record(name, **step_fields, status="done", **count_fields)
        logger.info(
            "%s %s: %s %s has %d rows", self._job, self._day, layer, table, counts.rows
        )
        return counts

    def finish(self) -> None:
        """Mark the load as finished, so the next run for this date and these tables starts from scratch."""
        self._record(f"end-{uuid.uuid4().hex}", status="finished", tables=self._tables)

    def _record(self, name: str, **fields: object) -> None:
        entry = {
            "job": self._job,
            "ds": self._day.isoformat(),
            "attempt": self.number,
            **fields,
            "ended_at": datetime.now(UTC).isoformat(),
        }
        files.create_text(
            self._spark,
            f"{self._folder}/{self.number:05d}-{name}.json",
            json.dumps(entry),
        )
