"""Publishing of silver data: schema validation, quarantine of rejected rows and warehouse writes."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from larder.operators.validation import TableSchema, filter_valid_rows, rejected
from larder.session import run_in_parallel
from larder.storage.lake import Lake
from larder.storage.load_log import WriteCounts


class Warehouse(Protocol):
    """Interface for reading and fully overwriting tables by name."""

    def replace(
        self, name: str, df: DataFrame, table_schema: TableSchema | None
    ) -> int:
        """Overwrite the table with `df`, creating it if needed, and return the row count."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""


@dataclass(frozen=True)
class LakeWarehouse:
    """Warehouse that stores its tables as Parquet in the lake."""

    lake: Lake

    def replace(
        self, name: str, df: DataFrame, table_schema: TableSchema | None
    ) -> int:
        """Overwrite the table atomically."""
        return self.lake.table("warehouse", name).replace(df)

    def read(self, name: str) -> DataFrame:
        """Read the table."""
        return self.lake.table("warehouse", name).read()


def publish(
    lake: Lake,
    warehouse: Warehouse,
    df: DataFrame,
    table_schema: TableSchema,
    day: date,
) -> WriteCounts:
    """Overwrite a table with the rows that pass schema validation, and quarantine the rest under the load date."""
    published_count, rejected_count = run_in_parallel(
        lake.spark,
        [
            lambda: warehouse.replace(
                table_schema.name, filter_valid_rows(df, table_schema), table_schema
            ),
            lambda: lake.rejects(table_schema.name, day).replace(
                rejected(df, table_schema)
            ),
        ],
    )
    return WriteCounts(published_count, rejected_count, table_schema.name)
