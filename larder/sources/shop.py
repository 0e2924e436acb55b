"""Sources of the shop's tables for the daily load: the live database or an export folder."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from larder.sources.catalog import get_base_tables
from larder.sources.database import RelationalDatabase
from larder.sources.named_tables import SHOP_PREFIX, export_path, read_table
from larder.sources.slicing import plan_slices
from larder.storage import files

logger = logging.getLogger(__name__)


class ShopSource(Protocol):
    """A source whose tables can be listed and read in full."""

    def catalog(self) -> DataFrame:
        """Return the `table_schema`, `table_name` and `table_type` of every relation."""

    def table_names(self) -> list[str]:
        """Return the distinct names of the tables to load."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, preserving the source schema."""


@dataclass(frozen=True)
class ExportSource:
    """A source backed by Parquet exports: `source_catalog` for the catalog and `shop_x` for each exported table `x`."""

    spark: SparkSession
    folder: str

    def catalog(self) -> DataFrame:
        """Read the exported catalog."""
        return read_table(self.spark, self.folder, "source_catalog")

    def table_names(self) -> list[str]:
        """Return the names of the catalog's base tables that have an export."""
        names = sorted(
            {row.table_name for row in get_base_tables(self.catalog()).collect()}
        )
        return [
            name
            for name in names
            if files.exists(self.spark, export_path(self.folder, SHOP_PREFIX + name))
        ]

    def read(self, table: str) -> DataFrame:
        """Read an exported table."""
        return read_table(self.spark, self.folder, SHOP_PREFIX + table)


@dataclass(frozen=True)
class DatabaseSource:
    """A source backed by the live database. Each table is read in parallel, in about `slices` partitions.

    Each slice is read in its own transaction, so use a paused replica or run off-peak. `slice_keys`
    maps table names to the indexed columns to partition on.
    """

    database: RelationalDatabase
    slices: int = 16
    slice_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    main_schema: str = "public"

    def catalog(self) -> DataFrame:
        """Read the catalog from `information_schema.tables`."""
        return self.database.read("information_schema.tables")

    def table_names(self) -> list[str]:
        """Return the names of the base tables across all shop schemas."""
        return sorted(self._schemas)

    def read(self, table: str) -> DataFrame:
        """Read a table by name. A name that exists in several schemas resolves to `main_schema`."""
        schemas = self._schemas[table]
        if len(schemas) > 1:
            if self.main_schema not in schemas:
                raise ValueError(
                    f"table {table!r} is in {schemas}, but not in {self.main_schema!r}"
                )
            logger.warning(
                "table %r is in %s; loading the one in %r",
                table,
                schemas,
                self.main_schema,
            )
        relation = self.database.quote(
            schemas[0] if len(schemas) == 1 else self.main_schema, table
        )
        predicates = plan_slices(
            self.database, relation, self.slices, self.slice_keys.get(table)
        )
        return self.database.read(relation, predicates)

    @cached_property
    def _schemas(self) -> dict[str, list[str]]:
        schemas_by_table = defaultdict(list)
        for schema, table in sorted(get_base_tables(self.catalog()).collect()):
            schemas_by_table[table].append(schema)
        return dict(schemas_by_table)
