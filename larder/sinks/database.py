"""Warehouse sink backed by a relational database."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.model.warehouse import STAR_SCHEMA
from larder.operators.validation import TableSchema, Field
from larder.sources.database import RelationalDatabase
from larder.sources.slicing import plan_slices
from larder.storage.scratch import write_and_count

logger = logging.getLogger(__name__)

# Table options for an MPP PostgreSQL warehouse: compressed columnar storage, distributed by the declared key.
COLUMNAR_TABLE_OPTIONS = "WITH (appendoptimized=true, orientation=column, compresstype=zlib, compresslevel=5) DISTRIBUTED BY ({key})"

_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Warehouse in a database with transactional TRUNCATE and DDL, such as PostgreSQL, Derby or SQLite.

    Rows are written to a staging table over at most `connections` connections, then moved to the target in a
    single transaction. A target with a declared schema is never dropped, preserving its types, lengths and
    NOT NULL constraints. A failed load leaves the existing rows in place. `table_options` is appended to a
    declared table's CREATE TABLE statement, with `{key}` as a placeholder for the distribution key.

    Tables are stored in `schema`, which defaults to the connection's schema. Existing columns are matched by name,
    ignoring order and case; `column_names` maps declared column names to database column names for each table.
    """

    database: RelationalDatabase
    connections: int = 8
    table_options: str = ""
    schema: str | None = None
    column_names: Mapping[str, Mapping[str, str]] | None = None

    def declare(self, table_schema: TableSchema) -> None:
        """Create the table from its declared schema if it does not exist."""
        if not self.database.has_table(table_schema.name, self.schema):
            self.database.execute(self.create_statement(table_schema))

    def create_statement(
        self, table_schema: TableSchema, name: str | None = None
    ) -> str:
        """Build the CREATE TABLE statement for a declared schema, optionally overriding the table name."""
        name = name or table_schema.name
        column_mapping = self._own_names(name)

        def build_column_ddl(field: Field) -> str:
            sql_type = (
                field.data_type.simpleString().upper()
                if field.length is None
                else "VARCHAR"
            )
            return self.database.required_column(
                column_mapping.get(field.name, field.name), sql_type, field.length
            )

        columns = ", ".join(map(build_column_ddl, table_schema.fields))
        key = column_mapping.get(
            table_schema.distributed_by, table_schema.distributed_by
        )
        options = self.table_options.replace("{key}", self.database.quote(key))
        return f"CREATE TABLE {self._relation(name)} ({columns}) {options}".rstrip()

    def replace(
        self, name: str, df: DataFrame, table_schema: TableSchema | None
    ) -> int:
        """Overwrite the table. Without a declared schema, it is recreated from the DataFrame's columns."""
        database = self.database
        staging_name = f"staging_{uuid.uuid4().hex}"
        target = self._relation(name)
        staging = self._relation(staging_name)
        if table_schema:
            self.declare(table_schema)
            target_columns = self._stored_names(name, df.columns)
            database.execute(self.create_statement(table_schema, staging_name))
            setup_sql = [database.truncate_statement(target)]
        else:
            target_columns = df.columns
            database.insert(staging, df.limit(0))
            setup_sql = (
                [f"DROP TABLE {target}"]
                if database.has_table(name, self.schema)
                else []
            )
            setup_sql.append(database.empty_copy_statement(target, staging))
        try:
            row_count = self._stage(staging, df)
            insert_list, select_list = (
                ", ".join(map(database.quote, names))
                for names in (target_columns, df.columns)
            )
            database.execute(
                *setup_sql,
                f"INSERT INTO {target} ({insert_list}) SELECT {select_list} FROM {staging}",
            )
        finally:
            database.execute(f"DROP TABLE {staging}")
        return row_count

    def read(self, name: str) -> DataFrame:
        """Read the table. For star schema tables, return only the declared columns, under their declared names."""
        relation = self._relation(name)
        df = self.database.read(
            relation, plan_slices(self.database, relation, self.connections)
        )
        columns = next(
            (
                table_schema.columns
                for table_schema in STAR_SCHEMA
                if table_schema.name == name
            ),
            None,
        )
        if columns is None:
            return df
        return df.select(
            *(f"`{db_column}`" for db_column in self._stored_names(name, columns))
        ).toDF(*columns)

    def _relation(self, name: str) -> str:
        return (
            self.database.quote(self.schema, name)
            if self.schema
            else self.database.quote(name)
        )

    def _own_names(self, table: str) -> Mapping[str, str]:
        return (self.column_names or {}).get(table, {})

    def _stored_names(self, table: str, declared_columns: Sequence[str]) -> list[str]:
        """Resolve declared column names to their exact names in an existing table."""
        actual = self.database.columns(self._relation(table))

        def resolve_column(column: str) -> str:
            matches = (
                [column]
                if column in actual
                else [name for name in actual if name.lower() == column.lower()]
            )
            if len(matches) != 1:
                raise ValueError(
                    f"{table} has no single column {column!r} among {list(actual)}; map it to one of them"
                )
            return matches[0]

        return [
            resolve_column(self._own_names(table).get(name, name))
            for name in declared_columns
        ]

    def _stage(self, staging: str, df: DataFrame) -> int:
        """Load the staging table, retrying on a row count mismatch.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate rows.
        Spark counts those rows only once, so comparing its count with the table's detects the duplicates.
        """
        for _ in range(_MAX_STAGING_ATTEMPTS):
            expected = write_and_count(
                df.coalesce(self.connections),
                lambda data: self.database.insert(staging, data),
            )
            actual = self.database.query(
                f"SELECT COUNT(*) AS total FROM {staging}"
            ).first()[0]
            if actual == expected:
                return expected
            logger.warning(
                "%s holds %d rows in place of %d; staging them again",
                staging,
                actual,
                expected,
            )
            self.database.execute(self.database.truncate_statement(staging))
        raise RuntimeError(
            f"rows were lost or doubled on each of {_MAX_STAGING_ATTEMPTS} tries to stage them"
        )
