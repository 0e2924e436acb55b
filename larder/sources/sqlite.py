"""A relational database backed by SQLite files. Executors open the files directly, so no server is needed."""

import sqlite3
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.sources.database import RelationalDatabase
from larder.storage import files
from larder.storage.scratch import get_shared_folder

# Spark-to-SQL type mapping. SQLite would alter values of other types, such as high-precision decimals and NaN.
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "tinyint": "TINYINT",
    "string": "VARCHAR",
    "date": "DATE",
}
_SPARK_TYPES = {sql_type: spark_type for spark_type, sql_type in _SQL_TYPES.items()}
_TYPE_ALIASES = {
    "INT": "INTEGER",
    "TEXT": "VARCHAR",
    "CHAR": "VARCHAR",
    "CLOB": "VARCHAR",
}
_INTEGER_BITS = {"BIGINT": 64, "INTEGER": 32, "SMALLINT": 16, "TINYINT": 8}

_ROWS_PER_FETCH = 10_000


@dataclass(frozen=True)
class SqliteDatabase(RelationalDatabase):
    """A SQLite database with one file in `folder` for `main` and one for each of the additional `schemas`.

    Only integer, string and date columns are supported. Every node must mount the folder at the same path.
    Any number of connections can read concurrently, but a load uses one writer at a time. Concurrent loads
    require working file locks and wait up to `wait_seconds` for the write lock.
    """

    spark: SparkSession
    folder: str
    schemas: Sequence[str] = ()
    wait_seconds: float = 3600

    # SQLite's RANDOM() returns a signed 64-bit integer.
    random_fraction = f"(RANDOM() / {2.0**64} + 0.5)"

    def quote(self, *name_parts: str) -> str:
        """Quote a column or table identifier so that special characters are preserved."""
        return ".".join('"' + part.replace('"', '""') + '"' for part in name_parts)

    def read(self, relation: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a relation with its database column types, using one task and connection per predicate."""
        types = _map_types(self.columns(relation), _SPARK_TYPES)
        queries = [
            f"SELECT * FROM {relation} WHERE {predicate}"
            for predicate in predicates or ["1 = 1"]
        ]
        text_flags = [dtype in ("string", "date") for dtype in types.values()]
        row_type = pa.struct(
            [
                (f"c{i}", pa.string() if is_text else pa.int64())
                for i, is_text in enumerate(text_flags)
            ]
        )
        connect = self._connector()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for slice_id in (
                    slice_id
                    for batch in batches
                    for slice_id in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(queries[slice_id])
                    while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        schema = ", ".join(
            f"c{i} {'string' if is_text else 'bigint'}"
            for i, is_text in enumerate(text_flags)
        )
        raw_df = self.spark.range(len(queries), numPartitions=len(queries)).mapInArrow(
            read_partition, schema
        )
        typed_df = raw_df.select(
            *(raw_df[i].cast(dtype) for i, dtype in enumerate(types.values()))
        )
        # Hint a sort-merge join: Spark estimates size from the few slice ids and would broadcast a table of any size.
        return typed_df.toDF(*types).hint("merge")

    def insert(self, relation: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed, with one transaction per partition.

        Tasks write their partitions to separate staging files in parallel, enforcing the table's constraints. The
        staged rows are then moved into the table one file at a time, so cross-node file locking is not required.
        Each move is idempotent: a retry after its commit finds the staging table empty.
        """
        types = _map_types(dict(df.dtypes), _SQL_TYPES)
        self.execute(
            f"CREATE TABLE IF NOT EXISTS {relation} ({self._column_list(types)})"
        )
        table, ddl = self._declaration(relation)
        columns = ", ".join(map(self.quote, types))
        placeholders = ", ".join("?" * len(types))
        insert_sql = f"INSERT INTO {table} ({columns}) VALUES ({placeholders})"
        # With SELECT * between identically defined tables, SQLite copies rows without decoding or revalidating them.
        select_clause = (
            "SELECT *"
            if len(types) == len(self.columns(relation))
            else f"({columns}) SELECT {columns}"
        )
        with files.temporary_folder(
            self.spark, f"file:{self.folder}", "larder-parts"
        ) as folder:
            for staging_path in _write_partitions(
                df, files.absolute_path(self.spark, folder), ddl, insert_sql
            ):
                self._run_in_task(
                    f"ATTACH {self.literal(staging_path)} AS larder_part",
                    "BEGIN IMMEDIATE",
                    f"INSERT INTO {relation} {select_clause} FROM larder_part.{table}",
                    f"DELETE FROM larder_part.{table}",
                    "COMMIT",
                    "VACUUM larder_part",
                )

    def literal(self, value: int | date | str) -> str:
        """Format a value as a SQLite literal. Dates become ISO strings."""
        return (
            str(value)
            if isinstance(value, int)
            else "'" + str(value).replace("'", "''") + "'"
        )

    def has_table(self, name: str, schema: str | None = None) -> bool:
        """Return whether the table exists in `schema` (default `main`). SQLite names are case-insensitive."""
        sql = "SELECT 1 FROM pragma_table_list(?) WHERE schema = ? COLLATE NOCASE"
        with closing(self._connector()()) as connection:
            return bool(connection.execute(sql, (name, schema or "main")).fetchall())

    def columns(self, relation: str) -> dict[str, str]:
        """Return column names and declared types in order. Computed columns use their first non-null value's type."""
        with closing(self._connector()()) as connection:

            def resolve_type(name: str, declared_type: str) -> str:
                if not declared_type:
                    column = self.quote(name)
                    first_value_sql = f"SELECT {column} FROM {relation} WHERE {column} IS NOT NULL LIMIT 1"
                    (storage_class,) = connection.execute(
                        f"SELECT typeof(({first_value_sql}))"
                    ).fetchone()
                    declared_type = {"integer": "BIGINT", "null": "VARCHAR"}.get(
                        storage_class, storage_class
                    )
                base_type = declared_type.partition("(")[0].strip().upper()
                return _TYPE_ALIASES.get(base_type, base_type)

            connection.execute(
                f"CREATE TEMP VIEW larder_columns AS SELECT * FROM {relation}"
            )
            table_info = connection.execute(
                "SELECT name, type FROM pragma_table_info('larder_columns')"
            ).fetchall()
            return {
                name: resolve_type(name, declared_type)
                for name, declared_type in table_info
            }

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction."""
        with closing(self._connector()()) as connection, connection:
            for sql in ("BEGIN IMMEDIATE", *statements):
                connection.execute(sql)

    def required_column(
        self, name: str, sql_type: str, length: int | None = None
    ) -> str:
        """Return a NOT NULL column definition with a CHECK on type and length, which SQLite would otherwise ignore."""
        column = self.quote(name)
        base_type = _TYPE_ALIASES.get(sql_type, sql_type)
        if _map_types({name: base_type}, _SPARK_TYPES)[name] == "string":
            constraint = f"typeof({column}) = 'text'" + (
                "" if length is None else f" AND length({column}) <= {length}"
            )
        elif base_type == "DATE":
            # SQLite supports years 0 to 9999. Other years have a sign, and possibly more digits, before the last four.
            prefix = f"substr({column}, 1, length({column}) - 10)"
            suffix = f"substr({column}, -10)"
            has_expanded_year = f"rtrim({prefix}, '0123456789') IN ('+', '-') AND {suffix} IS date({suffix})"
            constraint = f"{column} IS date({column}) OR ({has_expanded_year})"
        else:
            bound = 2 ** (_INTEGER_BITS[base_type] - 1)
            constraint = f"typeof({column}) = 'integer' AND {column} BETWEEN {-bound} AND {bound - 1}"
        return f"{super().required_column(name, sql_type, length)} CHECK ({constraint})"

    def truncate_statement(self, relation: str) -> str:
        """Return SQL that deletes all rows from a table and keeps its definition."""
        return f"DELETE FROM {relation}"

    def empty_copy_statement(self, relation: str, template: str) -> str:
        """Return SQL that creates an empty table like `template`. SQLite's CTAS would lose the declared types."""
        return f"CREATE TABLE {relation} ({self._column_list(self.columns(template))})"

    def _column_list(self, types: Mapping[str, str]) -> str:
        return ", ".join(
            f"{self.quote(name)} {sql_type}" for name, sql_type in types.items()
        )

    def _declaration(self, relation: str) -> tuple[str, str]:
        """Return a table's quoted name and its CREATE TABLE statement, neither schema-qualified."""
        auth_calls = []
        with closing(self._connector()()) as connection:
            # Resolve the name through the authorizer callback, which receives the table and schema being read.
            connection.set_authorizer(
                lambda *args: auth_calls.append(args) or sqlite3.SQLITE_OK
            )
            connection.execute(f"SELECT * FROM {relation} LIMIT 0")
            _, name, _, schema, _ = next(
                args for args in auth_calls if args[0] == sqlite3.SQLITE_READ
            )
            sql = f"SELECT sql FROM {self.quote(schema)}.sqlite_schema WHERE type = 'table' AND name = ?"
            return self.quote(name), connection.execute(sql, (name,)).fetchone()[0]

    def _run_in_task(self, *statements: str) -> None:
        """Run statements over a single connection on an executor and block until they finish."""
        connect = self._connector()

        def run_statements(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for sql in statements:
                    connection.execute(sql)
            return batches

        self.spark.range(1, numPartitions=1).mapInArrow(
            run_statements, "id bigint"
        ).collect()

    def _connector(self) -> Callable[[], sqlite3.Connection]:
        """Return a connection factory that can be serialized and sent to executors."""
        main_path = f"{self.folder}/main.db"
        wait_seconds = self.wait_seconds
        attachments = [
            (f"{self.folder}/{files.encode_folder_name(schema)}.db", schema)
            for schema in self.schemas
        ]

        def connect() -> sqlite3.Connection:
            connection = sqlite3.connect(
                main_path, timeout=wait_seconds, isolation_level=None
            )
            # Otherwise SQLite would treat the double-quoted name of a missing column as a string literal.
            connection.setconfig(sqlite3.SQLITE_DBCONFIG_DQS_DML, False)
            for attachment in attachments:
                connection.execute("ATTACH ? AS ?", attachment)
            connection.executescript(
                "PRAGMA temp_store = FILE; PRAGMA secure_delete = FAST"
            )
            return connection

        return connect


def _write_partitions(
    df: DataFrame, folder: str, ddl: str, insert_sql: str
) -> list[str]:
    """Stage each partition in a new SQLite file. Return the paths, excluding empty partitions and failed attempts."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.db"
        with closing(sqlite3.connect(path)) as connection, connection:
            connection.execute(ddl)
            for batch in batches:
                values = (
                    column.to_pandas(integer_object_nulls=True).tolist()
                    for column in batch
                )
                connection.executemany(insert_sql, zip(*values, strict=True))
            has_rows = connection.total_changes > 0
        if has_rows:
            yield pa.record_batch({"path": [path]})

    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    date_casts = {
        name: renamed_df[name].cast("string")
        for name, dtype in renamed_df.dtypes
        if dtype == "date"
    }
    return [
        row.path
        for row in renamed_df.withColumns(date_casts)
        .mapInArrow(write_partition, "path string")
        .collect()
    ]


def _map_types(
    types: Mapping[str, str], type_mapping: Mapping[str, str]
) -> dict[str, str]:
    if unsupported := {
        name: dtype for name, dtype in types.items() if dtype not in type_mapping
    }:
        raise ValueError(
            f"only integers, texts and dates can be kept in SQLite, not {unsupported}"
        )
    return {name: type_mapping[dtype] for name, dtype in types.items()}


@contextmanager
def shared_database(
    spark: SparkSession, schemas: Sequence[str] = ()
) -> Iterator[SqliteDatabase]:
    """Yield an empty temporary database for trial runs in the cluster's shared folder, and delete it on exit."""
    parent = get_shared_folder(spark)
    if not files.is_local_path(spark, parent):
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "a trial database needs spark.checkpoint.dir to be a folder that every executor mounts"
            )
        parent = f"file:{tempfile.gettempdir()}"
    with files.temporary_folder(spark, parent, "larder-database") as folder:
        yield SqliteDatabase(spark, files.absolute_path(spark, folder), schemas)
