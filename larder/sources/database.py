"""The relational database interface used by load jobs, and its Spark JDBC implementation."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Without a fetch size, the PostgreSQL JDBC driver buffers the entire result set in memory.
_DEFAULT_PROPERTIES = {"fetchsize": "10000", "batchsize": "10000"}

# The SQLSTATE Derby reports when a database is dropped successfully.
_DERBY_DROPPED_SQLSTATE = "08006"


class RelationalDatabase(ABC):
    """A database that Spark tasks read and write, each over its own connection."""

    # SQL expression for a random number between 0 and 1.
    random_fraction = "RANDOM()"

    @abstractmethod
    def quote(self, *name_parts: str) -> str:
        """Quote a column or table identifier for this database's SQL dialect."""

    @abstractmethod
    def literal(self, value: int | date | str) -> str:
        """Format a value as a literal in this database's SQL dialect."""

    @abstractmethod
    def read(self, relation: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a relation using the database's column types, with one partition per predicate."""

    @abstractmethod
    def insert(self, relation: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""

    @abstractmethod
    def has_table(self, name: str, schema: str | None = None) -> bool:
        """Return whether the table exists in `schema`, which defaults to the connection's schema."""

    @abstractmethod
    def columns(self, relation: str) -> dict[str, str]:
        """Return an ordered mapping of column names to standard type names, such as 'VARCHAR'."""

    @abstractmethod
    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result."""
        return self.read(f"({sql}) answer")

    def required_column(
        self, name: str, sql_type: str, length: int | None = None
    ) -> str:
        """Build the DDL for a NOT NULL column. Text columns are sized to fit `length` code points."""
        length_suffix = "" if length is None else f"({length})"
        return f"{self.quote(name)} {sql_type}{length_suffix} NOT NULL"

    def truncate_statement(self, relation: str) -> str:
        """Build the SQL that removes all rows from a table while keeping its definition."""
        return f"TRUNCATE TABLE {relation}"

    def empty_copy_statement(self, relation: str, source_table: str) -> str:
        """Build the SQL that creates an empty table with the same columns and types as `source_table`."""
        return f"CREATE TABLE {relation} AS SELECT * FROM {source_table} WITH NO DATA"


@dataclass(frozen=True)
class Database(RelationalDatabase):
    """A JDBC database, configured with a URL and connection properties such as `user` and `password`."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def quote(self, *name_parts: str) -> str:
        """Quote a column or table identifier, preserving case and special characters."""
        return ".".join(self._dialect.quoteIdentifier(part) for part in name_parts)

    def read(self, relation: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a relation using the database's column types, with one connection per predicate."""
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._properties
        )

    def insert(self, relation: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Uses one connection per partition."""
        df.write.jdbc(self.url, relation, mode="append", properties=self._properties)

    def literal(self, value: int | date | str) -> str:
        """Format a value as a literal in this database's SQL dialect."""
        return (
            str(value)
            if isinstance(value, int)
            else self._dialect.compileValue(str(value))
        )

    def has_table(self, name: str, schema: str | None = None) -> bool:
        """Return whether a table with this exact name exists in `schema` (default: the connection's schema)."""
        with closing(self._connect()) as connection:
            schema = schema or connection.getSchema()
            tables = connection.getMetaData().getTables(None, schema, None, None)
            while tables.next():
                if (
                    tables.getString("TABLE_SCHEM"),
                    tables.getString("TABLE_NAME"),
                ) == (schema, name):
                    return True
        return False

    def columns(self, relation: str) -> dict[str, str]:
        """Return an ordered mapping of column names to JDBC type names, such as 'VARCHAR'."""
        jdbc_type = self.spark._jvm.java.sql.JDBCType.valueOf
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {relation} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): jdbc_type(
                    metadata.getColumnType(i)
                ).getName()
                for i in column_indexes
            }

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def required_column(
        self, name: str, sql_type: str, length: int | None = None
    ) -> str:
        """Build the DDL for a NOT NULL column. Text columns are sized to fit `length` code points."""
        # Derby measures text length in UTF-16 code units, and one code point can take two units.
        column_length = (
            2 * length if length and self.url.startswith("jdbc:derby:") else length
        )
        return super().required_column(name, sql_type, column_length)

    @property
    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_PROPERTIES, **self.properties}

    @cached_property
    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    @cached_property
    def _connection_factory(self) -> JavaObject:
        """The connection factory used by Spark tasks, which also finds JDBC drivers added with `--jars`."""
        jdbc_options_cls = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions",
        )
        scala_properties = self.spark._jvm.PythonUtils.toScalaMap(self._properties)
        return self._dialect.createConnectionFactory(
            jdbc_options_cls(self.url, "unused", scala_properties)
        )

    def _connect(self) -> JavaObject:
        return self._connection_factory.apply(-1)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trial runs, and drop it on exit.

    It needs no server but is visible only within its own process, so it only works with `local[n]` sessions.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:larder{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
