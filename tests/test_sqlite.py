"""Tests for reading from and publishing to SQLite files shared by multiple processes."""

import os
import sqlite3
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.model.warehouse import DIM_AISLES, FACT_OOS
from larder.plans.database_publish import warehouse_database_overwrite
from larder.sinks.database import DatabaseWarehouse
from larder.sources.slicing import plan_slices
from larder.sources.sqlite import SqliteDatabase, shared_database
from tests.comparing import to_multiset, get_physical_plan
from tests.other_process import count_rows_in_subprocess, track_row_counts_on_read


@pytest.fixture
def database(spark):
    with shared_database(spark, schemas=["public"]) as db:
        yield db


def create_aisles_df(spark, *rows):
    return spark.createDataFrame(rows, "aisle_id int, aisle string")


def stock_outs(spark, row_count, tasks):
    numbers_df = spark.range(row_count, numPartitions=tasks)
    return numbers_df.selectExpr(
        "int(id) AS product_id", "date_from_unix_date(int(id % 365)) AS oos_date"
    )


def patch_connection(monkeypatch, database, options="", factory=sqlite3.Connection):
    """Make every process connect to the main schema with the given URI options and connection class."""
    uri = f"file:{database.folder}/main.db?{options}"

    def connect():
        return sqlite3.connect(
            uri, timeout=60, isolation_level=None, factory=factory, uri=True
        )

    monkeypatch.setattr(SqliteDatabase, "_connector", lambda self: connect)


def test_parallel_writes_are_visible_to_other_processes_until_context_exits(spark):
    with shared_database(spark) as database:
        database.insert("numbers", spark.range(5000, numPartitions=16))
        assert count_rows_in_subprocess(spark, "main", "numbers") == [5000]
    assert not os.path.exists(database.folder)


def test_round_trip_preserves_values_and_schema(spark, database):
    rows = [
        (2**63 - 1, 2**31 - 1, "007", date(9999, 12, 31)),
        (-(2**63), -(2**31), "", date(1, 1, 1)),
        *[(2**53 + 1, 0, "it's\0 🙂 ", date(1582, 10, 10))] * 2,
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, 'Id bigint, `a.b` int, `odd "name"` string, day date'
    ).coalesce(1)
    relation = database.quote("public", "Odd, name")
    database.insert(relation, df)
    assert database.read(relation).dtypes == df.dtypes
    assert to_multiset(database.read(relation)) == to_multiset(rows)


def test_insert_rejects_types_that_would_lose_precision(spark, database):
    with pytest.raises(ValueError, match="price"):
        database.insert("prices", spark.sql("SELECT 1.50 AS price"))


@pytest.mark.parametrize(
    "key", ["id * id * id", "id || chr(39)", "date_from_unix_date(int(id))"]
)
def test_table_larger_than_sample_is_read_in_balanced_partitions(spark, database, key):
    df = spark.range(30_000).selectExpr(f"if(id % 100 = 0, null, {key}) AS code")
    database.insert("codes", df)
    extracted_df = database.read("codes", plan_slices(database, "codes", 4))
    assert to_multiset(extracted_df) == to_multiset(df)
    assert (
        max(
            size
            for _, size in extracted_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 1.3 * 30_000 / 4
    )


def test_failed_partition_insert_and_failed_transaction_roll_back(spark, database):
    database.execute(
        "CREATE TABLE numbers (id BIGINT CHECK (id < 15000))",
        "INSERT INTO numbers VALUES (-1)",
    )
    with pytest.raises(PySparkException, match="CHECK"):
        database.insert("numbers", spark.range(15_001, numPartitions=1))
    with pytest.raises(sqlite3.IntegrityError):
        database.execute("DELETE FROM numbers", "INSERT INTO numbers VALUES (15000)")
    assert to_multiset(database.read("numbers")) == to_multiset([(-1,)])


def test_table_of_unknown_size_is_not_broadcast(spark, database):
    database.execute("CREATE TABLE numbers (id BIGINT)")
    counts_df = database.read("numbers").groupBy("id").count()
    assert "Broadcast" not in get_physical_plan(
        counts_df.join(spark.range(9), "id", "right")
    )


def test_published_products_are_visible_to_other_processes(
    spark, odd_tables, monkeypatch
):
    observed_counts = track_row_counts_on_read(
        spark, monkeypatch, DatabaseWarehouse, "main"
    )
    published_count = warehouse_database_overwrite(spark, odd_tables).count()
    assert published_count > 0 and observed_counts == {
        "dim_products": [published_count]
    }


def test_type_length_and_not_null_constraints_are_enforced_after_reload(
    spark, database
):
    warehouse = DatabaseWarehouse(database)
    warehouse.replace("dim_aisles", create_aisles_df(spark, (1, "old")), DIM_AISLES)
    assert (
        warehouse.replace(
            "dim_aisles", create_aisles_df(spark, (2, "🙂" * 51), (3, "")), DIM_AISLES
        )
        == 2
    )
    assert to_multiset(warehouse.read("dim_aisles")) == to_multiset(
        [(2, "🙂" * 51), (3, "")]
    )
    for invalid_values in (
        "NULL, 'a'",
        "1, NULL",
        f"{2**31}, 'a'",
        "1.5, 'a'",
        "'x', 'a'",
        f"1, '{'a' * 52}'",
    ):
        with pytest.raises(sqlite3.IntegrityError):
            database.execute(f"INSERT INTO dim_aisles VALUES ({invalid_values})")
    warehouse.declare(FACT_OOS)
    with pytest.raises(sqlite3.IntegrityError):
        database.execute("INSERT INTO fact_oos VALUES (1, 'soon')")


def test_failed_load_preserves_existing_rows_and_drops_staging_table(spark, database):
    warehouse = DatabaseWarehouse(database)
    database.execute(
        "CREATE TABLE dim_aisles (aisle_id INT CHECK (aisle_id > 0), aisle VARCHAR(51))"
    )
    warehouse.replace("dim_aisles", create_aisles_df(spark, (1, "old")), DIM_AISLES)
    for invalid_row in [(None, "by staging"), (-1, "by the target")]:
        with pytest.raises((PySparkException, sqlite3.IntegrityError)):
            warehouse.replace(
                "dim_aisles",
                create_aisles_df(spark, (2, "new"), invalid_row),
                DIM_AISLES,
            )
        assert to_multiset(warehouse.read("dim_aisles")) == to_multiset([(1, "old")])
    assert to_multiset(database.query("SELECT name FROM sqlite_schema")) == to_multiset(
        [("dim_aisles",)]
    )


def test_table_without_declared_schema_preserves_dataframe_types(spark, database):
    df = spark.createDataFrame(
        [(2**40, "007", date(2021, 9, 1))], "store_id bigint, code string, opened date"
    )
    warehouse = DatabaseWarehouse(database)
    for _ in range(2):
        warehouse.replace("dim_stores", df, None)
    stored_df = warehouse.read("dim_stores")
    assert (stored_df.dtypes, to_multiset(stored_df)) == (df.dtypes, to_multiset(df))


def test_load_into_existing_table_uses_configured_schema_and_column_mapping(
    spark, database
):
    database.execute(
        "CREATE TABLE public.fact_oos (Date_Oos DATE NOT NULL, PRODUCT_ID INT NOT NULL, note INT DEFAULT 5)",
        "CREATE TABLE fact_oos (other INT)",
        "INSERT INTO fact_oos VALUES (9)",
    )
    df = spark.createDataFrame([(7, date(2021, 9, 1))], "product_id int, oos_date date")
    warehouse = DatabaseWarehouse(
        database, schema="public", column_names={"fact_oos": {"oos_date": "date_oos"}}
    )
    for _ in range(2):
        warehouse.replace("fact_oos", df, FACT_OOS)
    assert to_multiset(database.read("public.fact_oos")) == to_multiset(
        [(date(2021, 9, 1), 7, 5)]
    )
    assert warehouse.read("fact_oos").collect() == df.collect()
    assert to_multiset(database.read("fact_oos")) == to_multiset([(9,)])


def test_parallel_load_succeeds_without_file_locking(spark, database, monkeypatch):
    patch_connection(monkeypatch, database, options="vfs=unix-none")
    warehouse = DatabaseWarehouse(database)
    df = stock_outs(spark, 400_000, tasks=8)
    for _ in range(2):
        assert warehouse.replace("fact_oos", df, FACT_OOS) == 400_000
    stored_df = warehouse.read("fact_oos")
    assert stored_df.count() == 400_000 and df.subtract(stored_df).isEmpty()


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    class FailAfterCommitConnection(sqlite3.Connection):
        def close(self):
            task_context = TaskContext.get()
            has_changes = self.total_changes > 0
            sqlite3.Connection.close(self)
            if task_context and has_changes and task_context.attemptNumber() == 0:
                raise OSError("a loss made up for the test")

    patch_connection(monkeypatch, database, factory=FailAfterCommitConnection)
    warehouse = DatabaseWarehouse(database)
    df = stock_outs(spark, 30, tasks=3)
    assert warehouse.replace("fact_oos", df, FACT_OOS) == 30
    assert to_multiset(warehouse.read("fact_oos")) == to_multiset(df)


def test_date_column_accepts_signed_and_expanded_years(spark, database):
    date_rows = [
        (day,)
        for day in (
            "-0001-12-31",
            "0000-01-01",
            "9999-12-31",
            "+10000-02-29",
            "+202109-01-01",
        )
    ]
    df = spark.createDataFrame(date_rows, "day string").selectExpr(
        "1 AS product_id", "date(day) AS oos_date"
    )
    warehouse = DatabaseWarehouse(database)
    warehouse.replace("fact_oos", df, FACT_OOS)
    assert to_multiset(
        warehouse.read("fact_oos").selectExpr("string(oos_date)")
    ) == to_multiset(date_rows)
    for invalid_date in ("+10000-13-01", "+x2021-09-01", "+-2021-09-01", "+1"):
        with pytest.raises(sqlite3.IntegrityError):
            database.execute(f"INSERT INTO fact_oos VALUES (1, '{invalid_date}')")


def test_insert_matches_columns_by_name_and_applies_defaults(spark, database):
    database.execute(
        "CREATE TABLE public.notes (id INTEGER PRIMARY KEY, code INT, size INT DEFAULT 5)"
    )
    numbers_df = spark.range(2, numPartitions=3)
    database.insert(
        "PUBLIC.NOTES",
        numbers_df.selectExpr("id AS size", "7 AS CODE", "id + 10 AS id"),
    )
    database.insert("public.notes", numbers_df.selectExpr("8 AS code"))
    assert to_multiset(database.read("public.notes")) == to_multiset(
        [(10, 7, 0), (11, 7, 1), (12, 8, 5), (13, 8, 5)]
    )
