"""Tests for reading from and publishing to a relational database, using embedded Derby."""

from dataclasses import dataclass, field
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.model.warehouse import DIM_AISLES, FACT_OOS, STAR_SCHEMA
from larder.plans.shop_load import ShopLoad
from larder.sinks.database import COLUMNAR_TABLE_OPTIONS, DatabaseWarehouse
from larder.sources.database import Database, embedded_database
from larder.sources.shop import DatabaseSource
from larder.sources.slicing import plan_slices
from tests.comparing import to_multiset

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def create_aisles_df(spark, *rows):
    return spark.createDataFrame(rows, "aisle_id int, aisle string")


def get_partition_sizes(database, df, num_partitions):
    database.insert("numbers", df)
    predicates = plan_slices(database, "numbers", num_partitions)
    extracted_df = database.read("numbers", predicates)
    assert to_multiset(extracted_df) == to_multiset(df)
    return [
        size
        for _, size in extracted_df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_partitions_are_balanced_despite_id_gaps(spark, database):
    ids = [*range(-500, 2500), *range(10**15, 10**15 + 1000), 2**63 - 1, -(2**63), None]
    sizes = get_partition_sizes(
        database, spark.createDataFrame([(key,) for key in ids], "id bigint"), 8
    )
    assert len(sizes) >= 7 and max(sizes) <= 1.3 * len(ids) / 8


def test_skewed_key_is_split_on_next_column(spark, database):
    rows = [([7, None, i][i % 3], i) for i in range(3000)]
    assert (
        max(
            get_partition_sizes(
                database, spark.createDataFrame(rows, "id bigint, line int"), 9
            )
        )
        <= 2 * len(rows) / 9
    )


def test_partition_planning_uses_two_queries_when_table_exceeds_sample_size(
    spark, database, monkeypatch
):
    executed_queries = []
    original_query = Database.query
    monkeypatch.setattr(
        Database,
        "query",
        lambda self, sql: executed_queries.append(sql) or original_query(self, sql),
    )
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 7, id * id * id) AS id", "id AS line"
    )
    assert max(get_partition_sizes(database, df, 9)) <= 2 * 60_000 / 9
    assert len(executed_queries) == 2


@pytest.mark.parametrize(
    ("sql_type", "value"),
    [
        ("VARCHAR(20)", "id * 7 % 1000 || chr(39) || id"),
        ("DATE", "date_from_unix_date(int(id))"),
    ],
)
def test_table_without_integer_columns_is_partitioned_by_string_or_date(
    spark, database, sql_type, value
):
    database.execute(f'CREATE TABLE numbers ("note" CLOB, "code" {sql_type})')
    sizes = get_partition_sizes(
        database, spark.range(2000).selectExpr("'x' AS note", f"{value} AS code"), 4
    )
    assert len(sizes) == 4 and max(sizes) <= 600


@pytest.mark.parametrize(
    "rows, columns",
    [([], "id int"), ([(1,)] * 9, "id int"), ([(date(2021, 1, 1),)], "day date")],
)
def test_unsplittable_table_is_read_in_full(spark, database, rows, columns):
    assert sum(
        get_partition_sizes(database, spark.createDataFrame(rows, columns), 4)
    ) == len(rows)


def test_load_discovers_base_tables_and_publishes_to_database(spark, lake, database):
    database.execute(
        "CREATE TABLE information_schema.tables"
        " (table_schema VARCHAR(20), table_name VARCHAR(20), table_type VARCHAR(20))",
        "INSERT INTO information_schema.tables"
        " VALUES ('public', 'aisles', 'BASE TABLE'), ('old', 'aisles', 'BASE TABLE'),"
        " ('old', 'Odd, name', 'BASE TABLE'), ('public', 'v', 'VIEW'), ('pg_catalog', 'pg_class', 'BASE TABLE')",
        'CREATE TABLE "public"."aisles" ("aisle_id" BIGINT, "aisle" VARCHAR(99))',
        """INSERT INTO "public"."aisles" VALUES (1, 'tea'), (2, NULL)""",
        'CREATE TABLE "old"."Odd, name" ("area" DECIMAL(8, 2))',
        'INSERT INTO "old"."Odd, name" VALUES (1.50)',
    )
    load = ShopLoad(
        DatabaseSource(database, slices=2),
        lake,
        date(2021, 11, 17),
        DatabaseWarehouse(database),
    )
    load.run()
    load.run()
    assert to_multiset(load.audit()) == to_multiset(
        [
            ("aisles", "dim_aisles", 2, 5, 1, 4),
            ("Odd, name", "dim_Odd, name", 1, 1, 0, 1),
        ]
    )
    assert load.warehouse.read("dim_Odd, name").dtypes == [("area", "decimal(8,2)")]
    assert [
        load.warehouse.read(name).count() for name in ("dim_aisles", "dim_Odd, name")
    ] == [4, 1]


def test_reload_preserves_column_types_and_constraints(spark, database):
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
        f"1, '{'a' * 200}'",
    ):
        with pytest.raises(SPARK_ERRORS):
            database.execute(f'INSERT INTO "dim_aisles" VALUES ({invalid_values})')


def test_loads_existing_table_using_configured_schema_and_column_mapping(
    spark, database
):
    database.execute(
        'CREATE TABLE "public"."fact_oos" ("Date_Oos" DATE NOT NULL, product_id INT NOT NULL, note INT DEFAULT 5)',
        'CREATE TABLE "fact_oos" (other INT)',
        'INSERT INTO "fact_oos" VALUES 9',
    )
    df = spark.createDataFrame([(7, date(2021, 9, 1))], "product_id int, oos_date date")
    warehouse = DatabaseWarehouse(
        database, schema="public", column_names={"fact_oos": {"oos_date": "date_oos"}}
    )
    for _ in range(2):
        warehouse.replace("fact_oos", df, FACT_OOS)
    with pytest.raises(ValueError, match="oos_date"):
        DatabaseWarehouse(database, schema="public").replace("fact_oos", df, FACT_OOS)
    assert to_multiset(database.read('"public"."fact_oos"')) == to_multiset(
        [(date(2021, 9, 1), 7, 5)]
    )
    assert warehouse.read("fact_oos").collect() == df.collect()
    assert to_multiset(database.read('"fact_oos"')) == to_multiset([(9,)])


def test_failed_load_preserves_existing_rows_and_drops_staging_table(spark, database):
    warehouse = DatabaseWarehouse(database)
    database.execute(
        'CREATE TABLE "dim_aisles" ("aisle_id" INT CHECK ("aisle_id" > 0), "aisle" VARCHAR(51))'
    )
    warehouse.replace("dim_aisles", create_aisles_df(spark, (1, "old")), DIM_AISLES)
    for invalid_row in [(None, "by staging"), (-1, "by the target")]:
        with pytest.raises(SPARK_ERRORS):
            warehouse.replace(
                "dim_aisles",
                create_aisles_df(spark, (2, "new"), invalid_row),
                DIM_AISLES,
            )
        assert to_multiset(warehouse.read("dim_aisles")) == to_multiset([(1, "old")])
    assert to_multiset(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == to_multiset([("dim_aisles",)])


def test_restages_rows_when_task_retry_inserts_duplicates(spark, database):
    @dataclass(frozen=True)
    class DuplicateOnceDatabase(Database):
        inserts: list = field(default_factory=list)

        def insert(self, relation, df):
            super().insert(relation, df)
            if not self.inserts:
                super().insert(relation, create_aisles_df(spark, (1, "tea")))
            self.inserts.append(relation)

    warehouse = DatabaseWarehouse(DuplicateOnceDatabase(spark, database.url))
    assert (
        warehouse.replace("dim_aisles", create_aisles_df(spark, (1, "tea")), DIM_AISLES)
        == 1
    )
    assert to_multiset(warehouse.read("dim_aisles")) == to_multiset([(1, "tea")])


def test_star_schema_creation_is_idempotent(database):
    for table_def in STAR_SCHEMA * 2:
        DatabaseWarehouse(database).declare(table_def)
        assert (
            database.read(database.quote(table_def.name)).columns == table_def.columns
        )


def test_columnar_table_ddl_includes_distribution_key(spark):
    database = Database(spark, "jdbc:postgresql://warehouse.example.com/warehouse")
    statement = DatabaseWarehouse(
        database, table_options=COLUMNAR_TABLE_OPTIONS
    ).create_statement(FACT_OOS)
    assert statement.startswith(
        'CREATE TABLE "fact_oos" ("product_id" INT NOT NULL, "oos_date" DATE NOT NULL) WITH'
    )
    assert statement.endswith('DISTRIBUTED BY ("product_id")')
