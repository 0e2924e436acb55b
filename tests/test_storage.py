"""Tests for read consistency of tables, snapshots and the load log after reruns and failed writes."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.storage.batch_table import BatchTable
from larder.storage.files import encode_folder_name
from larder.storage.load_log import WriteCounts
from larder.storage.scratch import materialize, get_shared_folder, stored_steps
from larder.storage.snapshots import SnapshotFormat
from larder.storage.tiered_table import TieredTable
from tests.comparing import to_multiset
from tests.odd_tables import EDGE_CASE_TEXTS

MONDAY = date(2021, 11, 15)
TUESDAY = date(2021, 11, 16)
NEXT_MONTH = date(2021, 12, 1)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def create_failing_df(spark):
    id_or_error = F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error("stop"))
    return spark.range(100, numPartitions=4).select(id_or_error.alias("id"))


def create_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "ds date, n int")


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, lake):
    table = lake.table("silver", "numbers")
    assert table.replace(spark.range(3)) == 3
    for _ in range(3):
        table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert to_multiset(table.read()) == to_multiset([(3,), (4,), (5,)])


def test_repeated_overwrites_do_not_accumulate_files(spark, lake):
    table = lake.table("silver", "numbers")
    file_counts = []
    for i in range(11):
        table.replace(spark.range(i, i + 1, numPartitions=1))
        file_counts.append(len(list(Path(table.path).rglob("*"))))
    assert len(set(file_counts[1:])) == 1
    assert to_multiset(table.read()) == to_multiset([(10,)])


def test_failed_overwrite_preserves_previous_version(spark, lake):
    table = lake.table("silver", "numbers")
    table.replace(spark.range(2), label="first")
    with pytest.raises(SPARK_ERRORS):
        table.replace(create_failing_df(spark), label="second")
    assert (table.label(), to_multiset(table.read())) == (
        "first",
        to_multiset([(0,), (1,)]),
    )
    assert table.replace(spark.range(5)) == table.read().count() == 5


def test_table_does_not_exist_until_first_write_commits(spark, lake):
    table = lake.table("silver", "numbers")
    with pytest.raises(SPARK_ERRORS):
        table.replace(create_failing_df(spark))
    assert table.read_or_empty("id bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_does_not_deduplicate(spark, lake):
    table = lake.table("silver", "numbers")
    assert [table.append(spark.range(2)), table.append(spark.range(2))] == [2, 2]
    assert to_multiset(table.read()) == to_multiset([(0,), (0,), (1,), (1,)])


def test_daily_table_overwrites_or_clears_only_specified_partitions(spark, lake):
    table = lake.daily_table("silver", "days")
    table.replace_days(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2), (NEXT_MONTH, 3))
    )
    assert (
        table.replace_days(
            create_dated_df(spark, (MONDAY, 4), (MONDAY, 4)), [MONDAY, TUESDAY]
        )
        == 2
    )
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, 4), (MONDAY, 4), (NEXT_MONTH, 3)]
    )
    assert to_multiset(
        table.read_days([TUESDAY, NEXT_MONTH, date(2000, 1, 1)])
    ) == to_multiset([(NEXT_MONTH, 3)])


def test_skewed_partition_is_split_across_tasks_with_bounded_file_count(spark, lake):
    skewed_date = F.date_add(
        F.lit(MONDAY), F.greatest(F.col("id") % 20 - 9, F.lit(0)).cast("int")
    )
    table = lake.daily_table("silver", "days")
    assert (
        table.replace(
            spark.range(400_000).select(skewed_date.alias("ds"), F.lit(1).alias("n"))
        )
        == 400_000
    )
    rows_per_file = [
        row_count
        for _, row_count in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        max(rows_per_file) < 200_000
        and len(rows_per_file) < 11 + spark.sparkContext.defaultParallelism
    )


def test_tiered_table_rewrites_only_specified_months_and_recovers_from_failed_write(
    spark, lake
):
    table = TieredTable(spark, lake.path("silver", "days"), "ds")
    table.replace_months(
        create_dated_df(spark, (MONDAY, 1), (NEXT_MONTH, 2)),
        [MONDAY.replace(day=1), NEXT_MONTH],
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace_months(
            create_failing_df(spark).withColumn("ds", F.lit(NEXT_MONTH)), [NEXT_MONTH]
        )
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 1), (NEXT_MONTH, 2)])

    files_per_version = []
    for _ in range(2):
        table.replace_months(
            table.read([NEXT_MONTH]).withColumn("n", F.col("n") + 1), [NEXT_MONTH]
        )
        files_per_version.append(set(table.read().inputFiles()))
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 1), (NEXT_MONTH, 4)])
    assert [
        Path(path).parent.name for path in set.intersection(*files_per_version)
    ] == ["month=2021-11-01"]


@pytest.mark.parametrize("by_month", [False, True])
def test_batch_replay_is_idempotent(spark, lake, by_month):
    table = BatchTable(
        spark, lake.path("streams", "days"), "ds date, n int", "ds", by_month
    )
    table.write_new(create_dated_df(spark, (MONDAY, 1), (MONDAY, 1)), 0)
    for _ in range(2):
        table.write_new(
            create_dated_df(spark, (MONDAY, 1), (TUESDAY, 1), (NEXT_MONTH, 1)), 1
        )
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, 1), (TUESDAY, 1), (NEXT_MONTH, 1)]
    )
    assert to_multiset(table.read([MONDAY, TUESDAY], since=1)) == to_multiset(
        [(TUESDAY, 1)]
    )


@pytest.mark.parametrize("file_format", SnapshotFormat)
def test_snapshot_round_trip_preserves_values_and_types(spark, lake, file_format):
    timestamp = datetime(2021, 11, 15, 1, 2, 3, 456789)
    rows = [
        (1, text, Decimal("1.50"), MONDAY, timestamp, True)
        for text in [*EDGE_CASE_TEXTS, "\\\\", "a\rb", '\\"']
    ]
    schema = "id bigint, text string, area decimal(8,2), day date, moment timestamp_ntz, flag boolean"
    df = spark.createDataFrame([*rows, (None,) * 6], schema).coalesce(1)
    snapshot = lake.bronze("things", MONDAY)
    assert snapshot.write(df, file_format) == df.count()
    expected_df = df.replace("", None) if file_format is SnapshotFormat.CSV else df
    assert snapshot.read().dtypes == df.dtypes
    assert to_multiset(snapshot.read()) == to_multiset(expected_df)


def test_single_column_csv_snapshot_preserves_null_rows(spark, lake):
    snapshot = lake.bronze("things", MONDAY)
    snapshot.write(
        spark.createDataFrame([(None,), (1,), (None,)], "id int"), SnapshotFormat.CSV
    )
    assert to_multiset(snapshot.read()) == to_multiset([(None,), (1,), (None,)])


def test_partially_written_snapshot_is_not_visible_to_readers(spark, lake):
    lake.bronze("things", MONDAY).write(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        lake.bronze("things", TUESDAY).write(create_failing_df(spark))
    assert lake.bronze_days("things") == [MONDAY]
    with pytest.raises(FileNotFoundError):
        lake.bronze("things", TUESDAY).read()


@pytest.mark.parametrize(
    "name", ["..", "../up", "a/b", "_hidden", ".hidden", "a b,c*", "ds=1"]
)
def test_table_name_is_encoded_as_single_non_hidden_directory(spark, lake, name):
    assert (
        "/" not in encode_folder_name(name) and encode_folder_name(name)[0] not in "._"
    )
    lake.silver(name).replace(spark.range(2))
    assert lake.silver(name).read().count() == 2
    assert len(list(Path(lake.root, "silver", "shop").iterdir())) == 1


def test_completed_steps_are_inherited_only_from_unfinished_loads(lake):
    first_attempt = lake.log.begin("job", MONDAY)
    first_attempt.step("a", "bronze", lambda: WriteCounts(5))
    with pytest.raises(ZeroDivisionError):
        first_attempt.step("b", "bronze", lambda: WriteCounts(1 // 0))
    second_attempt = lake.log.begin("job", MONDAY)
    assert (
        second_attempt.number,
        second_attempt.inherits("a", "bronze"),
        second_attempt.inherits("b", "bronze"),
    ) == (2, True, False)
    assert not lake.log.begin("job", TUESDAY).inherits("a", "bronze")
    second_attempt.finish()
    assert not lake.log.begin("job", MONDAY).inherits("a", "bronze")
    steps_df = lake.log.read().select("table_name", "status", "row_count")
    assert to_multiset(steps_df) == to_multiset(
        [("a", "done", 5), ("b", "failed", None), (None, "finished", None)]
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    with stored_steps(spark) as steps:
        result_df = materialize(steps.store(spark.range(3)))
        assert Path(steps.folder).exists()
    assert not Path(steps.folder).exists()
    assert result_df.count() == 3
