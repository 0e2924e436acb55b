"""Tests for the daily load of the shop tables: reruns, restarts, failures and the three lake layouts."""

from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow.orc as orc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from larder.model.shop import ORDER_SCHEMA, PRODUCT_SCHEMA
from larder.model.warehouse import DIM_CLIENTS, FACT_ORDERS
from larder.operators.rules import NullPolicy
from larder.plans.catch_up import backfill_table, summarize_loaded_days
from larder.plans.csv_refresh import CsvRefresh
from larder.plans.shop_load import ShopLoad
from larder.quality.verification import verify_load
from larder.sinks.changed_days import ChangedDaysWarehouse
from larder.sinks.distributed import (
    SEGMENTS,
    SegmentedWarehouse,
    warehouse_distributed_layout,
)
from larder.sinks.warehouse import LakeWarehouse
from larder.storage.load_log import StaleLoadError
from larder.storage.snapshots import SnapshotFormat
from tests.comparing import to_multiset, connect, get_physical_plan

DAY = date(2021, 11, 17)
NEXT_DAY = date(2021, 11, 18)
MARCH, APRIL, MAY = (date(2021, month, 1) for month in (3, 4, 5))

ORDERS = [
    (1, 1, 1, 2, MARCH, None),
    (1, 1, 1, 2, MARCH, None),
    (2, 2**31, 1, 1, MARCH, 1),
    (3, 1, 1, None, MARCH, 1),
    (4, 1, 1, 1, date(2021, 1, 31), 1),
]


@dataclass
class InMemorySource:
    """In-memory source that records which tables are read."""

    tables: dict
    reads: list = field(default_factory=list)

    def table_names(self):
        return list(self.tables)

    def read(self, table):
        self.reads.append(table)
        return self.tables[table]


class UnreachableTarget(LakeWarehouse):
    def replace(self, name, df, table_schema):
        raise ConnectionError(name)


@pytest.fixture
def source(spark):
    aisles_df = spark.createDataFrame([(1, "007")], "aisle_id bigint, aisle string")
    return InMemorySource(
        {"orders": spark.createDataFrame(ORDERS, ORDER_SCHEMA), "aisles": aisles_df}
    )


@pytest.mark.parametrize("bronze_format", SnapshotFormat)
def test_daily_load_is_idempotent(source, lake, bronze_format):
    load = ShopLoad(source, lake, DAY, bronze_format=bronze_format)
    load.run()
    load.run()
    assert to_multiset(load.audit()) == to_multiset(
        [("orders", "fact_orders", 5, 3, 1, 2), ("aisles", "dim_aisles", 1, 4, 0, 4)]
    )
    assert to_multiset(load.warehouse.read("fact_orders")) == to_multiset(
        [(1, 1, 1, 2, MARCH)] * 2
    )
    assert (1, "007") in to_multiset(load.warehouse.read("dim_aisles"))
    assert to_multiset(lake.rejects("fact_orders", DAY).read()) == to_multiset(
        [(*ORDERS[2], "client_id:range")]
    )


def test_bronze_retains_all_snapshots_and_silver_only_latest(source, lake):
    ShopLoad(source, lake, DAY).run(["orders"])
    source.tables["orders"] = source.tables["orders"].limit(1)
    ShopLoad(source, lake, NEXT_DAY).run(["orders"])
    assert [lake.bronze("orders", day).read().count() for day in (DAY, NEXT_DAY)] == [
        5,
        1,
    ]
    assert lake.silver("orders").read().count() == 1
    assert Path(lake.root, "bronze/shop/orders/2021/2021_11/2021_11_17").is_dir()


def test_keep_policy_defers_null_rejection_to_warehouse(source, lake):
    load = ShopLoad(source, lake, DAY, null_policy=NullPolicy.KEEP)
    load.run(["orders"])
    assert to_multiset(load.audit()) == to_multiset(
        [("orders", "fact_orders", 5, 4, 2, 2)]
    )


def test_failed_step_blocks_publishing_and_restart_skips_completed_steps(source, lake):
    valid_df = source.tables["aisles"]
    source.tables["aisles"] = valid_df.withColumn("floor", F.lit(1))
    with pytest.raises(ValueError):
        ShopLoad(source, lake, DAY).run()
    assert to_multiset(
        lake.log.read().filter("status = 'failed'").select("table_name", "layer")
    ) == to_multiset([("aisles", "silver")])
    assert not lake.table("warehouse", "fact_orders").exists()

    lake.bronze("aisles", DAY).write(valid_df)
    ShopLoad(source, lake, DAY).run()
    assert sorted(source.reads) == ["aisles", "orders"]
    resumed_steps_df = (
        lake.log.completed_steps("shop")
        .filter("attempt = 2")
        .select("table_name", "layer")
    )
    assert to_multiset(resumed_steps_df) == to_multiset(
        [("aisles", "silver"), ("aisles", "warehouse"), ("orders", "warehouse")]
    )


def test_fixed_source_is_reread_only_when_resume_is_disabled(source, lake):
    valid_df = source.tables["aisles"]
    source.tables["aisles"] = valid_df.withColumn("floor", F.lit(1))
    with pytest.raises(ValueError):
        ShopLoad(source, lake, DAY).run(["aisles"])
    source.tables["aisles"] = valid_df
    with pytest.raises(ValueError):
        ShopLoad(source, lake, DAY).run(["aisles"])
    ShopLoad(source, lake, DAY).run(["aisles"], resume=False)
    assert LakeWarehouse(lake).read("dim_aisles").count() == 4


def test_concurrent_runs_load_different_tables_for_same_date(source, lake):
    class OverlappingRunSource(InMemorySource):
        def read(self, table):
            ShopLoad(source, lake, DAY).run(["aisles"])
            return super().read(table)

    load = ShopLoad(OverlappingRunSource(source.tables), lake, DAY)
    load.run(["orders"])
    assert to_multiset(load.audit().select("target", "warehouse_rows")) == to_multiset(
        [("fact_orders", 2), ("dim_aisles", 4)]
    )


def test_failed_load_remains_resumable_after_another_table_completes(source, lake):
    with pytest.raises(ConnectionError):
        ShopLoad(source, lake, DAY, UnreachableTarget(lake)).run(["orders"])
    ShopLoad(source, lake, DAY).run(["aisles"], resume=False)
    ShopLoad(source, lake, DAY).run(["orders"])
    assert source.reads == ["orders", "aisles"]


def test_excessive_row_count_drop_leaves_silver_and_warehouse_unchanged(source, lake):
    ShopLoad(source, lake, DAY, least_share=0.5).run(["orders"])
    source.tables["orders"] = source.tables["orders"].limit(1)
    with pytest.raises(ValueError, match="from 3 rows to 1"):
        ShopLoad(source, lake, NEXT_DAY, least_share=0.5).run(["orders"])
    assert (
        lake.silver("orders").read().count(),
        LakeWarehouse(lake).read("fact_orders").count(),
    ) == (3, 2)
    ShopLoad(source, lake, NEXT_DAY, least_share=0.3).run(["orders"])
    assert LakeWarehouse(lake).read("fact_orders").count() == 1


def test_verification_detects_value_mismatch_when_row_counts_match(spark, source, lake):
    load = ShopLoad(source, lake, DAY)
    load.run()
    original_row = (1, 1, 1, 2, MARCH)
    changed_row = (1, 1, 2, 1, MARCH)
    facts_df = spark.createDataFrame(
        [original_row, changed_row], load.warehouse.read("fact_orders").schema
    )
    load.warehouse.replace("fact_orders", facts_df, FACT_ORDERS)
    assert to_multiset(verify_load(load)) == to_multiset(
        [("orders", "fact_orders", 2, 2, 1, 1), ("aisles", "dim_aisles", 4, 4, 0, 0)]
    )
    assert to_multiset(lake.table("verification", "fact_orders").read()) == to_multiset(
        [(*original_row, -1), (*changed_row, 1)]
    )


def test_restart_does_not_publish_silver_data_from_another_date(source, lake):
    with pytest.raises(ConnectionError):
        ShopLoad(source, lake, DAY, UnreachableTarget(lake)).run(["orders"])
    ShopLoad(
        InMemorySource({"orders": source.tables["orders"].limit(0)}), lake, NEXT_DAY
    ).run()
    with pytest.raises(StaleLoadError):
        ShopLoad(source, lake, DAY).run(["orders"])
    ShopLoad(None, lake, DAY).restore(["orders"])
    assert LakeWarehouse(lake).read("fact_orders").count() == 2


def test_stale_data_overwrites_newer_data_only_on_restore(spark, source, lake):
    ShopLoad(
        InMemorySource({"orders": source.tables["orders"].limit(1)}), lake, DAY
    ).run()
    ShopLoad(source, lake, NEXT_DAY).run(["orders"])
    stale_files_df = spark.createDataFrame(
        [("orders/2021/2021_3/2021_3_1/a.csv", "order_id")], ["file_path", "file_text"]
    )
    with pytest.raises(StaleLoadError):
        CsvRefresh(lake, "orders", stale_files_df).refresh_latest()
    for layer in ("silver", "warehouse"):
        with pytest.raises(StaleLoadError):
            ShopLoad(None, lake, DAY).run(["orders"], [layer])
    with pytest.raises(FileNotFoundError, match="aisles"):
        ShopLoad(None, lake, DAY).restore(["orders", "aisles"])
    refused_steps_df = (
        lake.log.read().filter("status = 'refused'").select("ds", "layer")
    )
    assert to_multiset(refused_steps_df) == to_multiset(
        [(MARCH, "silver"), (DAY, "silver"), (DAY, "warehouse")]
    )
    assert (
        lake.silver("orders").read().count(),
        LakeWarehouse(lake).read("fact_orders").count(),
    ) == (3, 2)

    for day, expected_count in {DAY: 1, NEXT_DAY: 2}.items():
        ShopLoad(None, lake, day).restore(["orders"])
        assert LakeWarehouse(lake).read("fact_orders").count() == expected_count
        assert lake.log.completed_steps("restore", day).count() == 2


@pytest.mark.parametrize("bronze_format", SnapshotFormat)
def test_failed_rerun_preserves_previous_snapshot(source, lake, bronze_format):
    load = ShopLoad(source, lake, DAY, bronze_format=bronze_format)
    load.run(["orders"])
    source.tables["orders"] = source.tables["orders"].filter(
        "assert_true(order_id < 4) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        load.run(["orders"])
    assert to_multiset(lake.bronze("orders", DAY).read()) == to_multiset(ORDERS)
    assert [
        path.name for path in Path(lake.bronze("orders", DAY).path).parent.iterdir()
    ] == ["2021_11_17"]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("connection lost")

    numbers_df = spark.range(50_000, numPartitions=4)
    load = ShopLoad(
        InMemorySource(
            {"numbers": numbers_df.mapInArrow(fail_on_first_attempt, numbers_df.schema)}
        ),
        lake,
        DAY,
    )
    load.run()
    assert to_multiset(load.audit()) == to_multiset(
        [("numbers", "dim_numbers", 50_000, 50_000, 0, 50_000)]
    )
    assert load.warehouse.read("dim_numbers").distinct().count() == 50_000


def test_externally_written_csv_is_loaded_with_inferred_schema(source, lake):
    source.tables["orders"].write.csv(lake.bronze("orders", DAY).path, header=True)
    load = ShopLoad(None, lake, DAY)
    load.run(["orders"], ["silver", "warehouse"])
    assert to_multiset(load.warehouse.read("fact_orders")) == to_multiset(
        [(1, 1, 1, 2, MARCH)] * 2
    )


def test_backfill_does_not_overwrite_newer_silver_data(spark, lake):
    def create_snapshots_df(*days):
        return spark.createDataFrame(
            [(day.month, "tea", 1, 1, day) for day in days],
            f"{PRODUCT_SCHEMA}, ds date",
        )

    backfill_table(lake, "products", create_snapshots_df(APRIL, MAY))
    backfill_table(lake, "products", create_snapshots_df(MARCH, APRIL, APRIL))
    counts_df = summarize_loaded_days(lake, "products").drop("folder")
    assert to_multiset(counts_df) == to_multiset(
        [(MARCH, 1, 0, 0), (APRIL, 2, 0, 0), (MAY, 1, 1, 1)]
    )
    assert to_multiset(LakeWarehouse(lake).read("dim_products")) == to_multiset(
        [(5, "tea", 1, 101)]
    )


def test_only_changed_fact_table_partitions_are_rewritten(spark, lake):
    warehouse = ChangedDaysWarehouse(lake)
    schema = (
        "order_id bigint, client_id int, product_id int, quantity int, order_date date"
    )

    def publish(*rows):
        assert warehouse.replace(
            "fact_orders", spark.createDataFrame(rows, schema), FACT_ORDERS
        ) == len(rows)
        assert to_multiset(warehouse.read("fact_orders")) == to_multiset(rows)
        return set(warehouse.read("fact_orders").inputFiles())

    march_row, april_row, may_row = ((1, 2, 3, 4, day) for day in (MARCH, APRIL, MAY))
    LakeWarehouse(lake).replace(
        "fact_orders", spark.createDataFrame([march_row], schema), FACT_ORDERS
    )
    files_before = publish(march_row, april_row, april_row, may_row)
    files_after = publish(march_row, (1, 3, 2, 4, APRIL), (1, 3, 2, 4, APRIL))
    assert [Path(path).parent.name for path in files_before & files_after] == [
        "order_date=2021-03-01"
    ]
    assert publish(march_row, (1, 3, 2, 4, APRIL), (1, 3, 2, 4, APRIL)) == files_after


def test_segmented_tables_are_compressed_and_join_without_shuffle(
    spark, lake, without_broadcasts
):
    warehouse = SegmentedWarehouse(lake)
    clients_df = spark.range(200).select(F.col("id").cast("int").alias("client_id"))
    assert (
        warehouse.replace("segmented_facts", clients_df.union(clients_df), FACT_ORDERS)
        == 400
    )
    assert warehouse.replace("segmented_clients", clients_df, DIM_CLIENTS) == 200
    joined_df = warehouse.read("segmented_facts").join(
        warehouse.read("segmented_clients"), "client_id"
    )
    assert "Exchange" not in get_physical_plan(joined_df)
    assert joined_df.count() == 400
    assert {
        orc.ORCFile(path).compression for path in Path(lake.root).rglob("*.orc")
    } == {"ZLIB"}


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_rows_for_each_client_are_colocated_in_one_segment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    layout_df = warehouse_distributed_layout(spark, data_dir)
    expected = connect(data_dir).sql("""
        SELECT client_id, count(order_id), client_id IN (SELECT client_id FROM shop_clients)
        FROM shop_clients FULL JOIN (
            FROM shop_orders WHERE order_date >= '2021-02-01' AND COLUMNS(* EXCLUDE (store_id)) IS NOT NULL
        ) USING (client_id) GROUP BY client_id
        """)
    assert to_multiset(layout_df.drop("segment_id")) == to_multiset(expected.fetchall())
    segment_sizes = dict(layout_df.groupBy("segment_id").count().collect())
    assert set(segment_sizes) <= set(range(SEGMENTS))
    assert (
        sum(segment_sizes.values()) < 1000
        or max(segment_sizes.values()) <= sum(segment_sizes.values()) / 8
    )
