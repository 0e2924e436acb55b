"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from larder.model.shop import get_csv_schema
from larder.model.warehouse import FACT_ORDERS
from larder.operators import graphs, sizing
from larder.operators.validation import filter_valid_rows
from larder.plans import fact_replay
from larder.quality.orders import orders_backdated
from larder.reports import wide_lines
from larder.reports.clients import client_rfm_scores
from larder.reports.products import product_abc_classes
from larder.reports.sales import department_units_rollup, top_products_per_aisle
from larder.reports.sql import DENORMALIZED_LINES_SQL
from larder.sources import feed
from larder.sources.csv_files import filter_data_files, read_records
from larder.sources.named_tables import read_lines, read_table
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_tables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def test_order_validation_is_pushed_down_without_shuffle(spark, sample_tables):
    plan = get_physical_plan(
        filter_valid_rows(read_lines(spark, sample_tables), FACT_ORDERS)
    )
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(order_date,2021-02-01)" in plan
    assert "store_id" not in plan


def test_single_day_read_uses_partition_pruning(spark, lake):
    days_df = spark.range(3).select(
        F.date_add(F.lit(date(2021, 9, 1)), F.col("id").cast("int")).alias("ds"), "id"
    )
    lake.feed_history.replace(days_df)
    plan = get_physical_plan(lake.feed_history.read().filter("ds = '2021-09-02'"))
    assert re.search(r"PartitionFilters: \[.*ds.*2021-09-02", plan)
    assert len(lake.feed_history.read_days([date(2021, 9, 2)]).inputFiles()) == 1


def test_raw_text_readers_avoid_python_udfs_and_stay_within_jit_limit(
    spark, sample_tables, session_settings, capsys
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    records_df = read_records(
        filter_data_files(read_table(spark, sample_tables, "bronze_files")),
        get_csv_schema("orders"),
    )
    elements_df = feed.read_elements(
        feed.get_current_documents(read_table(spark, sample_tables, "oos_responses"))
    )
    for df in (records_df, elements_df):
        assert "Python" not in get_physical_plan(df)
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_top_products_applies_window_group_limit_before_final_shuffle(
    spark, sample_tables
):
    assert re.search(
        r"WindowGroupLimit.*?Partial",
        get_physical_plan(top_products_per_aisle(spark, sample_tables)),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "job",
    [orders_backdated, product_abc_classes, client_rfm_scores, department_units_rollup],
)
def test_global_rankings_and_totals_avoid_broadcast_cartesian_and_expand(
    spark, sample_tables, without_broadcasts, job
):
    assert not re.search(
        "Broadcast|Cartesian|Expand", get_physical_plan(job(spark, sample_tables))
    )


def test_each_replayed_snapshot_reads_only_its_own_partition(
    spark, odd_tables, monkeypatch
):
    scanned_partitions = []
    original_replace_changed_days = fact_replay.replace_changed_days

    def spy_replace_changed_days(table, df):
        scanned_partitions.append({path.split("/")[-2] for path in df.inputFiles()})
        return original_replace_changed_days(table, df)

    monkeypatch.setattr(fact_replay, "replace_changed_days", spy_replace_changed_days)
    fact_replay.fact_orders_changed_days(spark, odd_tables)
    assert scanned_partitions == [
        {"ds=2021-09-29"},
        {"ds=2021-09-30"},
        {"ds=2021-10-02"},
        {"ds=2021-10-10"},
    ]


def test_best_seller_lines_are_not_shuffled_by_product_id(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    products = [
        (product_id, f"product {product_id}", 1001, 1) for product_id in range(20)
    ]
    sold_product_ids = [*[3, 7] * 100, *range(22)]
    orders = [
        (line_index // 5, line_index % 4, product_id, 1, date(2021, 9, 1), None)
        for line_index, product_id in enumerate(sold_product_ids)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=orders,
        shop_products=products,
        shop_clients=[(1, "client 1", 1)],
    )
    shuffled_product_ids = []
    original_lookup = wide_lines.lookup

    def spy_lookup(facts_df, dimension_df, on, **kwargs):
        if on == ["product_id"]:
            shuffled_product_ids.extend(row.product_id for row in facts_df.collect())
        return original_lookup(facts_df, dimension_df, on, **kwargs)

    monkeypatch.setattr(wide_lines, "lookup", spy_lookup)
    monkeypatch.setattr(wide_lines, "broadcast_room", lambda df: 0.25)
    assert_matches_sql(
        wide_lines.order_lines_wide(spark, data_dir), DENORMALIZED_LINES_SQL, data_dir
    )
    assert sorted(shuffled_product_ids) == [
        product_id for product_id in range(22) if product_id not in (3, 7)
    ]


def test_page_rank_uses_sort_merge_join_when_scores_exceed_hash_table_limit(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(sizing, "_HASHED_BYTES_PER_TASK", 0)
    monkeypatch.setattr(graphs, "materialize", lambda df: df)
    plan = get_physical_plan(
        graphs.page_rank(
            spark.createDataFrame([(1, 2, 1)], "a int, b int, weight int"), 1
        )
    )
    assert "SortMergeJoin" in plan and "HashJoin" not in plan
