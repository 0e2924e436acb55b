"""Tests that approximate and sampling jobs stay within their error bounds, compared with exact results from DuckDB."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from larder.model.sql import LINES
from larder.plans.client_dimension import (
    client_sample_extract,
    extract_client_sample,
    is_sampled,
)
from larder.quality.csv_hop import measure_csv_round_trip_loss
from larder.quality.skew import (
    approx_heavy_keys,
    extract_range_bounds,
    find_heavy_hitters,
)
from larder.reports.sketches import (
    approx_distinct_clients,
    approx_order_size_quantiles,
    estimate_buyers,
    summarize_store_days,
)
from larder.sources.named_tables import read_lines
from larder.storage.snapshots import Snapshot
from tests.comparing import to_multiset, connect


@pytest.fixture(params=["odd_tables", "sample_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_client_estimates_are_within_five_percent(spark, folder):
    lines_by_grain = connect(folder).sql(f"""
        SELECT store_id, unnest(['day', 'month', 'all']) AS grain,
               unnest([order_date, date_trunc('month', order_date)::DATE, NULL]) AS period_start, client_id
        FROM {LINES}
        """)
    exact_counts = lines_by_grain.aggregate(
        "store_id, grain, period_start, count(*), count(DISTINCT client_id)"
    ).fetchall()
    estimates = {
        tuple(row[:4]): row.client_estimate
        for row in approx_distinct_clients(spark, folder).collect()
    }
    assert set(estimates) == {group[:4] for group in exact_counts}
    assert all(
        abs(estimates[group[:4]] - group[4]) <= max(0.05 * group[4], 2)
        for group in exact_counts
    )


def test_duplicate_order_lines_do_not_change_estimates(spark, sample_tables):
    lines_df = read_lines(spark, sample_tables)
    expected_df, actual_df = (
        estimate_buyers(summarize_store_days(df))
        for df in (lines_df, lines_df.union(lines_df).repartition(5))
    )
    assert to_multiset(expected_df.drop("line_count")) == to_multiset(
        actual_df.drop("line_count")
    )


def test_high_cardinality_estimates_are_independent_of_row_order(spark):
    lines_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id % 2 AS store_id",
        "date_add(DATE'2021-03-01', int(id % 2 * id % 181)) AS order_date",
        "id AS client_id",
    )
    shuffled_df = lines_df.union(lines_df).repartition(5)
    expected_df, actual_df = (
        estimate_buyers(summarize_store_days(df)) for df in (lines_df, shuffled_df)
    )
    assert to_multiset(expected_df.drop("line_count")) == to_multiset(
        actual_df.drop("line_count")
    )
    assert all(
        abs(row.client_estimate / row.line_count - 1) < 0.05
        for row in expected_df.collect()
    )


def test_order_size_quantile_rank_error_is_within_half_a_percent(spark, folder):
    order_sizes_sql = f"""
        SELECT date_trunc('month', min(order_date))::DATE AS month, sum(quantity) AS size FROM {LINES} GROUP BY order_id
    """
    sizes_by_month = dict(
        connect(folder)
        .sql(f"SELECT month, list(size) FROM ({order_sizes_sql}) GROUP BY month")
        .fetchall()
    )
    quantiles = approx_order_size_quantiles(spark, folder).collect()
    assert to_multiset(row[:3] for row in quantiles) == to_multiset(
        (month, percentile, len(sizes_by_month[month]))
        for month in sizes_by_month
        for percentile in (50, 90, 95, 99)
    )
    for month, percentile, count, estimate in quantiles:
        assert (
            sum(size < estimate for size in sizes_by_month[month])
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(size <= estimate for size in sizes_by_month[month])
            >= (percentile - 0.5) / 100 * count - 1
        )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, folder):
    heavy_hitters = approx_heavy_keys(spark, folder).collect()
    for column in ("client_id", "product_id", "store_id"):
        sql = f"SELECT {column}, count(*) FROM shop_orders WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(connect(folder).sql(sql).fetchall())
        total = sum(exact_counts.values())
        estimates = {
            value: estimate for name, value, estimate in heavy_hitters if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= total / 100
        } <= set(estimates)
        assert all(exact_counts[value] >= total / 200 for value in estimates)
        assert all(
            abs(estimate - exact_counts[value]) <= total / 500
            for value, estimate in estimates.items()
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    key_col = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id"))
    df = spark.range(1_000_000, numPartitions=16).select(key_col.alias("key"))
    ((_, value, estimate),) = find_heavy_hitters(df, ["key"]).collect()
    assert value == -1 and abs(estimate - 10_000) <= 2000


def test_id_ranges_are_balanced_and_cover_each_row_once(spark, folder):
    non_null_ids = connect(folder).sql(
        "SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL"
    )
    ids = [order_id for (order_id,) in non_null_ids.fetchall()]
    max_lines_per_order = max(to_multiset((key,) for key in ids).values(), default=0)
    id_ranges = sorted(extract_range_bounds(spark, folder).collect())
    non_empty_ranges = [row for row in id_ranges if row.row_count]
    assert [row.slice_no for row in id_ranges] == [*range(1, 17)]
    assert sum(row.row_count for row in id_ranges) == len(ids)
    assert all(
        prev_range.high_id < next_range.low_id
        for prev_range, next_range in pairwise(non_empty_ranges)
    )
    assert all(
        row.row_count == sum(row.low_id <= key <= row.high_id for key in ids)
        for row in non_empty_ranges
    )
    assert all(
        abs(row.row_count - len(ids) / 16) <= len(ids) / 100 + 2 * max_lines_per_order
        for row in id_ranges
    )


def test_sampled_clients_keep_their_attributes_and_all_order_lines(spark, folder):
    sample_df = client_sample_extract(spark, folder)
    all_clients = connect(folder).sql(
        "SELECT client_id, fullname, (SELECT count(*) FROM shop_orders o WHERE o.client_id = c.client_id)"
        " FROM shop_clients c"
    )
    assert to_multiset(sample_df) <= to_multiset(all_clients.fetchall())


def test_samples_ten_percent_of_any_id_range(spark):
    for ids_df in (
        spark.range(20_000),
        spark.range(0, 20_000, 2),
        spark.range(0, 2**62, 2**50),
        spark.range(-500, 0),
    ):
        total_count, sampled_count = ids_df.agg(
            F.count("*"), F.count_if(is_sampled(F.col("id")))
        ).first()
        assert abs(sampled_count - total_count / 10) <= 2 + 1.5 * math.sqrt(total_count)


def test_sample_excludes_orders_without_matching_client(spark, lake):
    clients_df = spark.range(200).select(
        F.col("id").alias("client_id"), F.lit("a").alias("fullname")
    )
    sampled_ids_df = extract_client_sample(
        lake, clients_df, spark.range(400).toDF("client_id")
    ).select("client_id")
    assert (
        to_multiset(lake.table("sample", "orders").read())
        == to_multiset(sampled_ids_df)
        != to_multiset([])
    )


def test_untyped_csv_round_trip_loses_leading_zeros_and_empty_strings(spark, tmp_path):
    rows = [(1, "007", ""), (2, "007", " a\nb "), (None, "12", None)]
    df = spark.createDataFrame(rows, "id bigint, code string, name string")
    assert to_multiset(
        measure_csv_round_trip_loss(df, Snapshot(spark, str(tmp_path / "t")))
    ) == to_multiset(
        [
            ("id", "bigint", "int", 0),
            ("code", "string", "int", 2),
            ("name", "string", "string", 1),
        ]
    )
