"""Tests for the data quality checks, using small synthetic tables with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from larder.model.shop import FIRST_LOAD_DAY
from larder.quality.ambiguous_keys import star_ambiguous_keys
from larder.quality.declarations import warehouse_reject_impact
from larder.quality.feed import oos_feed_gaps, oos_feed_health, oos_withdrawn_reports
from larder.quality.incremental import orders_incremental_misses
from larder.quality.volumes import daily_volume_check
from tests.comparing import to_multiset
from tests.odd_tables import format_csv, write_tables

EPOCH, MARCH = date(1970, 1, 1), date(2021, 3, 1)


def days_before_first_load(days: int) -> date:
    return FIRST_LOAD_DAY - timedelta(days)


def build_response_rows(*responses: tuple) -> list[tuple]:
    """Build response rows from (feed_id, ds, body) tuples, with increasing IDs so later rows count as newer."""
    return [
        (response_id, feed_id, day, datetime(2021, 12, 1), body)
        for response_id, (feed_id, day, body) in enumerate(responses)
    ]


def test_volume_check_reports_missing_days_after_feed_stops(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        oos_responses=build_response_rows(
            *((1, days_before_first_load(days), "[]") for days in range(7, 21))
        ),
    )
    volume_df = (
        daily_volume_check(spark, tables_dir)
        .filter("table_name = 'oos_responses'")
        .drop("table_name")
    )
    assert to_multiset(volume_df) == to_multiset(
        [
            *((days_before_first_load(days), 1, None, None) for days in range(14, 21)),
            *(
                (days_before_first_load(days), 1, 1.0, "normal")
                for days in range(7, 14)
            ),
            *((days_before_first_load(days), 0, 1.0, "missing") for days in range(7)),
        ]
    )


def test_volume_check_classifies_early_order_dates_and_adds_one_row_per_unexpected_date(
    spark, tmp_path
):
    tuesdays = [date(2020, 12, 1) + timedelta(weeks=week) for week in range(5)]
    counts_by_day = dict(
        zip([*tuesdays, EPOCH, None], [4, 6, 3, 0, 7, 2, 1], strict=True)
    )
    tables_dir = write_tables(
        tmp_path,
        shop_orders=[
            (1, 1, 1, 1, day, 1)
            for day in counts_by_day
            for _ in range(counts_by_day[day])
        ],
    )
    volume_rows = (
        daily_volume_check(spark, tables_dir)
        .filter("table_name = 'shop_orders'")
        .drop("table_name")
        .collect()
    )
    assert len(volume_rows) == (FIRST_LOAD_DAY - tuesdays[0]).days + 3
    assert {row.day: row[1:] for row in volume_rows if row.day in counts_by_day} == {
        tuesdays[0]: (4, None, None),
        tuesdays[1]: (6, 4.0, "normal"),
        tuesdays[2]: (3, 5.0, "low"),
        tuesdays[3]: (0, 4.0, "missing"),
        tuesdays[4]: (7, 4.0, "high"),
        EPOCH: (2, None, "unexpected"),
        None: (1, None, "unexpected"),
    }


@pytest.fixture
def patchy_feeds(tmp_path):
    responses = [
        (1, days_before_first_load(3), "[]"),
        (1, days_before_first_load(3), None),
        (1, days_before_first_load(2), None),
        (1, days_before_first_load(1), "<html>"),
        (1, EPOCH, "[]"),
    ]
    responses += [
        (2, days_before_first_load(2), '{"message": "none"}'),
        (2, days_before_first_load(1), "[]"),
        (2, days_before_first_load(0), "[]"),
    ]
    return write_tables(tmp_path, oos_responses=build_response_rows(*responses))


def test_feed_gaps_stay_within_expected_range_and_add_one_row_for_unexpected_response(
    spark, patchy_feeds
):
    assert to_multiset(oos_feed_gaps(spark, patchy_feeds)) == to_multiset(
        [
            (1, EPOCH, 1, "unexpected"),
            (1, days_before_first_load(2), 1, "failed"),
            (1, days_before_first_load(1), 1, "invalid"),
            (1, days_before_first_load(0), 0, "not_asked"),
            (2, days_before_first_load(3), 0, "not_asked"),
        ]
    )


def test_reports_health_metrics_per_feed(spark, patchy_feeds):
    assert to_multiset(oos_feed_health(spark, patchy_feeds)) == to_multiset(
        [
            (1, 1, 0, 1, 1, 1, 1, 1, 3, days_before_first_load(3)),
            (2, 2, 1, 0, 0, 1, 0, 0, 1, days_before_first_load(0)),
        ]
    )


def test_report_is_withdrawn_only_if_absent_from_all_current_documents_for_its_date(
    spark, tmp_path
):
    def build_document(*product_ids):
        return json.dumps(
            [
                {"date": str(MARCH), "product_id": product_id}
                for product_id in product_ids
            ]
        )

    responses = [
        (1, MARCH, build_document(1, 2, 3)),
        (1, MARCH, build_document(1)),
        (1, MARCH, "[cut"),
        (2, MARCH, build_document(2)),
    ]
    tables_dir = write_tables(
        tmp_path,
        oos_responses=build_response_rows(
            *responses, (1, days_before_first_load(0), build_document(3))
        ),
    )
    assert to_multiset(oos_withdrawn_reports(spark, tables_dir)) == to_multiset(
        [(MARCH, MARCH, 3)]
    )


def test_reject_impact_counts_only_published_order_lines(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        shop_clients=[(1, None, 1), (2, "Ann", 1), (3, None, 1)],
        shop_products=[(5, "x" * 128, None, 1), (6, "tea", 1, 1)],
        shop_orders=[
            (1, 1, 5, 2, MARCH, 1),
            (1, 1, 6, 3, MARCH, 1),
            (2, 2, 5, -1, MARCH, 1),
            (3, 3, 5, 9, EPOCH, 1),
        ],
    )
    assert to_multiset(warehouse_reject_impact(spark, tables_dir)) == to_multiset(
        [
            ("dim_clients", 1, "fullname:null", 2, 5),
            ("dim_products", 5, "product_name:length|aisle_id:null", 2, 1),
        ]
    )


def test_incremental_extract_by_id_misses_late_updated_and_deleted_rows(
    spark, tmp_path
):
    header = ["order_id", "quantity"]
    # Order 10 is updated, 15 arrives late, 20 is deleted, and 40 is new with two identical lines.
    snapshots = {
        1: [(10, 1), (20, 1), (30, 1)],
        2: [(10, 2), (15, 1), (30, 1), (40, 1), (40, 1)],
    }
    files = [
        (day, f"orders/2021/2021_3/2021_3_{day}/a.csv", format_csv(header, rows))
        for day, rows in snapshots.items()
    ]
    misses_df = orders_incremental_misses(
        spark, write_tables(tmp_path, bronze_files=files)
    )
    assert to_multiset(misses_df) == to_multiset([(date(2021, 3, 2), 30, 5, 2, 2, 2)])


def test_duplicate_dimension_keys_added_by_load_double_count_sales(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        shop_aisles=[(1001, "taken"), (1002, None)],
        shop_departments=[(101, "taken")],
        shop_products=[(5, "tea", 7, 1), (6, "jam", 1002, 4)],
        shop_orders=[
            (1, 1, 5, 2, MARCH, 1),
            (2, 1, 5, 3, MARCH, 1),
            (2, 1, 6, 9, MARCH, 1),
        ],
    )
    ambiguous_keys_df = star_ambiguous_keys(spark, tables_dir)
    assert to_multiset(ambiguous_keys_df) == to_multiset(
        [("dim_aisles", 1001, 2, 0, 0), ("dim_departments", 101, 2, 2, 5)]
    )
