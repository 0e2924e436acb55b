"""Tests for transformation rules and validation against the warehouse table schemas."""

from datetime import date

import pytest

from larder.model.shop import get_table_spec
from larder.model.warehouse import DIM_AISLES, FACT_OOS
from larder.operators import rules
from larder.operators.rules import NullPolicy
from larder.operators.validation import filter_valid_rows, rejected
from tests.comparing import to_multiset


def create_single_column_df(spark, values, ddl="key bigint"):
    return spark.createDataFrame([(value,) for value in values], ddl)


def test_remap_values_does_not_chain_mappings(spark):
    remapped_df = rules.remap_values("key", {1: 2, 2: 3})(
        create_single_column_df(spark, [1, 2, 3, None], "key int")
    )
    assert remapped_df.dtypes == [("key", "int")]
    assert to_multiset(remapped_df) == to_multiset([(2,), (3,), (3,), (None,)])


def test_remap_values_handles_non_numeric_strings(spark):
    assert to_multiset(
        rules.remap_values("key", {1: 101})(
            create_single_column_df(spark, ["1", "x"], "key string")
        )
    ) == to_multiset([("101",), ("x",)])


def test_remap_keys_works_without_broadcast_join(spark, without_broadcasts):
    mapping_df = spark.createDataFrame(
        [(1, 2), (2, 3)], "old_key bigint, new_key bigint"
    )
    remapped_df = rules.remap_keys("key", mapping_df)(
        create_single_column_df(spark, [1, 1, 2, 3, None])
    )
    assert to_multiset(remapped_df) == to_multiset([(2,), (2,), (3,), (3,), (None,)])


@pytest.mark.parametrize("data_type", ["date", "string"])
def test_keep_since_includes_start_date_and_drops_null_dates(spark, data_type):
    dates_df = create_single_column_df(
        spark, [date(2021, 1, 31), date(2021, 2, 1), date(2021, 2, 2), None], "day date"
    )
    filtered_df = rules.keep_since("day", date(2021, 2, 1))(
        dates_df.withColumn("day", dates_df["day"].cast(data_type))
    )
    assert sorted(str(row.day) for row in filtered_df.collect()) == [
        "2021-02-01",
        "2021-02-02",
    ]


@pytest.mark.parametrize(
    "policy, kept",
    [(NullPolicy.KEEP, 3), (NullPolicy.REQUIRED, 2), (NullPolicy.ANY, 1)],
)
def test_null_policies(spark, policy, kept):
    df = spark.createDataFrame(
        [(1, 1), (1, None), (None, 1)], "needed int, optional int"
    )
    assert rules.drop_nulls(policy, ["needed"])(df).count() == kept


def test_appended_rows_match_columns_by_name_and_preserve_types_and_duplicate_keys(
    spark,
):
    aisles_df = spark.createDataFrame([("taken", 1001)], "aisle string, aisle_id int")
    result_df = get_table_spec("aisles").refine(aisles_df)
    assert result_df.dtypes == aisles_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        [
            ("taken", 1001),
            ("new_aisle1", 1001),
            ("new_aisle2", 1002),
            ("new_aisle3", 1003),
        ]
    )


def test_appending_rows_raises_on_schema_mismatch(spark):
    with pytest.raises(ValueError, match="cannot be added"):
        get_table_spec("aisles").refine(
            spark.createDataFrame([], "aisle_id int, aisle string, floor int")
        )


def test_dropping_missing_column_is_noop(spark):
    assert get_table_spec("clients").refine(
        create_single_column_df(spark, [1])
    ).columns == ["key"]


def test_tables_are_routed_by_name():
    targets = [get_table_spec(name).target for name in ("orders", "Orders", "stores")]
    assert targets == ["fact_orders", "dim_Orders", "dim_stores"]


def test_validation_splits_valid_and_rejected_rows_and_reports_all_reasons(spark):
    valid_rows = [(2**31 - 1, "🙂" * 51), (-(2**31), "")]
    reject_reasons_by_row = {
        (2**31, "a"): "aisle_id:range",
        (1, "a" * 51 + " "): "aisle:length",
        (None, None): "aisle_id:null|aisle:null",
    }
    df = spark.createDataFrame(
        [*valid_rows, *reject_reasons_by_row], "aisle_id bigint, aisle string"
    )
    assert filter_valid_rows(df, DIM_AISLES).dtypes == [
        ("aisle_id", "int"),
        ("aisle", "string"),
    ]
    assert to_multiset(filter_valid_rows(df, DIM_AISLES)) == to_multiset(valid_rows)
    assert to_multiset(rejected(df, DIM_AISLES)) == to_multiset(
        (*row, reason) for row, reason in reject_reasons_by_row.items()
    )


def test_mismatched_types_are_cast_or_rejected_without_raising(spark):
    rows = [
        (7.0, "2021-09-01"),
        (7.5, "01.09.2021"),
        (1e12, "2021-09-01"),
        (float("nan"), "2021-09-01"),
    ]
    df = spark.createDataFrame(rows, "product_id double, oos_date string")
    assert to_multiset(filter_valid_rows(df, FACT_OOS)) == to_multiset(
        [(7, date(2021, 9, 1))]
    )
    reasons_df = rejected(df, FACT_OOS).select("reject_reason")
    assert to_multiset(reasons_df) == to_multiset(
        [
            ("product_id:type|oos_date:type",),
            ("product_id:range",),
            ("product_id:range",),
        ]
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="oos_date"):
        filter_valid_rows(
            spark.createDataFrame([], "product_id int, date_oos date"), FACT_OOS
        )
