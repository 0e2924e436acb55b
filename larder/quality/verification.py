"""Row-level reconciliation of the warehouse with its source, since matching row counts can hide differences."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_table_spec
from larder.operators.digests import diff_rows
from larder.plans.shop_load import ShopLoad, create_trial_load
from larder.session import run_in_parallel

_RESULT_SCHEMA = (
    "table_name string, target string, expected_rows bigint, stored_rows bigint, "
    "missing_rows bigint, surplus_rows bigint"
)


def verify_load(load: ShopLoad, tables: Sequence[str] | None = None) -> DataFrame:
    """Compare the values in each warehouse table with its source table after applying the load's rules.

    Mismatched rows are written to the lake under `verification/TARGET`, with the difference in occurrence count
    as `delta`. A load without a source uses its bronze snapshots, which is useful if the source has since changed.
    """
    lake = load.lake

    def verify_table(table: str) -> tuple:
        spec = get_table_spec(table, load.null_policy)
        expected = spec.published(
            load.source.read(table)
            if load.source
            else lake.bronze(table, load.day).read()
        )
        expected_rows, stored_rows, differences = diff_rows(
            expected, load.warehouse.read(spec.target)
        )
        diff_table = lake.table("verification", spec.target)
        surplus_rows = 0
        if diff_table.replace(differences):
            (surplus_rows,) = (
                diff_table.read().agg(F.sum(F.greatest("delta", F.lit(0)))).first()
            )
        return (
            table,
            spec.target,
            expected_rows,
            stored_rows,
            expected_rows - stored_rows + surplus_rows,
            surplus_rows,
        )

    if tables is None:
        tables = [
            row.table_name
            for row in load.audit().filter(F.col("target").isNotNull()).collect()
        ]
    return lake.spark.createDataFrame(
        run_in_parallel(lake.spark, [partial(verify_table, table) for table in tables]),
        _RESULT_SCHEMA,
    )


def shop_load_verification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every shop table, then count missing and surplus rows in the warehouse."""
    load = create_trial_load(spark, sf_dir)
    load.run()
    return verify_load(load)
