"""Dry-run the warehouse table constraints against the source to report rejected rows and their impact."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_table_spec
from larder.operators.joins import lookup
from larder.operators.validation import rejected
from larder.session import run_in_parallel
from larder.sources.shop import ExportSource, ShopSource
from larder.storage.lake import Lake
from larder.storage.scratch import materialize

DECLARED_TABLES = ("orders", "clients", "products", "aisles", "departments")


def quarantine_source_rows(
    source: ShopSource, lake: Lake, tables: Sequence[str] = DECLARED_TABLES
) -> DataFrame:
    """Quarantine source rows that their target would reject, and return them as (target, row_id, reject_reason)."""

    def validate(table: str) -> DataFrame:
        declaration = get_table_spec(table).declaration
        quarantine = lake.table("quarantine/source", table)
        quarantine.replace(rejected(source.read(table), declaration))
        return quarantine.read().select(
            F.lit(declaration.name).alias("target"),
            F.col(declaration.columns[0]).try_cast("bigint").alias("row_id"),
            "reject_reason",
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(lake.spark, [partial(validate, table) for table in tables]),
    )


def compute_reject_impact(source: ShopSource) -> DataFrame:
    """Return the rejected clients and products that published order lines still reference.

    Reports using star joins would lose those `fact_rows` and `units`, so the totals show what to fix first.
    """
    facts = get_table_spec("orders").published(source.read("orders"))

    def compute_dimension_impact(table: str) -> DataFrame:
        spec = get_table_spec(table)
        key = spec.declaration.distributed_by
        rejects = materialize(
            rejected(spec.refine(source.read(table)), spec.declaration).select(
                key, "reject_reason"
            )
        )
        orphans = lookup(facts, rejects, [key], "inner")
        return orphans.groupBy(
            F.lit(spec.target).alias("target"),
            F.col(key).alias("row_id"),
            "reject_reason",
        ).agg(F.count("*").alias("fact_rows"), F.sum("quantity").alias("units"))

    return compute_dimension_impact("clients").unionByName(
        compute_dimension_impact("products")
    )


def warehouse_contract_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every source row that the warehouse would reject, with all of its reject reasons."""
    return quarantine_source_rows(ExportSource(spark, sf_dir), Lake.trial(spark))


def warehouse_reject_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the rejected clients and products that leave published order lines without a dimension row."""
    return compute_reject_impact(ExportSource(spark, sf_dir))
