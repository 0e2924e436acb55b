"""The daily load of the shop's tables: source to bronze, bronze to silver, silver to the warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import FIRST_LOAD_DAY, TableSpec, get_table_spec
from larder.operators.rules import NullPolicy
from larder.session import run_in_parallel
from larder.sinks.warehouse import LakeWarehouse, Warehouse, publish
from larder.sources.shop import ExportSource, ShopSource
from larder.storage.lake import Lake
from larder.storage.load_log import (
    BRONZE,
    LAYERS,
    SILVER,
    WAREHOUSE,
    Attempt,
    StaleLoadError,
    WriteCounts,
)
from larder.storage.snapshots import SnapshotFormat

JOB = "shop"
RESTORE_JOB = "restore"


class ShopLoad:
    """One day's load. A rerun overwrites the previous output; an interrupted run resumes where it stopped."""

    def __init__(
        self,
        source: ShopSource | None,
        lake: Lake,
        day: date | None = None,
        warehouse: Warehouse | None = None,
        bronze_format: SnapshotFormat = SnapshotFormat.PARQUET,
        null_policy: NullPolicy = NullPolicy.REQUIRED,
        least_share: float = 0.0,
    ):
        """Configure the load. `day` defaults to today, and `warehouse` to tables in the lake.

        `source` may be None when loading named tables that are already in bronze. The load fails if a table
        would shrink below the fraction `least_share` of its silver row count, so that a truncated or
        partially restored source does not wipe the warehouse.
        """
        self.source = source
        self.lake = lake
        self.day = day or date.today()
        self.warehouse = warehouse or LakeWarehouse(lake)
        self.bronze_format = bronze_format
        self.null_policy = null_policy
        self.least_share = least_share

    def run(
        self,
        tables: Sequence[str] | None = None,
        layers: Sequence[str] = LAYERS,
        resume: bool = True,
    ) -> None:
        """Load the given tables, or all source tables by default.

        Tables load in parallel within a layer, and each layer finishes before the next one starts,
        so nothing is published unless all of silver is complete. A failed step fails the run.
        Steps completed by an interrupted run for this day are skipped unless `resume` is False.
        Always pass `resume=False` after the source data has been repaired.
        """
        names = self.source.table_names() if tables is None else sorted(set(tables))
        specs = [get_table_spec(name, self.null_policy) for name in names]
        attempt = self.lake.log.begin(JOB, self.day, names, resume)
        remaining_layers = {
            spec.name: self._remaining_layers(attempt, spec, layers) for spec in specs
        }
        for layer, action in {
            BRONZE: self.land,
            SILVER: self.refine,
            WAREHOUSE: self.publish,
        }.items():
            pending_specs = [
                spec for spec in specs if layer in remaining_layers[spec.name]
            ]
            steps = [
                partial(attempt.step, spec.name, layer, partial(action, spec))
                for spec in pending_specs
            ]
            run_in_parallel(self.lake.spark, steps)
        attempt.finish()

    def restore(self, tables: Sequence[str]) -> None:
        """Roll the given tables in silver and the warehouse back, or forward, to this day's bronze snapshots.

        The source is not accessed and bronze is not modified. Fails before writing if any snapshot is missing.
        """
        specs = [get_table_spec(name, self.null_policy) for name in sorted(set(tables))]
        missing = [
            spec.name
            for spec in specs
            if not self.lake.bronze(spec.name, self.day).is_complete()
        ]
        if missing:
            raise FileNotFoundError(
                f"bronze has no snapshot of {', '.join(missing)} for {self.day}"
            )
        attempt = self.lake.log.begin(
            RESTORE_JOB, self.day, [spec.name for spec in specs]
        )
        for layer, action in {
            SILVER: self._replace_silver,
            WAREHOUSE: self.publish,
        }.items():
            steps = [
                partial(attempt.step, spec.name, layer, partial(action, spec))
                for spec in specs
            ]
            run_in_parallel(self.lake.spark, steps)
        attempt.finish()

    def land(self, spec: TableSpec) -> WriteCounts:
        """Copy the source table into its bronze folder for the day."""
        return WriteCounts(
            self.lake.bronze(spec.name, self.day).write(
                self.source.read(spec.name), self.bronze_format
            )
        )

    def refine(self, spec: TableSpec) -> WriteCounts:
        """Apply the table's rules to the day's bronze rows and overwrite silver. Fails if silver holds a later day."""
        self.lake.refuse_stale_silver(spec.name, self.day)
        return self._replace_silver(spec)

    def _replace_silver(self, spec: TableSpec) -> WriteCounts:
        rows = spec.refine(self.lake.bronze(spec.name, self.day).read())
        silver = self.lake.silver(spec.name)
        if self.least_share and silver.exists():
            old_count = silver.read().count()
            new_count = rows.count()
            if new_count < self.least_share * old_count:
                raise ValueError(
                    f"{spec.name} would shrink from {old_count} rows to {new_count}"
                )
        return WriteCounts(silver.replace(rows, label=self.day.isoformat()))

    def publish(self, spec: TableSpec) -> WriteCounts:
        """Overwrite the warehouse table with the day's silver rows that satisfy its declared constraints, if any."""
        silver = self.lake.silver(spec.name)
        rows = silver.read()
        if silver.label() != self.day.isoformat():
            raise StaleLoadError(
                f"silver {spec.name} holds {silver.label()}, which cannot be published as {self.day}"
            )
        if spec.declaration is None:
            return WriteCounts(
                self.warehouse.replace(spec.target, rows, None), target=spec.target
            )
        return publish(self.lake, self.warehouse, rows, spec.declaration, self.day)

    def audit(self) -> DataFrame:
        """Return one row per table with the latest row counts written to each layer for this day."""

        def get_latest(column: str, layer: str) -> Column:
            return F.max_by(column, F.when(F.col("layer") == layer, F.col("attempt")))

        steps = self.lake.log.completed_steps(JOB, self.day)
        return steps.groupBy("table_name").agg(
            get_latest("target", WAREHOUSE).alias("target"),
            get_latest("row_count", BRONZE).alias("bronze_rows"),
            get_latest("row_count", SILVER).alias("silver_rows"),
            get_latest("rejected_rows", WAREHOUSE).alias("rejected_rows"),
            get_latest("row_count", WAREHOUSE).alias("warehouse_rows"),
        )

    def _remaining_layers(
        self, attempt: Attempt, spec: TableSpec, layers: Sequence[str]
    ) -> list[str]:
        """Return the layers left to run, starting at the first with no reusable output from an interrupted attempt."""
        remaining = sorted(layers, key=LAYERS.index)
        while remaining and attempt.inherits(spec.name, remaining[0]):
            # Silver holds only one day, so another day's load may have overwritten it since.
            if (
                remaining[0] != BRONZE
                and self.lake.silver(spec.name).label() != self.day.isoformat()
            ):
                break
            remaining.pop(0)
        return remaining


def create_trial_load(spark: SparkSession, sf_dir: str, **options: object) -> ShopLoad:
    """Create a load from a folder of exports into a temporary lake scoped to the Spark application."""
    return ShopLoad(
        ExportSource(spark, sf_dir), Lake.trial(spark), FIRST_LOAD_DAY, **options
    )


def shop_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every discovered table through all layers, and return the audited row counts."""
    load = create_trial_load(spark, sf_dir)
    load.run()
    return load.audit()


def _load_and_read_target(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    load = create_trial_load(spark, sf_dir)
    load.run([table])
    return load.warehouse.read(get_table_spec(table).target)


def fact_orders_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order lines and return the published fact table."""
    return _load_and_read_target(spark, sf_dir, "orders")


def dim_products_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the products, remapping three departments to new ids, and return the published dimension."""
    return _load_and_read_target(spark, sf_dir, "products")


def dim_clients_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the clients, dropping their home area, and return the published dimension."""
    return _load_and_read_target(spark, sf_dir, "clients")


def dim_aisles_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the aisles, adding the new ones, and return the published dimension."""
    return _load_and_read_target(spark, sf_dir, "aisles")


def dim_departments_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the departments, adding the new ones, and return the published dimension."""
    return _load_and_read_target(spark, sf_dir, "departments")


def dim_stores_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stores, which have no rules or declared schema, and return the published dimension."""
    return _load_and_read_target(spark, sf_dir, "stores")
