"""Business rules that transform each of the shop's source tables into its silver table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.model.warehouse import (
    DIM_AISLES,
    DIM_CLIENTS,
    DIM_DEPARTMENTS,
    DIM_PRODUCTS,
    FACT_ORDERS,
)
from larder.operators import rules
from larder.operators.rules import NullPolicy, Rule
from larder.operators.validation import TableSchema, filter_valid_rows

# Orders before this date are not loaded.
FIRST_ORDER_DAY = date(2021, 2, 1)

# Sentinel value the source uses for an unknown order date.
PLACEHOLDER_DAY = date(1970, 1, 1)

# Go-live date of the daily shop load. Trial runs load this date so that they are reproducible.
FIRST_LOAD_DAY = date(2021, 11, 17)

# Warehouse-only aisles and departments, and the mapping that reassigns products to the new departments.
NEW_AISLES = ((1001, "new_aisle1"), (1002, "new_aisle2"), (1003, "new_aisle3"))
NEW_DEPARTMENTS = (
    (101, "new_department1"),
    (102, "new_department2"),
    (103, "new_department3"),
)
DEPARTMENT_ID_MAPPING = {1: 101, 2: 102, 3: 103}

SHOP_TABLES = ("orders", "clients", "products", "aisles", "departments", "stores")

PRODUCT_ATTRIBUTES = ("product_name", "aisle_id", "department_id")

# Explicit schemas for tables that also arrive as streams or untyped raw CSV files.
ORDER_SCHEMA = "order_id bigint, client_id bigint, product_id bigint, quantity int, order_date date, store_id bigint"
PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, aisle_id bigint, department_id bigint"
)
CLIENT_SCHEMA = "client_id bigint, fullname string"

_CSV_SCHEMAS = {
    "orders": ORDER_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "clients": CLIENT_SCHEMA,
}
CSV_TABLES = tuple(_CSV_SCHEMAS)

_FACT_SOURCE = "orders"
_DIMENSION_PREFIX = "dim_"

add_new_aisles = rules.add_rows(DIM_AISLES.columns, NEW_AISLES)
add_new_departments = rules.add_rows(DIM_DEPARTMENTS.columns, NEW_DEPARTMENTS)
remap_departments = rules.remap_values("department_id", DEPARTMENT_ID_MAPPING)


@dataclass(frozen=True)
class TableSpec:
    """Load specification for a source table. With no rules or declared schema, rows pass through unchanged."""

    name: str
    rules: tuple[Rule, ...] = ()
    declaration: TableSchema | None = None

    @property
    def target(self) -> str:
        """The name of the target warehouse table."""
        return (
            self.declaration.name if self.declaration else _DIMENSION_PREFIX + self.name
        )

    def refine(self, df: DataFrame) -> DataFrame:
        """Apply the rules in order."""
        for rule in self.rules:
            df = rule(df)
        return df

    def published(self, df: DataFrame) -> DataFrame:
        """Return the rows a load would publish, after applying the rules and validating against any declared schema."""
        return (
            filter_valid_rows(self.refine(df), self.declaration)
            if self.declaration
            else self.refine(df)
        )


def get_table_spec(
    table: str, null_policy: NullPolicy = NullPolicy.REQUIRED
) -> TableSpec:
    """Return the load rules and target schema for a source table. `null_policy` applies to order lines."""
    order_rules = (
        rules.keep_since("order_date", FIRST_ORDER_DAY),
        rules.drop_nulls(null_policy, required=FACT_ORDERS.columns),
    )
    specs = (
        TableSpec("aisles", (add_new_aisles,), DIM_AISLES),
        TableSpec("clients", (rules.drop_columns("location_area_id"),), DIM_CLIENTS),
        TableSpec("departments", (add_new_departments,), DIM_DEPARTMENTS),
        TableSpec(_FACT_SOURCE, order_rules, FACT_ORDERS),
        TableSpec("products", (remap_departments,), DIM_PRODUCTS),
    )
    return next((spec for spec in specs if spec.name == table), TableSpec(table))


def get_csv_schema(table: str) -> StructType:
    """Return the declared schema of a table that arrives as raw CSV."""
    return StructType.fromDDL(_CSV_SCHEMAS[table])


def resolve_target_table(source_table: Column) -> Column:
    """Map source table names to warehouse table names: orders to the fact table, all others to dimensions."""
    dimension_table = F.concat(F.lit(_DIMENSION_PREFIX), source_table)
    return F.when(source_table == _FACT_SOURCE, FACT_ORDERS.name).otherwise(
        dimension_table
    )


def filter_valid_order_lines(orders: DataFrame) -> DataFrame:
    """Filter order lines for reporting using the silver rules. Duplicates and returns are retained."""
    return get_table_spec(_FACT_SOURCE).refine(orders)


def select_out_of_stock_reports(history: DataFrame) -> DataFrame:
    """Select (product_id, oos_date) from the feed history, dropping nulls and retaining duplicates."""
    return history.select("product_id", F.col("feed_date").alias("oos_date")).dropna()
