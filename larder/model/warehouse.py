"""Table definitions for the warehouse's star schema."""

from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from larder.operators.validation import TableSchema, Field


def _integer_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, IntegerType()) for name in names)


def _string_field(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


DIM_AISLES = TableSchema(
    "dim_aisles",
    (*_integer_fields("aisle_id"), _string_field("aisle", 51)),
    distributed_by="aisle_id",
)

DIM_CLIENTS = TableSchema(
    "dim_clients",
    (*_integer_fields("client_id"), _string_field("fullname", 127)),
    distributed_by="client_id",
)

DIM_DEPARTMENTS = TableSchema(
    "dim_departments",
    (*_integer_fields("department_id"), _string_field("department", 51)),
    distributed_by="department_id",
)

DIM_PRODUCTS = TableSchema(
    "dim_products",
    (
        *_integer_fields("product_id"),
        _string_field("product_name", 127),
        *_integer_fields("aisle_id", "department_id"),
    ),
    distributed_by="product_id",
)

DIM_TIME = TableSchema(
    "dim_time",
    (
        Field("action_date", DateType()),
        *_integer_fields("day_week", "day_month", "day_quarter", "day_year"),
        _string_field("day_name", 16),
        *_integer_fields(
            "week_month", "week_quarter", "week_year", "month_quarter", "month_year"
        ),
        _string_field("month_name", 16),
        *_integer_fields("quarter_year"),
        _string_field("quarter_name", 16),
        *_integer_fields("year"),
    ),
    distributed_by="action_date",
)

FACT_ORDERS = TableSchema(
    "fact_orders",
    (
        Field("order_id", LongType()),
        *_integer_fields("client_id", "product_id", "quantity"),
        Field("order_date", DateType()),
    ),
    distributed_by="client_id",
    dated_by="order_date",
)

FACT_OOS = TableSchema(
    "fact_oos",
    (*_integer_fields("product_id"), Field("oos_date", DateType())),
    distributed_by="product_id",
    dated_by="oos_date",
)

STAR_SCHEMA = (
    DIM_AISLES,
    DIM_CLIENTS,
    DIM_DEPARTMENTS,
    DIM_PRODUCTS,
    DIM_TIME,
    FACT_ORDERS,
    FACT_OOS,
)
