"""Table schemas and the validation that splits rows into valid and rejected sets."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from larder.functions.parsing import parse_as

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class Field:
    """A non-nullable column definition. For strings, `length` is the maximum number of code points."""

    name: str
    data_type: DataType
    length: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A warehouse table schema: ordered columns, a distribution key and, for fact tables, a date column."""

    name: str
    fields: tuple[Field, ...]
    distributed_by: str
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return [field.name for field in self.fields]


def is_rejected(df: DataFrame, schema: TableSchema) -> Column:
    """Return a predicate for rows that violate the schema. It is never null and simple enough for pushdown."""
    return reduce(or_, _build_violation_checks(df, schema).values())


def filter_valid_rows(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the valid rows, projected and cast to the schema's columns and types."""
    valid_df = df.filter(~is_rejected(df, schema))
    return valid_df.select(
        *(_cast_field(df, field).alias(field.name) for field in schema.fields)
    )


def rejected(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the invalid rows as is, with all violations listed in `reject_reason`, e.g. 'id:range|name:null'."""
    checks = _build_violation_checks(df, schema)
    reasons = [F.when(is_violated, reason) for reason, is_violated in checks.items()]
    return df.filter(reduce(or_, checks.values())).withColumn(
        "reject_reason", F.concat_ws("|", *reasons)
    )


def _build_violation_checks(df: DataFrame, schema: TableSchema) -> dict[str, Column]:
    missing_columns = [name for name in schema.columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{schema.name} declares columns that the rows lack: {missing_columns}"
        )
    checks = {}
    for field in schema.fields:
        value = F.col(field.name)
        checks[f"{field.name}:null"] = value.isNull()
        for check_name, is_violated in _build_value_checks(df, field, value).items():
            checks[f"{field.name}:{check_name}"] = value.isNotNull() & is_violated
    return checks


def _build_value_checks(
    df: DataFrame, field: Field, value: Column
) -> dict[str, Column]:
    """Return the length, range and type violation predicates that apply to a field's non-null values."""
    source_type = df.schema[field.name].dataType
    if field.length is not None:
        return {"length": F.length(_cast_field(df, field)) > field.length}
    if source_type == field.data_type:
        return {}
    if source_type == LongType() and field.data_type == IntegerType():
        return {"range": (value < _INT_MIN) | (value > _INT_MAX)}
    cast_value = _cast_field(df, field)
    if isinstance(source_type, NumericType) and isinstance(
        field.data_type, IntegralType
    ):
        return {
            "range": cast_value.isNull(),
            "type": cast_value.isNotNull() & (cast_value != value),
        }
    return {"type": cast_value.isNull()}


def _cast_field(df: DataFrame, field: Field) -> Column:
    if isinstance(df.schema[field.name].dataType, StringType):
        return parse_as(F.col(field.name), field.data_type)
    return F.col(field.name).try_cast(field.data_type)
