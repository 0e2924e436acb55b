"""Load rules. Each function returns a DataFrame transformation, so a table's rules are a plain list."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from enum import StrEnum
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.functions.parsing import parse_day
from larder.operators.joins import lookup

Rule = Callable[[DataFrame], DataFrame]


class NullPolicy(StrEnum):
    """When to drop a row with nulls: never, if a required column is null, or if any column is null."""

    KEEP = "keep"
    REQUIRED = "required"
    ANY = "any"

    def keeps(self, columns: Sequence[str], required: Sequence[str]) -> Column:
        """Return a predicate that is true for rows that satisfy this policy."""
        checked_columns = {
            NullPolicy.KEEP: (),
            NullPolicy.REQUIRED: required,
            NullPolicy.ANY: columns,
        }[self]
        return reduce(
            and_, (F.col(name).isNotNull() for name in checked_columns), F.lit(True)
        )


def drop_nulls(policy: NullPolicy, required: Sequence[str] = ()) -> Rule:
    """Drop rows that violate the null policy."""
    return lambda df: df.filter(policy.keeps(df.columns, required))


def drop_columns(*names: str) -> Rule:
    """Drop the given columns, ignoring any that do not exist."""
    return lambda df: df.drop(*names)


def keep_since(column: str, start_date: date) -> Rule:
    """Keep rows dated on or after `start_date`. Rows with a null or unparseable date are dropped."""

    def apply(df: DataFrame) -> DataFrame:
        is_string = isinstance(df.schema[column].dataType, StringType)
        return df.filter(
            (parse_day(F.col(column)) if is_string else F.col(column))
            >= F.lit(start_date)
        )

    return apply


def remap_values(column: str, mapping: Mapping[object, object]) -> Rule:
    """Replace column values using a small mapping. Replacements do not chain: {1: 2, 2: 3} maps 1 to 2, not 3."""

    def apply(df: DataFrame) -> DataFrame:
        data_type = df.schema[column].dataType
        pairs = [
            F.lit(value).cast(data_type)
            for value in chain.from_iterable(mapping.items())
        ]
        return df.withColumn(
            column, F.coalesce(F.try_element_at(F.create_map(pairs), column), column)
        )

    return apply if mapping else lambda df: df


def remap_keys(column: str, mapping_df: DataFrame) -> Rule:
    """Replace column values using an (old_key, new_key) lookup table of any size. `old_key` must be unique."""

    def apply(df: DataFrame) -> DataFrame:
        lookup_df = mapping_df.select(
            F.col("old_key").alias(column), F.col("new_key").alias("_new_key")
        )
        joined_df = lookup(df, lookup_df, [column])
        return joined_df.withColumn(column, F.coalesce("_new_key", column)).select(
            df.columns
        )

    return apply


def add_rows(columns: Sequence[str], values: Sequence[tuple]) -> Rule:
    """Append literal rows, matching columns by name and casting to the table's types. Duplicates are kept."""

    def apply(df: DataFrame) -> DataFrame:
        if sorted(df.columns) != sorted(columns):
            raise ValueError(
                f"rows of {list(columns)} cannot be added to a table of {df.columns}"
            )

        def to_typed_struct(row: tuple) -> Column:
            fields = zip(columns, row, strict=True)
            return F.struct(
                *(
                    F.lit(value).cast(df.schema[name].dataType).alias(name)
                    for name, value in fields
                )
            )

        single_row_df = df.sparkSession.range(1, numPartitions=1)
        return df.unionByName(
            single_row_df.select(F.inline(F.array(*map(to_typed_struct, values))))
        )

    return apply
