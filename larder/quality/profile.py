"""Exact column profiles of whole tables."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from larder.sources.named_tables import read_table

PROFILED_TABLES = ("shop_orders", "shop_clients", "shop_products")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, min, max and mode (the smallest value on a tie).

    All columns share one scan and one large shuffle. Values are unpivoted into one slot column per data type,
    so comparisons use the native type's ordering and only the results are cast to string.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    slots = {data_type: f"slot_{index}" for index, data_type in enumerate(data_types)}

    def build_cell(position: int, field: StructField) -> Column:
        values = (
            (
                F.col(field.name)
                if data_type == field.dataType
                else F.lit(None).cast(data_type)
            ).alias(slot)
            for data_type, slot in slots.items()
        )
        return F.struct(F.lit(position).alias("position"), *values)

    cells = df.select(
        F.inline(
            F.array(
                *(build_cell(*indexed_field) for indexed_field in enumerate(df.schema))
            )
        )
    )
    all_columns = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    value_counts = (
        cells.groupBy(cells.columns)
        .count()
        .unionByName(all_columns, allowMissingColumns=True)
    )

    def coalesce_as_string(get_value: Callable[[str], Column]) -> Column:
        return F.coalesce(*(get_value(slot).cast("string") for slot in slots.values()))

    is_not_null = reduce(or_, (F.col(slot).isNotNull() for slot in slots.values()))
    mode = F.min(F.when(is_not_null, F.struct(-F.col("count"), *slots.values())))
    max_length = (
        F.max(F.length(slots[StringType()]))
        if StringType() in slots
        else F.lit(None).cast("int")
    )
    profiles = value_counts.groupBy("position").agg(
        F.get(F.lit(df.columns), "position").alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        coalesce_as_string(F.min).alias("min_value"),
        coalesce_as_string(F.max).alias("max_value"),
        coalesce_as_string(mode.getField).alias("top_value"),
        F.max(F.when(is_not_null, F.col("count")).otherwise(0)).alias("top_count"),
        max_length.alias("max_length"),
    )
    return profiles.drop("position")


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the large source tables."""
    profiles = (
        profile_columns(read_table(spark, sf_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)
