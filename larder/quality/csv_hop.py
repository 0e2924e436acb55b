"""Measure data loss when a table is written to CSV and read back with schema inference."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import FIRST_LOAD_DAY, SHOP_TABLES
from larder.session import run_in_parallel
from larder.sources.shop import ExportSource
from larder.storage.lake import Lake
from larder.storage.snapshots import Snapshot, SnapshotFormat


def measure_csv_round_trip_loss(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Round-trip `df` through CSV and return each column's `source_type`, `inferred_type` and `lost_values`.

    A value is lost if casting back to the source type does not restore it, as with '007' or an empty string.
    """
    snapshot.write(df, SnapshotFormat.CSV)
    inferred_df = snapshot.read_inferred().toDF(*df.columns)

    def unpivot(table_df: DataFrame, sign: int) -> DataFrame:
        values = [
            table_df[field.name].try_cast(field.dataType).cast("string")
            for field in df.schema
        ]
        return table_df.select(
            F.posexplode(F.array(*values)).alias("position", "text"),
            F.lit(sign).alias("sign"),
        )

    deltas = (
        unpivot(df, 1)
        .union(unpivot(inferred_df, -1))
        .groupBy("position", "text")
        .agg(F.sum("sign").alias("left"))
    )
    losses = [
        F.sum(F.when(F.col("position") == position, F.col("left")))
        for position in range(len(df.columns))
    ]
    reports = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(source_type).alias("source_type"),
            F.lit(inferred_type).alias("inferred_type"),
            F.zeroifnull(count).alias("lost_values"),
        )
        for (name, source_type), (_, inferred_type), count in zip(
            df.dtypes, inferred_df.dtypes, losses, strict=True
        )
    ]
    return (
        deltas.filter(F.col("left") > 0)
        .agg(F.array(*reports).alias("columns"))
        .select(F.inline("columns"))
    )


def shop_csv_hop_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the inferred type and lost values of every shop table column after a CSV round trip."""
    source = ExportSource(spark, sf_dir)
    lake = Lake.trial(spark)

    def check_table(table: str) -> DataFrame:
        losses = measure_csv_round_trip_loss(
            source.read(table), lake.bronze(table, FIRST_LOAD_DAY)
        )
        return losses.select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, [partial(check_table, table) for table in SHOP_TABLES]),
    )
