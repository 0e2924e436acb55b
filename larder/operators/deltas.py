"""Deltas between full snapshots of a table with no primary key.

The table is treated as a multiset: each distinct row (using null-safe equality) has its count in `copies`.
Storing counts instead of duplicates makes a heavily duplicated row as cheap as any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.days import get_adjacent_days


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Convert rows to a multiset, with each distinct row's count in `copies`."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def compute_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two tables, with the signed difference in `delta`."""
    return _sum_net_counts(
        before.withColumn("delta", F.lit(-1)).unionByName(
            after.withColumn("delta", F.lit(1))
        ),
        "delta",
    )


def compute_snapshot_deltas(
    snapshots: DataFrame, snapshot_days: DataFrame
) -> DataFrame:
    """Return the rows whose counts changed in each snapshot `ds` after the first, with the change in `delta`.

    `snapshot_days` lists every `ds`, since a snapshot may be empty. Each row contributes +1 to its own snapshot
    and -1 to the next, so a single aggregation compares all snapshots.
    """
    data_cols = [name for name in snapshots.columns if name != "ds"]
    current_ds = F.when(F.col("previous_ds").isNotNull(), F.col("ds"))
    contributions = F.array(
        F.struct(current_ds.alias("ds"), F.lit(1).alias("delta")),
        F.struct(F.col("next_ds").alias("ds"), F.lit(-1).alias("delta")),
    )
    signed_rows = snapshots.join(get_adjacent_days(snapshot_days), "ds").select(
        F.inline(contributions), *data_cols
    )
    return _sum_net_counts(signed_rows.filter(F.col("ds").isNotNull()), "delta")


def apply_deltas(multiset: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas from any number of days to a multiset."""
    return _sum_net_counts(
        multiset.unionByName(deltas.drop("ds").withColumnRenamed("delta", "copies")),
        "copies",
    )


def multisets_equal(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two multisets are equal."""
    return _sum_net_counts(
        left.unionByName(right.withColumn("copies", -F.col("copies"))), "copies"
    ).isEmpty()


def _sum_net_counts(df: DataFrame, count_col: str) -> DataFrame:
    group_cols = [name for name in df.columns if name != count_col]
    return (
        df.groupBy(group_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) != 0)
    )
