"""Checksum-based comparison of large tables without a full shuffle.

A digest is the sum of 64-bit row hashes, so it is independent of row order but sensitive to duplicates. The
collision probability for two different sets of rows is about 1 in 2**64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.deltas import compute_deltas

_BUCKETS = 4096


def compare_partitions(
    before: DataFrame, after: DataFrame, partition_col: str
) -> DataFrame:
    """Return `rows_before`, `rows_after` and a `differ` flag for each value of `partition_col`, such as a date."""
    row_hash = _row_hash(after).cast("decimal(28)")

    def compute_digests(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(partition_col).agg(
            F.count("*").alias(f"rows_{side}"), F.sum(row_hash).alias(f"digest_{side}")
        )

    digests = compute_digests(
        before.to(after.schema.toNullable()), "before"
    ).unionByName(compute_digests(after, "after"), allowMissingColumns=True)
    return digests.groupBy(partition_col).agg(
        F.zeroifnull(F.sum("rows_before")).alias("rows_before"),
        F.zeroifnull(F.sum("rows_after")).alias("rows_after"),
        (~F.max("digest_before").eqNullSafe(F.max("digest_after"))).alias("differ"),
    )


def diff_rows(before: DataFrame, after: DataFrame) -> tuple[int, int, DataFrame]:
    """Return both tables' row counts and the rows whose occurrence counts differ, each with its `delta`.

    Rows are bucketed by hash, and only buckets with mismatched digests are shuffled.
    """
    bucket = F.pmod(_row_hash(before), _BUCKETS)
    bucketed_dfs = [
        df.to(before.schema.toNullable()).withColumn("_bucket", bucket)
        for df in (before, after)
    ]
    count_aggs = [F.zeroifnull(F.sum(name)) for name in ("rows_before", "rows_after")]
    mismatch_agg = F.collect_list(F.when(F.col("differ"), F.col("_bucket")))
    rows_before, rows_after, changed_buckets = (
        compare_partitions(*bucketed_dfs, "_bucket")
        .agg(*count_aggs, mismatch_agg)
        .first()
    )
    candidate_dfs = (
        df.filter(F.col("_bucket").isin(changed_buckets)).drop("_bucket")
        for df in bucketed_dfs
    )
    return rows_before, rows_after, compute_deltas(*candidate_dfs)


def _row_hash(df: DataFrame) -> Column:
    # Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return F.xxhash64(
        *(expr for name in df.columns for expr in (F.isnull(name), F.col(name)))
    )
