"""Ranking and running aggregates that avoid moving an entire table or group into a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.session import get_shuffle_partitions
from larder.storage.scratch import materialize

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the group limit within each input partition before the
    shuffle, so even a huge group sends its final task only `n` rows per partition.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_preceding_sums(
    df: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each named value's running sum over the preceding rows in its group (0 for the first row)."""
    return _with_preceding_aggregates(
        df,
        order_by,
        values,
        within,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_preceding_maxima(
    df: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each named value's running maximum over the preceding rows in its group (null for the first row)."""
    return _with_preceding_aggregates(df, order_by, values, within, F.max, F.greatest)


def _with_preceding_aggregates(
    df: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    within: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition the rows evenly, compute running aggregates within each partition, and combine them with
    the aggregates of preceding partitions. Only one row per partition and group is ever sorted globally.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # A struct join key is null-safe: unlike its individual fields, it still matches when one of them is null.
    partitioned = partitioned.withColumn("_part", F.struct("_range", *within))

    def build_preceding_window(
        group_cols: Sequence[str], sort_cols: Ordering
    ) -> Window:
        return (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    range_window = build_preceding_window(
        [f"_part.{name}" for name in within], ["_part._range"]
    )
    prefix_aggs = (
        partitioned.groupBy("_part")
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .select(
            "_part", *(agg_fn(name).over(range_window).alias(name) for name in values)
        )
    )
    row_window = build_preceding_window(["_range", *within], order_by)
    running_aggs = {
        name: combine_fn(F.col(name), agg_fn(value).over(row_window))
        for name, value in values.items()
    }
    return (
        lookup(partitioned, prefix_aggs, ["_part"], "inner")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns(running_aggs)
        .drop("_part", "_range")
    )
