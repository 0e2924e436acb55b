"""Rollups with exact, bitmap-based distinct counts.

With multiple distinct counts, Spark's built-in `rollup` replicates every row for each level and count before
aggregating. Here IDs are packed into 64-bit bitmap words and aggregated at the finest level first. This leaves at
most one row per word and group, however frequent its IDs, so all coarser levels can be computed word by word.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_totals(
    df: DataFrame,
    levels: Sequence[str],
    sums: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute the named `sums` and distinct counts of the integer `distinct_cols` for each prefix of `levels`.

    `depth` is the number of levels a row is grouped by; the remaining levels are null. Empty input yields no rows.
    """

    def encode_bitmap(counter_index: int, id_col: str) -> Column:
        bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.col(id_col).bitwiseAND(63).cast("int"),
        )
        word_index = F.shiftright(F.col(id_col).cast("bigint"), 6)
        # Attach the measures to the first counter only, so that each row is summed once.
        measures = (
            F.when(F.lit(counter_index == 0), measure).alias(name)
            for name, measure in sums.items()
        )
        return F.struct(
            F.lit(counter_index).alias("counter"),
            word_index.alias("word"),
            bit.alias("bits"),
            *measures
        )

    bitmaps = df.select(
        *levels,
        F.inline(
            F.array(
                *(encode_bitmap(*pair) for pair in enumerate(distinct_cols.values()))
            )
        )
    )
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    count_aggs = [
        F.zeroifnull(
            F.sum(F.when(F.col("counter") == counter_index, F.bit_count("bits")))
        ).alias(name)
        for counter_index, name in enumerate(distinct_cols)
    ]
    word_keys = ["counter", "word"]
    merge_aggs = [F.bit_or("bits").alias("bits"), *sum_aggs]
    finest_level = bitmaps.groupBy(*levels, *word_keys).agg(*merge_aggs)
    return (
        finest_level.repartition(*word_keys)
        .withColumn("depth", F.explode(F.lit(list(range(len(levels) + 1)))))
        .withColumns(
            {
                name: F.when(F.col("depth") > index, F.col(name))
                for index, name in enumerate(levels)
            }
        )
        .groupBy("depth", *levels, *word_keys)
        .agg(*merge_aggs)
        .groupBy("depth", *levels)
        .agg(*sum_aggs, *count_aggs)
    )
