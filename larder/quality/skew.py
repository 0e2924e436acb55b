"""Measure key skew in order rows to guide the choice of distribution keys and range partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.named_tables import read_lines, read_table

# A frequent-items sketch with this many counters undercounts any one value by at most 0.05% of the rows.
_MAX_TRACKED_VALUES = 6000

# A quantile sketch of this size has a rank error of at most about 0.1%.
_QUANTILE_SKETCH_SIZE = 4000

_SKETCH_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add the `merger` key for two-stage aggregation, so that no single task has to merge every task's sketch."""
    return df.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)


def compute_key_frequency_histogram(keys_df: DataFrame) -> DataFrame:
    """Group each integer column's values into power-of-two buckets by row count."""
    frequencies = (
        keys_df.unpivot([], None, "key_name", "value")
        .groupBy("key_name", "value")
        .count()
    )
    bucket = F.expr("shiftleft(1L, length(bin(count)) - 1)")
    histogram = frequencies.groupBy("key_name", bucket.alias("size_class")).agg(
        F.count("*").alias("key_count"),
        F.sum("count").alias("line_count"),
        F.max("count").alias("largest"),
    )
    total_lines = F.sum("line_count").over(Window.partitionBy("key_name"))
    return histogram.withColumn("line_share", F.col("line_count") / total_lines)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return every value that accounts for at least the `support` fraction of a column's non-null rows.

    Values that reach 75% of that threshold may also be returned. Each task builds a fixed-size sketch in a
    single pass, and only sketches are shuffled.
    """
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    sketches = (
        _with_merge_group(values)
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.count("*").alias("filled"),
        )
    )
    merged = sketches.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
        F.sum("filled").alias("filled"),
    )
    return (
        merged.select(
            "column_name",
            "filled",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / support)})")),
        )
        .filter(F.col("count") >= 0.75 * support * F.col("filled"))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("row_estimate"),
        )
    )


def compute_balanced_ranges(df: DataFrame, key: str, num_slices: int = 16) -> DataFrame:
    """Split an integer key at approximate quantiles into consecutive ranges with roughly equal row counts.

    The boundaries vary slightly between runs. The counts are exact.
    """
    ids = df.select(key).dropna()
    sketch = F.kll_sketch_agg_bigint(key, _QUANTILE_SKETCH_SIZE).alias("sketch")
    sketches = _with_merge_group(ids).groupBy("merger").agg(sketch)
    quantiles = F.lit([i / num_slices for i in range(1, num_slices + 1)])
    upper_bounds = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE), quantiles
    )
    (bounds,) = sketches.agg(F.when(F.count("*") > 0, upper_bounds)).first()
    slice_no = sum(
        ((F.col(key) > bound).cast("int") for bound in (bounds or [])[:-1]),
        start=F.lit(1),
    )
    all_slices = df.sparkSession.range(1, num_slices + 1, numPartitions=1).selectExpr(
        "int(id) AS slice_no"
    )
    return (
        ids.withColumn("slice_no", slice_no)
        .unionByName(all_slices, allowMissingColumns=True)
        .groupBy("slice_no")
        .agg(
            F.min(key).alias("low_id"),
            F.max(key).alias("high_id"),
            F.count(key).alias("row_count"),
        )
    )


def distribution_key_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the skew of the order fact's distribution key, `client_id`, with that of the other candidates."""
    day_number = F.unix_date("order_date").alias("order_date")
    return compute_key_frequency_histogram(
        read_lines(spark, sf_dir).select(
            "client_id", "product_id", "order_id", day_number
        )
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which clients, products and stores each account for at least 1% of the source order rows."""
    return find_heavy_hitters(
        read_table(spark, sf_dir, "shop_orders"),
        ["client_id", "product_id", "store_id"],
    )


def extract_range_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 16 order id ranges that would balance a parallel extract across 16 connections."""
    return compute_balanced_ranges(read_table(spark, sf_dir, "shop_orders"), "order_id")
