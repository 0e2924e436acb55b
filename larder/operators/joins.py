"""Skew-aware joins that keep tasks balanced when a few hot keys account for much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.sizing import fits_broadcast, fits_hash_join
from larder.session import get_shuffle_partitions

_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096
_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01

# Without a minimum, every key in a small sample would look hot.
_MIN_SAMPLED_ROWS = 10


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension that has few rows per key.

    A dimension within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled and hot
    keys are salted: their fact rows are spread across many tasks and their dimension rows are replicated to each.
    Detecting hot keys requires a scan of the facts' join keys. If the facts are expensive to compute, pass a
    cheaper DataFrame with the same hot keys as `skewed_like`, such as the facts before an earlier lookup.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    on = list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # A shuffle hash join avoids sorting the facts, but its hash table cannot spill.
        return left.join(
            right.hint("shuffle_hash") if fits_hash_join(dimension) else right,
            join_keys,
            how,
        )

    num_salts = min(
        _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession), _MAX_SALTS
    )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    hot_keys = _find_hot_keys(
        facts if skewed_like is None else skewed_like, key_hash, num_salts
    )
    if not hot_keys:
        return shuffle_join(facts, dimension, on)
    salts_per_key = F.when(key_hash.isin(hot_keys), num_salts).otherwise(1)
    # Salt by input partition ID: it spreads identical rows and is stable across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % salts_per_key)
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return shuffle_join(salted_facts, replicated_dimension, [*on, "_salt"]).drop(
        "_salt"
    )


def join_pair_attributes(
    pairs: DataFrame,
    dimension: DataFrame,
    key_col: str,
    how: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join a dimension to both sides, `a` and `b`, of each pair, adding each attribute column x as x_a and x_b."""
    attribute_cols = [
        name for name in dimension.columns if name not in (*scope, key_col)
    ]
    joined = pairs
    for side in ("a", "b"):
        renamed = dimension.withColumnsRenamed(
            {key_col: side, **{name: f"{name}_{side}" for name in attribute_cols}}
        )
        joined = lookup(joined, renamed, [*scope, side], how, skewed_like=pairs)
    return joined


def _find_hot_keys(df: DataFrame, key_hash: Column, num_salts: int) -> list[int]:
    """Return key hashes with over 1 / `num_salts` of the sampled rows. This affects performance, never results."""
    sample = df.sample(_SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    key_counts = sample.rollup("key").agg(F.count("*").alias("rows"))
    # The rollup's grand total has a null key and sorts first.
    top_counts = key_counts.orderBy(F.desc("rows"), "key").take(
        min(num_salts, _MAX_HOT_KEYS) + 1
    )
    return [
        row.key
        for row in top_counts[1:]
        if row.rows * num_salts > top_counts[0].rows and row.rows >= _MIN_SAMPLED_ROWS
    ]
