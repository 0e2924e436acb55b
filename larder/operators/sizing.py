"""Size-based heuristics for join strategies and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import get_shuffle_partitions

# Below this on-disk size per core, Spark's default input splits leave cores idle.
_SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20
_SMALL_INPUT_MAX_BYTES = 256 * 2**20

# Up to this on-disk size, sampling for range partitioning costs more time than splitting the write saves.
_UNSPLIT_BYTES = 2 * 2**20

# Data on disk is compressed, so a task's hash table may be about 20 times this size.
_HASHED_BYTES_PER_TASK = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_room(df: DataFrame) -> float:
    """How many times the rows fit into the session's `spark.sql.autoBroadcastJoinThreshold`; negative if it is off."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold / max(estimate_size_bytes(df), 1)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows stay within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return broadcast_room(df) >= 1


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition fits in task memory, assuming no skew."""
    return estimate_size_bytes(df) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )


def is_shuffled(df: DataFrame) -> bool:
    """Return whether the physical plan contains an exchange, in which case row order may change on task retry."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def _get_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    threshold = min(
        _get_parallelism(df) * _SMALL_INPUT_BYTES_PER_CORE, _SMALL_INPUT_MAX_BYTES
    )
    return not df.isStreaming and estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs are not shuffled."""
    return df.repartition(_get_parallelism(df)) if _is_small(df) else df


def rebalance(df: DataFrame) -> DataFrame:
    """Redistribute a potentially skewed DataFrame of any size evenly across partitions."""
    return (
        df.repartition(_get_parallelism(df)) if _is_small(df) else df.hint("rebalance")
    )


def cluster_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by the output partition columns to reduce the number of files written.

    An oversized partition is split across several tasks. Spark only does this automatically for large inputs.
    """
    if not _is_small(df):
        return df.hint("rebalance", *columns)
    if estimate_size_bytes(df) <= _UNSPLIT_BYTES:
        return df.repartition(_get_parallelism(df), *columns)
    # Salting with the input partition ID spreads out duplicate rows and is stable across task retries.
    salted_df = df.withColumn("_salt", F.xxhash64(F.spark_partition_id(), "*"))
    return salted_df.repartitionByRange(_get_parallelism(df), *columns, "_salt").drop(
        "_salt"
    )
