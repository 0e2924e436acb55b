"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located."""

import heapq
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    compute_partition_count,
    hash_partition_id,
    map_parts,
)
from larder.llm.rows import deduplicate_by_key
from larder.operators.joins import lookup
from larder.operators.ordering import with_preceding_sums
from larder.storage.scratch import stored_steps

GROUPS_PER_TASK = 100_000

# A group is heavy if it exceeds 1/N of a task's share of an average shard, where N is this value. This leaves each task
# with groups small enough to balance its shards, and limits the heavy groups to N per shard per task.
_HEAVY_GROUPS_PER_SHARD = 64


def schedule_longest_first(
    sizes: Sequence[int], loads: Sequence[float], first_shard: int = 0
) -> np.ndarray:
    """Assign items to the least loaded shard in descending size order and return each item's shard.

    Items of equal size keep their input order. Ties between shards are broken in cyclic order from `first_shard`.
    """
    num_shards = len(loads)
    heap = [
        (load, (shard - first_shard) % num_shards, shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = np.empty(len(sizes), np.int32)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, tiebreaker, shard = heap[0]
        assignments[index] = shard
        heapq.heapreplace(heap, (load + sizes[index], tiebreaker, shard))
    return assignments


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    carried: Mapping[str, Column] | None = None,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `carried` columns, `shard` and `slot` (consecutive from 0 per shard).

    Documents with the same `group` value, including null, share a shard. The few heavy groups are scheduled together
    first. Light groups are hash-partitioned across tasks, each starting from a proportional share of the heavy groups'
    loads so that all tasks correct the same imbalance. A group larger than the average shard gets a dedicated shard.

    Null or negative sizes are treated as 0. Rows with a null `doc_id` are dropped, the rest are deduplicated by
    `doc_id`, and unreferenced columns are ignored. Ties are broken by group digest, so results are deterministic.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    members = documents.select(
        F.col("doc_id").cast("long"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.coalesce(F.unhex(F.sha2(group.cast("string"), 256)), F.lit(b"")).alias(
            "group"
        ),
        *(column.alias(name) for name, column in (carried or {}).items()),
    )
    with stored_steps(documents.sparkSession) as steps:
        members, doc_count, total_size = deduplicate_by_key(
            steps.store(members), "doc_id", F.col("size")
        )
        groups = steps.store(members.groupBy("group").agg(F.sum("size").alias("size")))

        num_partitions = compute_partition_count(doc_count, groups_per_task)
        is_heavy = F.col("size") > total_size // (
            num_partitions * num_shards * _HEAVY_GROUPS_PER_SHARD
        )
        heavy_size = F.when(is_heavy, F.col("size"))
        light_size = F.when(~is_heavy, F.col("size"))
        heavy_sizes, light_total = groups.agg(
            F.collect_list(heavy_size), F.sum(light_size)
        ).first()
        heavy_loads = np.bincount(
            schedule_longest_first(heavy_sizes, [0] * num_shards),
            heavy_sizes,
            num_shards,
        )

        partitioned = groups.withColumn(
            "part",
            F.when(is_heavy, 0).otherwise(
                1 + hash_partition_id(num_partitions, "group")
            ),
        )
        schedule = partial(_schedule_partition, heavy_loads / (light_total or 1))
        assignments = steps.store(
            map_parts(
                partitioned, 1 + num_partitions, schedule, "group binary, shard int"
            )
        )
        sharded = steps.store(
            lookup(members, assignments, ["group"], "inner").drop("group")
        )
        return with_preceding_sums(
            sharded, ["doc_id"], {"slot": F.lit(1)}, within=["shard"]
        )


def _schedule_partition(
    load_per_light_size: np.ndarray, part: int, batches: Batches
) -> Batches:
    groups = pa.Table.from_batches(batches).sort_by("group")
    sizes = groups["size"].to_pylist()
    loads = load_per_light_size * (sum(sizes) if part else 0)
    assignments = schedule_longest_first(sizes, loads.tolist(), first_shard=part)
    yield from groups.select(["group"]).append_column(
        "shard", pa.array(assignments)
    ).to_batches()
