"""Tests for shard assignment against the optimal load balance."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm.queries import balanced_shards
from larder.llm.sharding import assign_shards, schedule_longest_first
from larder.sources.named_tables import read_table
from tests.comparing import to_multiset
from tests.llm.corpora import create_df


def get_validated_shard_loads(rows, group_by_doc_id: dict) -> list[int]:
    """Assert that slots are contiguous and no group spans shards, then return the shard loads in ascending order."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_by_doc_id[row.doc_id]].add(row.shard)
    assert sorted(row.doc_id for row in rows) == sorted(group_by_doc_id)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(loads.values())


@settings(database=None, deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_schedule_satisfies_grahams_bound(sizes):
    optimal_makespan = min(
        np.bincount(assignment, sizes).max()
        for assignment in product(range(3), repeat=len(sizes))
    )
    assert (
        9 * np.bincount(schedule_longest_first(sizes, [0, 0, 0]), sizes).max()
        <= 11 * optimal_makespan
    )


def test_tasks_balance_remaining_load_around_skewed_groups(spark, without_broadcasts):
    rng = random.Random(1)
    group_by_doc_id = {
        key: "hot" if key % 3 == 0 else "warm" if key % 20 == 1 else str(key)
        for key in range(6000)
    }
    rows = [(key, rng.randint(1, 100), group) for key, group in group_by_doc_id.items()]
    documents_df = create_df(spark, rows, "doc_id long, weight int, site string")

    def collect_assignments(df):
        return assign_shards(
            df, 8, F.col("weight"), F.col("site"), groups_per_task=1000
        ).collect()

    assignments = collect_assignments(documents_df)
    *other_loads, hot_load = get_validated_shard_loads(assignments, group_by_doc_id)
    assert hot_load == sum(size for _, size, group in rows if group == "hot")
    assert other_loads[-1] - other_loads[0] <= 20
    assert to_multiset(collect_assignments(documents_df.repartition(5))) == to_multiset(
        assignments
    )


def test_balances_groups_larger_than_per_task_shard_quota(spark):
    documents_df = spark.range(64_000).selectExpr(
        "id AS doc_id", "IF(id < 400, 1000, 2) AS weight"
    )
    assignments = assign_shards(
        documents_df, 8, F.col("weight"), F.col("doc_id"), groups_per_task=800
    ).collect()
    loads = get_validated_shard_loads(assignments, {key: key for key in range(64_000)})
    assert len(loads) == 8 and loads[-1] - loads[0] < loads[0] / 1000


def test_handles_edge_case_documents(odd_documents, odd_rows, no_documents):
    rows = assign_shards(
        odd_documents, 4, F.octet_length("text"), F.col("text")
    ).collect()
    loads = get_validated_shard_loads(rows, {row[0]: row[1] for row in odd_rows})
    assert len(loads) == 4 and sum(loads) == sum(
        len((row[1] or "").encode()) for row in odd_rows
    )
    assert assign_shards(no_documents, 4, F.lit(1), F.col("text")).collect() == []


def test_query_balances_shards_by_byte_size(spark, sample_tables):
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    rows = balanced_shards(spark, sample_tables).collect()
    assert all(row.size == len(texts[row.doc_id].encode()) + 1 for row in rows)
    loads = get_validated_shard_loads(rows, texts)
    assert len(loads) == 8 and loads[-1] < 1.001 * loads[0]
