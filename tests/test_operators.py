"""Tests for the generic operators, checked against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from larder.operators.day_masks import build_month_bitmasks, build_trailing_bitmasks
from larder.operators.digests import compare_partitions
from larder.operators.graphs import DAMPING_FACTOR, connected_components, page_rank
from larder.operators.itemsets import Baskets, find_frequent_itemsets
from larder.operators.joins import lookup
from larder.operators.ordering import with_preceding_maxima, with_preceding_sums
from larder.operators.rollups import rollup_totals
from larder.operators.versions import (
    join_as_of,
    merge_snapshot,
    compute_snapshot_changes,
    build_version_history,
)
from tests.comparing import to_multiset, get_physical_plan
from tests.odd_tables import EDGE_CASE_IDS

DAYS = [date(2021, 3, 1) + timedelta(days=7 * week) for week in range(5)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 3 == 1, F.col("id") % 50
    )
    facts_df = spark.range(6000, numPartitions=8).select(
        join_key.alias("key"), (F.col("id") % 2).alias("n")
    )
    dimension_df = spark.createDataFrame(
        [(1, "hot"), (1, "again"), (4, "cold"), (None, "null")], "key int, name string"
    )
    assert to_multiset(lookup(facts_df, dimension_df, ["key"], how)) == to_multiset(
        facts_df.join(dimension_df, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(
    spark, without_broadcasts, session_settings
):
    # AQE would otherwise coalesce this small dataset into one partition, regardless of the join keys.
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    joined_df = lookup(
        spark.range(90_000, numPartitions=32).select(join_key.alias("id")),
        spark.range(90_000),
        ["id"],
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    hot_rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.id == 0
    )
    assert (
        sum(hot_rows_per_partition.values()) == 30_000
        and max(hot_rows_per_partition.values()) < 10_000
    )


def test_lookup_detects_hot_keys_without_evaluating_expensive_facts(
    spark, without_broadcasts
):
    keys_df = spark.range(9000).select((F.col("id") % 3).alias("id"))
    expensive_df = keys_df.filter(F.raise_error("computed").isNull())
    assert "_salt" in get_physical_plan(
        lookup(expensive_df, spark.range(3), ["id"], skewed_like=keys_df)
    )


def test_lookup_skips_salting_for_uniform_keys_and_sort_merges_large_dimension(
    spark, without_broadcasts
):
    facts_df = spark.range(200_000)
    small_dimension_plan, large_dimension_plan = (
        get_physical_plan(lookup(facts_df, spark.range(size), ["id"]))
        for size in (10**5, 10**11)
    )
    assert "_salt" not in small_dimension_plan + large_dimension_plan
    assert (
        "ShuffledHashJoin" in small_dimension_plan
        and "SortMergeJoin" in large_dimension_plan
    )


def test_running_aggregates_span_partition_boundaries(spark):
    rng = random.Random(4)
    groups = ["big"] * 8 + ["small", None]
    rows = [
        (rng.choice(groups), position, rng.choice([None, -5, 1, 9, position]))
        for position in range(900)
    ]
    expected, preceding_values = [], defaultdict(list)
    for group, position, value in rows:
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding_values[group]),
                max(preceding_values[group], default=None),
            )
        )
        preceding_values[group] += [] if value is None else [value]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place int, value int"
    )
    summed_df = with_preceding_sums(
        df, ["place"], {"total": F.col("value")}, within=["name"]
    )
    assert to_multiset(
        with_preceding_maxima(
            summed_df, ["place"], {"most": F.col("value")}, within=["name"]
        )
    ) == to_multiset(expected)


def test_rollup_totals_match_builtin_rollup(spark):
    rng = random.Random(5)
    ids = [None, *range(-70, 70), *EDGE_CASE_IDS]
    rows = [
        (
            rng.choice([1, 2, None]),
            rng.choice("xy"),
            rng.choice(ids),
            rng.choice(ids),
            n,
        )
        for n in range(800)
    ]
    df = spark.createDataFrame(rows, "a int, b string, one bigint, other bigint, n int")
    totals_df = rollup_totals(
        df, ["a", "b"], {"total": F.col("n")}, {"ones": "one", "others": "other"}
    )
    expected_df = df.rollup("a", "b").agg(
        2 - F.bit_count(F.grouping_id()),
        F.sum("n"),
        F.count_distinct("one"),
        F.count_distinct("other"),
    )
    assert to_multiset(
        totals_df.select("a", "b", "depth", "total", "ones", "others")
    ) == to_multiset(expected_df)


def test_compare_partitions_detects_changes_and_ignores_row_order(spark):
    unchanged_day, swapped_day, duplicate_day, removed_day, added_day = DAYS
    before = [
        (unchanged_day, 1, 2),
        (unchanged_day, 3, 4),
        (swapped_day, 1, None),
        (duplicate_day, 1, 1),
        (duplicate_day, 1, 1),
        (removed_day, 1, 1),
    ]
    after = [
        (unchanged_day, 3, 4),
        (unchanged_day, 1, 2),
        (swapped_day, None, 1),
        (duplicate_day, 2, 2),
        (duplicate_day, 2, 2),
        (added_day, 1, 1),
    ]
    dfs = (
        spark.createDataFrame(rows, "day date, a int, b int")
        for rows in (before, after)
    )
    assert to_multiset(compare_partitions(*dfs, "day")) == to_multiset(
        [
            (unchanged_day, 2, 2, False),
            (swapped_day, 1, 1, True),
            (duplicate_day, 2, 2, True),
            (removed_day, 1, 0, True),
            (added_day, 0, 1, True),
        ]
    )


def test_trailing_bitmasks_span_month_boundaries(spark):
    rng = random.Random(6)
    calendar = [date(2019, 12, 20) + timedelta(days=offset) for offset in range(130)]
    days = {day for day in calendar[:90] if rng.random() < 0.5}
    df = spark.createDataFrame(
        [(1, day) for day in [*days, *days]], "key int, day date"
    )
    expected_masks = {
        day: sum(2 ** (7 - lag) for lag in range(8) if day - timedelta(lag) in days)
        for day in calendar
    }
    actual_df = build_trailing_bitmasks(
        build_month_bitmasks(df, "key", "day", 7), "key", 7
    )
    assert to_multiset(actual_df) == to_multiset(
        (1, day, mask) for day, mask in expected_masks.items() if mask
    )


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, a few large overlapping baskets, and one containing every item."""
    rng = random.Random(8)
    small_baskets = [
        rng.choices(range(-2, 25), k=rng.randint(1, 5)) for _ in range(150)
    ]
    return [
        *small_baskets,
        *(rng.sample(range(-2, 60), 14) for _ in range(9)),
        [*range(-2, 300)],
        [3] * 40,
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


@pytest.mark.parametrize("least", [1, 3])
def test_pair_counts_are_exact_for_all_basket_sizes(spark, baskets, least):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    packed_baskets = Baskets.pack(create_basket_items_df(spark, baskets), limit=6)
    assert packed_baskets.count() == len(baskets)
    assert to_multiset(packed_baskets.item_counts()) == to_multiset(
        Counter(item for basket in baskets for item in set(basket)).items()
    )
    assert to_multiset(packed_baskets.frequent_pairs(least)) == to_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= least
    )


def test_finds_frequent_itemsets_of_all_sizes(spark, baskets):
    basket_sets = [set(basket) for basket in [*baskets, *[[1, 2, 10, 20]] * 3]]
    expected, current_itemsets = {}, [(item,) for item in set().union(*basket_sets)]
    while current_itemsets:
        candidate_counts = Counter(
            (*itemset, item)
            for itemset in current_itemsets
            for basket in basket_sets
            if basket >= set(itemset)
            for item in basket
        )
        current_itemsets = [
            itemset
            for itemset, count in candidate_counts.items()
            if count >= 4 and itemset[-1] > itemset[-2]
        ]
        expected |= {itemset: candidate_counts[itemset] for itemset in current_itemsets}
    assert max(map(len, expected)) >= 4
    actual_df = find_frequent_itemsets(
        create_basket_items_df(spark, basket_sets), 4, limit=6
    )
    assert to_multiset(actual_df) == to_multiset(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in expected.items()
    )


def test_connected_components_on_chain_star_and_pair(spark):
    chain = random.Random(9).sample(range(1000, 9000), 300)
    components = [chain, [*range(200)], [-(2**63), 2**63 - 1]]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((100, leaf) for leaf in range(200) if leaf != 100),
        components[2],
    ]
    actual_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_page_rank_applies_broadcast_threshold_across_all_iterations(
    spark, session_settings, monkeypatch
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    ring_edges_df = spark.range(2000).selectExpr(
        "id AS a", "(id + 1) % 2000 AS b", "1 AS weight"
    )
    monkeypatch.setattr("larder.operators.graphs.materialize", lambda df: df)
    assert "ShuffledHashJoin" not in get_physical_plan(page_rank(ring_edges_df, 1))
    ranks_df = page_rank(ring_edges_df, 5)
    assert get_physical_plan(ranks_df).count(") ShuffledHashJoin") == 5
    assert [row.score for row in ranks_df.collect()] == pytest.approx([1 / 2000] * 2000)


def test_page_rank_is_correct_when_high_degree_node_is_split(spark, without_broadcasts):
    edges = [*((0, leaf, leaf) for leaf in range(1, 30)), (1, 2, 5), (40, 41, 1)]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        score_per_weight = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        contributions = {
            node: sum(
                score_per_weight[neighbour] * weight
                for neighbour, weight in weights[node].items()
            )
            for node in weights
        }
        scores = {
            node: (1 - DAMPING_FACTOR) / len(weights) + DAMPING_FACTOR * contribution
            for node, contribution in contributions.items()
        }
    actual_rows = page_rank(
        spark.createDataFrame(edges, "a int, b int, weight int"), 6, edges_per_key=4
    ).collect()
    assert {row.node: row.score for row in actual_rows} == pytest.approx(scores)
    assert {row.node: row.neighbours for row in actual_rows} == {
        node: len(neighbours) for node, neighbours in weights.items()
    }


@pytest.fixture
def snapshots(spark):
    """Return snapshots where key 1's name becomes null, then the key is deleted and reinserted. Key 2 never changes."""
    rows = [
        (1, "a", DAYS[0]),
        (1, None, DAYS[1]),
        (1, None, DAYS[1]),
        (1, None, DAYS[2]),
        (1, None, DAYS[4]),
    ]
    return spark.createDataFrame(
        [*rows, *((2, "b", day) for day in DAYS)], "key int, name string, ds date"
    )


def test_snapshot_changes_capture_inserts_updates_and_deletes(snapshots):
    assert to_multiset(
        compute_snapshot_changes(snapshots, "key", ["name"])
    ) == to_multiset(
        [
            (DAYS[1], 1, "update", "name", None),
            (DAYS[3], 1, "delete", None, None),
            (DAYS[4], 1, "insert", None, None),
        ]
    )


def test_version_is_closed_when_key_is_missing_from_snapshot(snapshots):
    assert to_multiset(
        build_version_history(snapshots, "key", ["name"])
    ) == to_multiset(
        [
            (1, 1, "a", DAYS[0], DAYS[1], False),
            (1, 2, None, DAYS[1], DAYS[3], False),
            (1, 3, None, DAYS[4], None, True),
            (2, 1, "b", DAYS[0], None, True),
        ]
    )


def test_join_as_of_uses_snapshot_effective_on_fact_date(spark, snapshots):
    expected = [
        (1, DAYS[0] - timedelta(1), None, False, None),
        (1, DAYS[1] - timedelta(1), DAYS[0], True, "a"),
        (1, DAYS[1], DAYS[1], True, None),
        (1, DAYS[3], DAYS[3], False, None),
        (2, date(2030, 1, 1), DAYS[4], True, "b"),
        (2, None, None, False, None),
    ]
    facts_df = spark.createDataFrame([row[:2] for row in expected], "key int, day date")
    assert to_multiset(
        join_as_of(facts_df, "day", snapshots, "key", ["name"])
    ) == to_multiset(expected)


def test_merge_snapshot_soft_deletes_key_once_and_reinserts_it(spark):
    target_df = spark.createDataFrame(
        [], "key int, name string, merge_action string, updated_on date"
    )
    steps = [
        (DAYS[0], [(1, None)], (None, "insert", DAYS[0])),
        (DAYS[1], [(1, "a")], ("a", "update", DAYS[1])),
        (DAYS[1], [(1, "a")], ("a", "update", DAYS[1])),
        (DAYS[2], [], ("a", "delete", DAYS[2])),
        (DAYS[3], [], ("a", "delete", DAYS[2])),
        (DAYS[4], [(1, "a")], ("a", "insert", DAYS[4])),
    ]
    for day, source_rows, expected in steps:
        merged_df = merge_snapshot(
            target_df,
            spark.createDataFrame(source_rows, "key int, name string"),
            "key",
            ["name"],
            day,
        )
        assert to_multiset(merged_df) == to_multiset([(1, *expected)])
        target_df = spark.createDataFrame([(1, *expected)], target_df.schema)
