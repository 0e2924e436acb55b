"""Algorithms on undirected graphs, represented as edge lists with one (a, b) row per edge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup, join_pair_attributes
from larder.operators.sizing import broadcast_room, fits_hash_join
from larder.storage.scratch import (
    cached,
    materialize,
    materialize_and_count,
    stored_steps,
)

DAMPING_FACTOR = 0.85

_ITERATIONS_PER_PLAN = 5
_EDGES_PER_TASK_KEY = 100_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed (node, neighbour) rows, preserving its other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("*", F.inline(F.array(*directions))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with its component's minimum node ID (`component`) and `size`.

    Uses randomized contraction: in each round, every node picks as its leader the node with the lowest hash among
    itself and its neighbours, and the graph contracts to the edges between leaders. Each round removes a constant
    fraction of the nodes, regardless of graph diameter. See Bögeholz, Brand and Todor (ICDE 2020).
    """
    with stored_steps(edges.sparkSession) as steps:
        leaders_by_round = []
        while True:
            leaders = steps.store(_select_leaders(edges, seed=len(leaders_by_round)))
            leaders_by_round.append(leaders)
            edges, edge_count = steps.store_counted(_contract_edges(edges, leaders))
            if not edge_count:
                break

        labels = leaders_by_round.pop()
        for leaders in reversed(leaders_by_round):
            labelled_nodes = lookup(leaders, labels.toDF("leader", "label"), ["leader"])
            labels = steps.store(
                labelled_nodes.select(
                    "node", F.coalesce("label", "leader").alias("leader")
                )
            )
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(
            lookup(labels, components, ["leader"], "inner").drop("leader")
        )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    candidate = F.when(
        hash_node("neighbour") < hash_node("node"), F.col("neighbour")
    ).otherwise(F.col("node"))
    leader = F.min_by(candidate, hash_node(candidate))
    if seed % 2:
        # A leaf picks its only neighbour, so a star contracts quickly. An isolated pair merges in the next round.
        leader = F.when(
            F.min("neighbour") == F.max("neighbour"), F.min("neighbour")
        ).otherwise(leader)
    return _symmetrize_edges(edges).groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    cross_edges = join_pair_attributes(edges, leaders, "node", "inner").filter(
        F.col("leader_a") != F.col("leader_b")
    )
    endpoints = ("leader_a", "leader_b")
    return cross_edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def page_rank(
    edges: DataFrame, iterations: int, edges_per_key: int = _EDGES_PER_TASK_KEY
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and PageRank `score`, weighting edges by `weight`.

    Edges are partitioned once, and only scores are exchanged in each iteration. Scores are broadcast if their total
    size across all iterations fits the broadcast threshold, since each broadcast is collected on the driver;
    otherwise they are shuffled. A high-degree node's edges are salted, and its score is replicated for each salt.
    """
    directed_edges = _symmetrize_edges(edges)
    nodes, node_count = materialize_and_count(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(node_count, 1)
    num_salts = F.ceil(F.col("neighbours") / edges_per_key)
    transitions = lookup(directed_edges, nodes, ["node"], "inner").select(
        "node",
        F.pmod(F.xxhash64("neighbour"), num_salts).alias("part"),
        "neighbour",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    # With broadcast scores, partitioning edges by destination avoids any further shuffle.
    can_broadcast = broadcast_room(nodes) >= iterations
    partitioned_edges = (
        transitions.repartition("neighbour")
        if can_broadcast
        else transitions.repartition("node", "part")
    )
    # A hash table cannot spill, so fall back to a sort-merge join when the scores do not fit.
    join_hint = (
        "broadcast"
        if can_broadcast
        else "shuffle_hash" if fits_hash_join(nodes) else "merge"
    )

    scores = nodes.select("node", "neighbours", F.lit(uniform_score).alias("score"))
    with cached(partitioned_edges):
        for iteration in range(1, iterations + 1):
            salted_scores = scores.select(
                "node",
                "score",
                F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("part"),
            )
            contributions = partitioned_edges.join(
                salted_scores.hint(join_hint), ["node", "part"]
            )
            score = (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * F.sum(
                F.col("score") * F.col("share")
            )
            scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
                F.count("*").alias("neighbours"), score.alias("score")
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores
