"""Tests for prefix forest nearest-neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from larder.llm.prefix_forest import (
    PrefixForest,
    ForestSettings,
    find_nearest_neighbours,
)
from larder.llm.queries import nearest_vectors
from larder.sources.named_tables import read_table
from tests.llm.corpora import create_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids, k: int) -> float:
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for index, query_id in enumerate(query_ids):
        neighbours, scores = (
            rows[index * k : (index + 1) * k],
            vectors @ vectors[query_id],
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -math.inf
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / len(rows)


def test_recall_across_shards_with_widely_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 30 = 0"), 10, vectors_per_task=1000
    )
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 30), 10) >= 0.9


def test_clustered_vectors_reach_high_recall_with_few_candidates_scored():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((200, 32)).repeat(
        50, axis=0
    ) + 0.3 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(np.arange(10_000), vectors, ForestSettings())
    hits = 0
    for query, strings in zip(
        vectors[::200], forest.query_strings(vectors[::200]), strict=True
    ):
        hits += len(
            set(forest.search(query, strings, 10, own_id=-1)[0])
            & set(np.argsort(-vectors @ query)[:10])
        )
    assert hits >= 0.9 * 500
    assert forest.scored < 0.02 * 50 * 10_000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *[(1, [1.0, 0.0])] * 2,
        (2, [-2.0, 1.0]),
        (3, [0.0, 3.0]),
        (4, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], EMBEDDING_SCHEMA
    ).selectExpr("*", "1 AS part", "2 AS score")
    assert sorted(find_nearest_neighbours(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 0.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_ties_across_shards_are_broken_by_vec_id(spark):
    vector = np.random.default_rng(3).standard_normal(37).tolist()
    vectors_df = create_df(
        spark, [(vec_id, vector) for vec_id in range(500)], EMBEDDING_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 6, vectors_per_task=120
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4, 5, 6]


def test_query_meets_recall_target(spark, sample_tables):
    rows = read_table(spark, sample_tables, "embeddings").sort("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            nearest_vectors(spark, sample_tables),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )
