"""Approximate maximum inner product search using an LSH forest (Bawa et al., WWW 2005).

Each tree hashes a vector to a long bit string, one bit per random hyperplane, and is stored as a sorted array of those
hashes. A query starts at its longest matching prefix. The prefix is then shortened in all trees together, one bit
at a time, and each shorter prefix adds candidates, which are scored exactly.

The search stops once a vector as near as the current k-th best would have been found with the target probability
(Aumueller et al., ESA 2019). Recall therefore holds on any data; the number of vectors scored depends on its clustering.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    compute_partition_count,
    hash_partition_id,
    concat_ranges,
    search_in_blocks,
)
from larder.llm.rows import UniqueRows, deduplicate_by_key
from larder.operators.ordering import top_n_per_group

VECTORS_PER_TASK = 32_768

_COMPONENTS_PER_TASK = 2**22
_HASH_BITS = 48


@dataclass(frozen=True)
class ForestSettings:
    """`recall` is the minimum probability of finding each true neighbour. More `trees` mean fewer candidates."""

    recall: float = 0.92
    trees: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.recall <= 1 and 0 < self.trees < 2 ** (63 - _HASH_BITS)):
            raise ValueError(
                f"no forest has a recall of {self.recall} with {self.trees} trees"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. Vectors are hash-partitioned into shards, each with its own forest, and
    queried in blocks. A query never matches its own ID. Scores are summed in double precision in component order,
    and ties go to the smaller `vec_id`.

    Vectors that are null, empty or zero, or have a null or non-finite component, are excluded. Only vectors of the
    same dimension are compared. Rows without `vec_id` are dropped, the rest are deduplicated by `vec_id`, and other
    columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def count_partitions(valid_rows: UniqueRows, min_partitions: int = 1) -> int:
        return compute_partition_count(
            valid_rows.count,
            vectors_per_task,
            compute_partition_count(
                valid_rows.size, _COMPONENTS_PER_TASK, min_partitions
            ),
        )

    valid_vectors = _select_valid_vectors(vectors)
    valid_queries = _select_valid_vectors(queries)
    num_shards = count_partitions(valid_vectors)
    num_blocks = count_partitions(
        valid_queries,
        compute_partition_count(
            vectors.sparkSession.sparkContext.defaultParallelism, num_shards
        ),
    )
    candidates = search_in_blocks(
        valid_queries.rows.withColumn("part", hash_partition_id(num_blocks, "vec_id")),
        num_blocks,
        valid_vectors.rows.withColumn("part", hash_partition_id(num_shards, "vec_id")),
        num_shards,
        partial(_search_shard, k, settings),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class PrefixForest:
    """LSH forest over one shard's vectors. All trees share one sorted array of hashes, each prefixed by its tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        # Add a component that gives all vectors the same norm, so a larger inner product means a smaller angle.
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self.radius, np.sqrt(1 - (norms / self.radius) ** 2)]
        ).astype(np.float32)
        shape = (settings.trees, unit_vectors.shape[1], _HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )

        hashes = self._strings(unit_vectors)
        vector_indices = np.empty((settings.trees, len(ids)), np.int32)
        for tree in range(settings.trees):
            vector_indices[tree] = np.argsort(hashes[tree])
            hashes[tree] = hashes[tree, vector_indices[tree]]
        self.strings = hashes.ravel()
        self.members = vector_indices.ravel()
        self.scored = 0

    def query_strings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash in every tree."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self._strings(
            np.pad(unit_queries, [(0, 0), (0, 1)]).astype(np.float32)
        ).T

    def search(
        self, query: np.ndarray, query_hashes: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` vectors found, excluding `own_id`."""
        unvisited = self.ids != own_id
        top_k, scores = np.empty(0, np.int64), np.empty(0)
        lows = highs = np.searchsorted(self.strings, query_hashes)
        depth = _HASH_BITS + 1
        while depth > 0:
            depth = min(depth - 1, self._longest_prefix(query_hashes, lows, highs))
            span = 1 << (_HASH_BITS - depth)
            prefixes = query_hashes & -span
            starts = np.searchsorted(self.strings, prefixes)
            stops = np.searchsorted(self.strings, prefixes + span)
            matched = np.zeros(len(unvisited), bool)
            matched[
                self.members[
                    concat_ranges(
                        np.append(starts, highs),
                        np.append(lows - starts, stops - highs),
                    )
                ]
            ] = True
            lows = starts
            highs = stops
            candidates = np.flatnonzero(matched & unvisited)
            unvisited[candidates] = False
            self.scored += len(candidates)

            top_k, scores = self._best(np.append(top_k, candidates), query, k)
            if (
                len(top_k) == k
                and self._miss_chance(scores[-1], query, depth)
                < 1 - self.settings.recall
            ):
                break
        return self.ids[top_k], scores

    def _strings(self, points: np.ndarray) -> np.ndarray:
        hashes = np.empty((len(self.planes), len(points)), np.int64)
        for tree, planes in enumerate(self.planes):
            sign_bits = np.packbits(points @ planes > 0, axis=1)
            padded = np.pad(sign_bits, [(0, 0), (8 - sign_bits.shape[1], 0)])
            hashes[tree] = padded.view(">i8")[:, 0] | tree << _HASH_BITS
        return hashes

    def _longest_prefix(
        self, query_hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> int:
        """Return the longest prefix match length outside the visited ranges. Sorting puts that match adjacent to them."""
        adjacent_hashes = self.strings.take([lows - 1, highs], mode="clip")
        return max(
            _HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length(), 0
        )

    def _best(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(candidates) > k:
            # A matrix product is fast, but its rounding depends on row position, so use it only as a prefilter.
            approx_scores = self.vectors[candidates] @ query
            tolerance = (
                4
                * len(query)
                * np.finfo(float).eps
                * self.radius
                * np.linalg.norm(query)
            )
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1]
        order = np.lexsort([self.ids[candidates], -scores])[:k]
        return candidates[order], scores[order]

    def _miss_chance(self, score: float, query: np.ndarray, depth: int) -> float:
        """Return the probability that a vector with this score matches the query's `depth`-bit prefix in no tree."""
        cosine = max(-1.0, min(1.0, score / (self.radius * np.linalg.norm(query))))
        return (1 - (1 - math.acos(cosine) / math.pi) ** depth) ** self.settings.trees


def _select_valid_vectors(vectors: DataFrame) -> UniqueRows:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return deduplicate_by_key(
        rows.filter(is_finite & is_nonzero), "vec_id", F.size("embedding")
    )


def _extract_vectors_by_dimension(
    rows: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.filter(pc.equal(pc.list_value_length(rows["embedding"]), dimension))
    return rows["vec_id"].to_numpy(), pc.list_flatten(
        rows["embedding"]
    ).to_numpy().reshape(-1, dimension)


def _search_shard(
    k: int, settings: ForestSettings, block: pa.Table, batches: Batches
) -> Batches:
    shard = pa.Table.from_batches(batches)
    for dimension in np.intersect1d(
        *(pc.list_value_length(rows["embedding"]).to_numpy() for rows in (block, shard))
    ):
        forest = PrefixForest(
            *_extract_vectors_by_dimension(shard, dimension), settings
        )
        query_ids, queries = _extract_vectors_by_dimension(block, dimension)
        query_inputs = zip(
            queries, forest.query_strings(queries), query_ids, strict=True
        )
        ids, scores = zip(
            *(
                forest.search(query, hashes, k, query_id)
                for query, hashes, query_id in query_inputs
            ),
            strict=True,
        )
        query_ids = np.repeat(query_ids, [len(neighbour_ids) for neighbour_ids in ids])
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )
