"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks of words."""

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import join_by_id, deduplicate_by_key
from larder.llm.words import word_count, extract_word_ranges
from larder.operators.joins import lookup
from larder.operators.ordering import with_preceding_sums
from larder.storage.scratch import materialize, stored_steps

Weights = Mapping[str | None, float]

# Limits the size of the plan (one quota per source and shard), which is computed on the driver.
MAX_QUOTAS = 2_000_000

# The block size is reduced until the smallest target spans this many blocks, down to a minimum of one word.
_MIN_BLOCKS_PER_SOURCE = 200


@dataclass(frozen=True)
class Mix:
    """The quotas, per-document word counts and word spans of a source mix.

    `quotas` has the `blocks` and `words` per `source` and `shard`. `documents` has each document's `doc_id`, `size`,
    `source_size`, source `target` and sampled word count (`taken`). `spans` has the sampled word ranges, from `start`
    up to `stop`, for each `doc_id` and `size`, `epoch` (pass over the source) and `shard`.
    """

    block_words: int
    quotas: DataFrame
    documents: DataFrame
    spans: DataFrame


def allocate_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a total by weight, redistributing any excess over a cap among the sources that still have capacity."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    weighted_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate each seat to the party with the highest votes / (2 * its seats + 1). Ties go to the earlier party.

    Seats whose quotient is safely above the last seat's are allocated up front,
    so the running time scales with the number of parties rather than seats.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    initial_seats = max(seats - len(votes), 0)
    allocated = [int(vote * initial_seats // total) for vote in votes]
    quotients = [
        (-Fraction(vote) / (2 * allocated[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party]) / (2 * allocated[party] + 1), party)
        )
    return allocated


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float = 1.0,
    most_epochs: int = 3,
    shards: int = 8,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample `share` of the corpus's words into `shards` equal shards, in proportion to each `source`'s weight.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sources in code point order,
    null last. A source without a weight contributes nothing. Each source is capped at `most_epochs` times its size,
    and the excess is redistributed to the others.

    Words are allocated in blocks of up to `block_words`. Each block goes to the source with the highest quotient, and
    shards are filled in that order, so every shard and every prefix of the shards is close to the target mix.
    Each source's documents are then shuffled by `seed` and consumed in order to fill its quotas, starting a new epoch
    when exhausted. A source ends within about a block of its target, and at most one of its documents is truncated.

    A null source is treated like any other. A null or wordless text has size 0 and contributes nothing. Rows without
    `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns are ignored. Output is deterministic.
    """
    if min(most_epochs, shards, block_words) < 1 or share < 0:
        raise ValueError(
            "epochs, shards and block size must be positive, and the share not negative"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("name")).alias("source")
    with stored_steps(documents.sparkSession):
        doc_sizes = materialize(
            _prepare_inputs(documents).select(
                "doc_id", source_key, word_count("text").alias("size")
            )
        )
    source_sizes = _collect_source_sizes(doc_sizes, MAX_QUOTAS // shards)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    block_words, plan = _plan_mix(
        source_sizes, weights, share, most_epochs, shards, block_words
    )
    plan = documents.sparkSession.createDataFrame(plan)

    order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    doc_offsets = with_preceding_sums(
        doc_sizes, order, {"before": F.col("size")}, within=["source"]
    )
    doc_offsets = lookup(doc_offsets, plan, ["source"], "inner", skewed_like=doc_sizes)
    return Mix(
        block_words,
        _build_quotas(plan),
        _count_sampled_words(doc_offsets),
        _compute_spans(doc_offsets, most_epochs),
    )


def extract_mixed_texts(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled `text` for each `doc_id` and `epoch`, with the `shard` in which it starts.

    Fully sampled texts are returned unchanged.
    """
    samples = mix.spans.groupBy("doc_id", "epoch", "size").agg(
        F.min("shard").alias("shard"), F.max("stop").alias("stop")
    )
    joined = join_by_id(_prepare_inputs(documents), materialize(samples))
    truncated_text = F.when(
        F.col("stop") < F.col("size"),
        extract_word_ranges("text", F.array(F.lit(0)), F.array("stop")),
    )
    return joined.select(
        "doc_id", "epoch", "shard", F.coalesce(truncated_text, "text").alias("text")
    )


def _prepare_inputs(documents: DataFrame) -> DataFrame:
    columns = [
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.col("source").cast("string"),
    ]
    return deduplicate_by_key(documents.select(*columns), "doc_id").rows


def _collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int
) -> dict[str | None, int]:
    totals = doc_sizes.groupBy("source.name").sum("size").take(max_sources + 1)
    if len(totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or ask for fewer shards"
        )
    return dict(sorted(totals, key=lambda row: (row.name is None, row.name)))


def _plan_mix(
    source_sizes: dict[str | None, int],
    weights: Weights,
    share: float,
    most_epochs: int,
    shards: int,
    block_words: int,
) -> tuple[int, pa.Table]:
    """Return the block size and a table of each source's target, blocks per shard and shard boundaries in words."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight cannot be negative")
    caps = [most_epochs * size for size in source_sizes.values()]
    targets = allocate_capped_targets(
        Fraction(share) * sum(source_sizes.values()),
        [weights.get(name, 0) for name in source_sizes],
        caps,
    )
    block_words = max(
        1,
        min(
            [
                block_words,
                *(target // _MIN_BLOCKS_PER_SOURCE for target in targets if target),
            ]
        ),
    )
    num_blocks = round(sum(targets) / block_words)

    # Adding blocks never reduces a source's allocation, so the differences of these running totals are the shard quotas.
    cumulative_blocks = np.array(
        [
            sainte_lague(targets, num_blocks * shard // shards)
            for shard in range(shards + 1)
        ],
        np.int64,
    ).T
    bounds = np.minimum(
        cumulative_blocks * block_words, np.array(caps, np.int64)[:, None]
    )
    columns = {
        "source": pa.array(
            [{"name": name} for name in source_sizes], pa.struct({"name": pa.string()})
        ),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "blocks": pa.array(np.diff(cumulative_blocks).tolist(), pa.list_(pa.int64())),
        "bounds": pa.array(bounds.tolist(), pa.list_(pa.int64())),
    }
    return block_words, pa.table(columns)


def _build_quotas(plan: DataFrame) -> DataFrame:
    quotas = plan.select("*", F.posexplode("blocks").alias("shard", "quota"))
    words = F.get("bounds", F.col("shard") + 1) - F.get("bounds", "shard")
    return quotas.select("source.name", "shard", "quota", words).toDF(
        "source", "shard", "blocks", "words"
    )


def _count_sampled_words(doc_offsets: DataFrame) -> DataFrame:
    total_words = F.element_at("bounds", -1)
    epoch_words = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(total_words % epoch_words - F.col("before"), F.lit(0)), "size"
    )
    sampled_words = (
        F.call_function("div", total_words, epoch_words) * F.col("size")
        + partial_epoch_words
    )
    return doc_offsets.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def _compute_spans(doc_offsets: DataFrame, most_epochs: int) -> DataFrame:
    doc_epochs = doc_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1)))
    )
    doc_epochs = doc_epochs.withColumn(
        "first", F.col("epoch") * F.col("source_size") + F.col("before")
    )
    doc_epochs = doc_epochs.filter(
        (F.col("size") > 0) & (F.col("first") < F.element_at("bounds", -1))
    )

    def find_shard(word_offset: Column) -> Column:
        return (
            F.least(
                F.size(F.filter("bounds", lambda bound: bound <= word_offset)),
                F.size("bounds") - 1,
            )
            - 1
        )

    overlapping_shards = F.sequence(
        find_shard(F.col("first")), find_shard(F.col("first") + F.col("size") - 1)
    )
    start = F.greatest(F.get("bounds", "shard") - F.col("first"), F.lit(0))
    stop = F.least(F.get("bounds", F.col("shard") + 1) - F.col("first"), "size")
    spans = doc_epochs.withColumn("shard", F.explode(overlapping_shards)).withColumns(
        {"start": start, "stop": stop}
    )
    return spans.select("doc_id", "size", "epoch", "shard", "start", "stop").filter(
        "start < stop"
    )
