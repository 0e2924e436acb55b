"""Sequence packing of document pieces: best-fit decreasing, followed by a swap-based local search."""

from bisect import bisect_left, insort
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    compute_partition_count,
    hash_partition_id,
    map_parts,
    concat_ranges,
)
from larder.llm.rows import join_by_id
from larder.storage.scratch import IntermediateTables, materialize, stored_steps

SEQUENCES_PER_TASK = 8192

_PIECES_PER_TASK = 200_000

# `fill` is the total length of the sequence that contains the piece.
_PLACEMENTS_SCHEMA = (
    "number long, copy long, length long, sequence_id long, offset long, fill long"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, sequences_per_task: int = SEQUENCES_PER_TASK
) -> DataFrame:
    """Assign each row (doc_id, piece, length, ...) a `sequence_id` and an `offset` in it, contiguous from 0.

    No sequence exceeds `capacity` tokens. Pieces are hash-partitioned, so each task sees the corpus's length
    distribution. Underfull sequences are then repartitioned for further swaps. Extra columns are passed through,
    unless they share a name with an output column. Duplicate rows are all packed, and numbered from 0 in `copy`.
    A length that is null, below 1 or above the capacity raises ValueError. The result depends only on the rows, not
    on their order.
    """
    rows = pieces.drop("copy", "sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    metadata_columns = {
        "number": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
        "hash": F.xxhash64("row"),
    }
    with stored_steps(pieces.sparkSession) as intermediates:
        materialized = materialize(rows.withColumns(metadata_columns))
        lengths = materialized.select(*metadata_columns, "row.doc_id", "row.length")
        placements = materialize(
            _assign_placements(intermediates, lengths, capacity, sequences_per_task)
        )
    return join_by_id(materialized, placements, key="number").select(
        "row.*", "sequence_id", "offset", "copy"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest bin that fits it. Return the piece indices of each bin."""
    bins, open_bins = [], []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(open_bins, (lengths[piece], 0))
        if position == len(open_bins):
            bins.append([])
        free_space, bin_id = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins) - 1)
        )
        bins[bin_id].append(piece)
        if free_space > lengths[piece]:
            insort(open_bins, (free_space - lengths[piece], bin_id))
    return bins


def improve_by_swaps(
    lengths: list[int], bins: list[list[int]], capacity: int
) -> list[list[int]]:
    """Swap pieces between underfull bins while the sum of squared fills increases, and return the non-empty bins.

    Each swap increases the larger of the two fills, concentrating free space in a few bins until they are empty.
    The search stops when no improving swap remains or the bin count reaches its lower bound.
    """
    search = _SwapSearch(lengths, bins, capacity)
    min_bins = -(-sum(lengths) // capacity)
    while np.count_nonzero(search.fills) > min_bins:
        if not search.sweep():
            break
    return [pieces for pieces in search.bins if pieces]


class _SwapSearch:
    """Local search over bins. Each move swaps one piece from another bin for zero, one or two of a bin's own."""

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int):
        self.lengths = np.array(lengths)
        self.capacity = capacity
        self.bins = [list(pieces) for pieces in bins]
        self.fills = np.array([self.lengths[pieces].sum() for pieces in bins])
        self.homes = np.empty(len(lengths), np.int64)
        for bin_id, pieces in enumerate(bins):
            self.homes[pieces] = bin_id

    def sweep(self) -> bool:
        """Apply the best swap for each underfull bin, fullest first. Return whether any swap was made."""
        movable = np.flatnonzero(self.fills[self.homes] < self.capacity)
        movable = movable[np.argsort(self.lengths[movable], kind="stable")]
        movable_lengths = self.lengths[movable]
        bin_order = np.argsort(-self.fills, kind="stable").tolist()
        underfull = (
            bin_id for bin_id in bin_order if 0 < self.fills[bin_id] < self.capacity
        )
        return (
            sum(
                self._exchange(bin_id, movable, movable_lengths) for bin_id in underfull
            )
            > 0
        )

    def _exchange(
        self, target_bin: int, movable: np.ndarray, movable_lengths: np.ndarray
    ) -> bool:
        pieces = sorted(self.bins[target_bin], key=self.lengths.__getitem__)
        # Keep at most two pieces of each length, since a third adds no new subset length.
        pieces = [
            piece
            for i, piece in enumerate(pieces)
            if i < 2 or self.lengths[piece] > self.lengths[pieces[i - 2]]
        ]
        subsets = [(), *combinations(pieces, 1), *combinations(pieces, 2)]
        subsets = {
            sum(self.lengths[piece] for piece in subset): subset for subset in subsets
        }
        subset_lengths = np.array(list(subsets))

        # For each outgoing subset, find the pieces that are longer by at most the target bin's free space.
        fill = self.fills[target_bin]
        starts = np.searchsorted(movable_lengths, subset_lengths, side="right")
        counts = (
            np.searchsorted(
                movable_lengths, subset_lengths + self.capacity - fill, side="right"
            )
            - starts
        )
        candidates = movable[concat_ranges(starts, counts)]
        subset_lengths = np.repeat(subset_lengths, counts)
        source_bins = self.homes[candidates]
        fill_deltas = self.lengths[candidates] - subset_lengths
        gains = (
            fill_deltas
            * (fill + fill_deltas - self.fills[source_bins])
            * (source_bins != target_bin)
        )
        if not gains.any() or gains.max() <= 0:
            return False

        best = gains.argmax()
        self._move(candidates[best], target_bin)
        for piece in subsets[subset_lengths[best]]:
            self._move(piece, source_bins[best])
        return True

    def _move(self, piece: int, target_bin: int) -> None:
        source_bin = self.homes[piece]
        self.bins[source_bin].remove(piece)
        self.bins[target_bin].append(int(piece))
        self.fills[source_bin] -= self.lengths[piece]
        self.fills[target_bin] += self.lengths[piece]
        self.homes[piece] = target_bin


def _assign_placements(
    intermediates: IntermediateTables,
    pieces: DataFrame,
    capacity: int,
    sequences_per_task: int,
) -> DataFrame:
    """Return the `copy`, `sequence_id` and `offset` of each piece, keyed by `number`."""
    length = F.col("length")
    num_invalid = F.count_if(length.isNull() | ~length.between(1, capacity))
    num_pieces, num_tokens, num_invalid = pieces.agg(
        F.count("*"), F.sum(length), num_invalid
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}"
        )

    num_partitions = max(
        compute_partition_count(num_tokens or 0, sequences_per_task * capacity),
        compute_partition_count(num_pieces, _PIECES_PER_TASK),
    )
    partitioned = _number_copies(pieces).withColumn(
        "part", hash_partition_id(num_partitions, "hash", "copy")
    )
    placements = map_parts(
        partitioned,
        num_partitions,
        partial(_pack_partition, capacity),
        _PLACEMENTS_SCHEMA,
        F.xxhash64("copy", "hash"),
    )
    return _repack_underfull_sequences(
        intermediates, placements, num_partitions, capacity, sequences_per_task
    ).drop("length", "fill")


def _repack_underfull_sequences(
    intermediates: IntermediateTables,
    placements: DataFrame,
    num_partitions: int,
    capacity: int,
    sequences_per_task: int,
) -> DataFrame:
    """Repeatedly repartition the underfull sequences by `sequence_id` and swap pieces within each partition.

    Stops once they have all been processed in one partition, the sequence count reaches its lower bound, or a pass
    reduces neither the sequence count nor the partition count.
    """
    full_placements, previous_excess = [], None
    while num_partitions > 1:
        placements = intermediates.store(placements)
        underfull = placements.filter(F.col("fill") < capacity)
        num_pieces, num_tokens, num_sequences = underfull.agg(
            F.count("*"), F.sum("length"), F.count_if(F.col("offset") == 0)
        ).first()
        excess = num_sequences - compute_partition_count(
            num_tokens or 0, capacity, at_least=0
        )
        required_partitions = max(
            compute_partition_count(num_sequences, sequences_per_task),
            compute_partition_count(num_pieces, _PIECES_PER_TASK),
        )
        if not excess or (
            excess == previous_excess and required_partitions >= num_partitions
        ):
            break
        full_placements.append(placements.filter(F.col("fill") == capacity))
        num_partitions = required_partitions
        previous_excess = excess
        partitioned = underfull.withColumn(
            "part",
            hash_partition_id(
                num_partitions, F.lit(len(full_placements)), "sequence_id"
            ),
        )
        placements = map_parts(
            partitioned,
            num_partitions,
            partial(_swap_within_partition, capacity),
            _PLACEMENTS_SCHEMA,
            "sequence_id",
            "offset",
        )
    return reduce(lambda acc, df: acc.unionByName(df), full_placements, placements)


def _number_copies(pieces: DataFrame) -> DataFrame:
    """Number duplicates within their source task, offset by earlier tasks' counts, to avoid skew onto one task."""
    # Wrap the fields in a struct to make the join key null-safe.
    pieces = pieces.withColumn("equals", F.struct("doc_id", "hash"))
    earlier_tasks = (
        Window.partitionBy("equals")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = pieces.groupBy("equals", "task").count()
    counts = counts.select(
        "equals",
        "task",
        F.zeroifnull(F.sum("count").over(earlier_tasks)).alias("before"),
    )
    copy_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("equals", "task").orderBy("number"))
        - 1
    )
    return pieces.join(counts, ["equals", "task"]).select(
        "number", "hash", "length", copy_index.alias("copy")
    )


def _pack_partition(capacity: int, part: int, batches: Batches) -> Batches:
    pieces = pa.Table.from_batches(batches)
    lengths = pieces["length"].to_pylist()
    bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, capacity), capacity)
    yield from _emit_placements(pieces, bins, part << 32 | np.arange(len(bins)))


def _swap_within_partition(capacity: int, _part: int, batches: Batches) -> Batches:
    pieces = pa.Table.from_batches(batches)
    available_ids, starts = np.unique(
        pieces["sequence_id"].to_numpy(), return_index=True
    )
    bins = [
        indices.tolist() for indices in np.split(np.arange(pieces.num_rows), starts[1:])
    ]
    yield from _emit_placements(
        pieces,
        improve_by_swaps(pieces["length"].to_pylist(), bins, capacity),
        available_ids,
    )


def _emit_placements(
    pieces: pa.Table, bins: list[list[int]], available_ids: np.ndarray
) -> Batches:
    lengths = pieces["length"].to_numpy().astype(np.int64)
    sequence_ids, offsets, fills = np.empty((3, len(lengths)), np.int64)
    for sequence_id, indices in zip(available_ids[: len(bins)], bins, strict=True):
        ends = np.cumsum(lengths[indices])
        sequence_ids[indices], offsets[indices], fills[indices] = (
            sequence_id,
            ends - lengths[indices],
            ends[-1],
        )
    placements = {
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "fill": fills,
    }
    yield from pa.table(
        {"number": pieces["number"], "copy": pieces["copy"], **placements}
    ).to_batches()
