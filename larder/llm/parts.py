"""Helpers for splitting work into partitions of bounded size and passing NumPy arrays between them via Arrow."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Above this many partitions, a task processes several of them sequentially.
_MOST_TASKS = 100_000


def compute_partition_count(
    size: float, partition_size: float, at_least: int = 1
) -> int:
    """Return the number of partitions needed to keep their average size within `partition_size`."""
    return max(int(-(-size // partition_size)), at_least)


def hash_partition_id(num_partitions: int, *keys: Column | str) -> Column:
    """Return a partition ID from 0 to `num_partitions` - 1 that depends only on the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def round_robin_partition_id(num_partitions: int) -> Column:
    """Assign partition IDs round-robin, which balances a few large rows better than a hash. Rows must be materialized."""
    row_index = F.monotonically_increasing_id() % 2**33
    return ((F.spark_partition_id() + row_index) % num_partitions).cast("int")


def map_parts(
    rows: DataFrame,
    num_partitions: int,
    func: Callable[[int, Batches], Batches],
    schema: StructType | str,
    *order_by: Column | str,
) -> DataFrame:
    """Shuffle rows by the `part` column, and call `func` with each partition's ID and batches sorted by `order_by`.

    Partitions are assigned to tasks by ID rather than by hash, so no task gets two while another gets none.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        yield from func(first_batch["part"][0].as_py(), chain([first_batch], batches))

    partitioned = rows.withColumn("part", F.col("part").cast("int")).repartitionById(
        min(num_partitions, _MOST_TASKS), "part"
    )
    return (
        partitioned.sortWithinPartitions("part", *order_by)
        .groupBy("part")
        .applyInArrow(process_partition, schema)
    )


def search_in_blocks(
    queries: DataFrame,
    blocks: int,
    items: DataFrame,
    num_groups: int,
    search: Callable[[pa.Table, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call `search` on every pair of query block and item group, streaming the items in batches.

    The `part` column holds the block ID for queries and the group ID for items. Nothing is broadcast: each query is
    replicated once per group, and each item once per block.
    """

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search_partition(_part: int, batches: Batches) -> Batches:
        def extract_side(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
            query_count = batch["item"].null_count
            rows = (
                batch.slice(0, query_count)
                if name == "query"
                else batch.slice(query_count)
            )
            return pa.RecordBatch.from_struct_array(rows[name])

        query_batches = []
        for batch in batches:
            query_batches.append(extract_side(batch, "query"))
            if batch["query"].null_count:
                block = pa.Table.from_batches(query_batches)
                if block.num_rows:
                    yield from search(
                        block,
                        (
                            extract_side(item_batch, "item")
                            for item_batch in chain([batch], batches)
                        ),
                    )
                return

    replicated_queries = queries.select(
        F.struct("*").alias("query"),
        F.col("part").alias("block"),
        explode_range(num_groups).alias("group"),
    )
    replicated_items = items.select(
        F.struct("*").alias("item"),
        F.col("part").alias("group"),
        explode_range(blocks).alias("block"),
    )
    tiles = replicated_queries.unionByName(replicated_items, allowMissingColumns=True)
    tiles = tiles.select(
        (F.col("block") * num_groups + F.col("group")).alias("part"), "query", "item"
    )
    return map_parts(
        tiles, blocks * num_groups, search_partition, schema, F.col("item").isNotNull()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def sum_runs(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each consecutive run of values, or 0 for an empty run."""
    sums = np.zeros(len(lengths), dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive run of values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each consecutive run of values as one binary value, which Spark transfers much faster than a list."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into flattened values and per-row lengths. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
