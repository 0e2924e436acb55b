"""Partition a database table into slices of roughly equal size for parallel reads.

Spark's built-in JDBC partitioning splits the key range into equal strides. With sparse ids, that skews
nearly all rows onto one or two connections. Here the boundaries come from a small random sample of the keys.
The sample only affects how balanced the slices are: together they always cover every row exactly once.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from larder.sources.database import RelationalDatabase

logger = logging.getLogger(__name__)

_ALL_ROWS_PREDICATE = "1 = 1"

# JDBC types usable as partition keys, in order of preference.
_KEY_TYPES = [
    ("BIGINT", "INTEGER", "SMALLINT", "TINYINT"),
    ("DATE", "CHAR", "VARCHAR", "NCHAR", "NVARCHAR"),
]

# Sampling this many rows per slice gives an error of about 2% in slice sizes.
_SAMPLED_ROWS_PER_SLICE = 2000

_Sample = list[Sequence[int | date | str | None]]


def plan_slices(
    database: RelationalDatabase,
    relation: str,
    num_slices: int,
    keys: Sequence[str] | None = None,
) -> list[str]:
    """Return about `num_slices` predicates such that every possible row matches exactly one.

    The table is range-partitioned on the first of `keys`, which defaults to its integer columns or, if it has none,
    its date and string columns. A slice skewed by a single value or by nulls is split again on the next key.
    Planning runs two queries: a row count and a key sample.
    """
    if keys is None:
        columns = database.columns(relation)
        candidates = (
            [name for name, sql_type in columns.items() if sql_type in types]
            for types in _KEY_TYPES
        )
        keys = next(filter(None, candidates), [])
    if num_slices > 1 and not keys:
        logger.warning(
            "%s has no integer, date or text column to cut on, and is read over one connection",
            relation,
        )
    if num_slices <= 1 or not keys:
        return [_ALL_ROWS_PREDICATE]
    keys = [database.quote(key) for key in keys]
    (row_count,) = database.query(f"SELECT COUNT(*) AS total FROM {relation}").first()
    sample_size = num_slices * _SAMPLED_ROWS_PER_SLICE
    sample_predicate = f"{database.random_fraction} * {row_count} < {sample_size}"
    sample = database.query(
        f"SELECT {', '.join(keys)} FROM {relation} WHERE {sample_predicate}"
    )
    return _build_slice_predicates(
        database, _ALL_ROWS_PREDICATE, keys, sample.take(2 * sample_size), num_slices
    )


def _build_slice_predicates(
    database: RelationalDatabase,
    base_predicate: str,
    keys: list[str],
    sample: _Sample,
    num_slices: int,
) -> list[str]:
    if num_slices <= 1 or not keys or not sample:
        return [base_predicate]
    key, *remaining_keys = keys
    target_size = math.ceil(len(sample) / num_slices)
    return [
        predicate
        for key_range, rows in _split_key_ranges(
            database, key, sample, target_size
        ).items()
        for predicate in _build_slice_predicates(
            database,
            f"{base_predicate} AND {key_range}",
            remaining_keys,
            rows,
            len(rows) // target_size,
        )
    ]


def _split_key_ranges(
    database: RelationalDatabase, key: str, sample: _Sample, target_size: int
) -> dict[str, _Sample]:
    """Map range predicates on `key` to the remaining key values of the sampled rows in each range.

    The ranges are contiguous and unbounded at both ends. Nulls get their own predicate.
    """
    rows_by_value = defaultdict(list)
    for value, *remaining_values in sample:
        rows_by_value[value].append(remaining_values)
    null_bucket = {f"{key} IS NULL": rows_by_value.pop(None, [])}

    # Add values to the current bucket as long as that brings it closer to the target size.
    bounds, buckets = [], [[]]
    for value in sorted(rows_by_value):
        if (
            buckets[-1]
            and len(buckets[-1]) + len(rows_by_value[value]) / 2 > target_size
        ):
            bounds.append(value)
            buckets.append([])
        buckets[-1] += rows_by_value[value]

    predicates = []
    lower_bounds = [f"{key} IS NOT NULL"]
    for bound in bounds:
        predicates.append(
            " AND ".join([*lower_bounds, f"{key} < {database.literal(bound)}"])
        )
        # The database's collation may sort strings differently, so keep all earlier lower bounds to prevent overlaps.
        lower_bounds = [
            *(lower_bounds if isinstance(bound, str) else []),
            f"{key} >= {database.literal(bound)}",
        ]
    predicates.append(" AND ".join(lower_bounds))
    return dict(zip(predicates, buckets, strict=True)) | null_bucket
