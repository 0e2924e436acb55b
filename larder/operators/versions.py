"""Change data capture, version history and as-of joins over full snapshots of a keyed table.

Snapshot rows have a key, attributes and a snapshot date `ds`; rows with the same key and date are duplicates.
After deduplication, each key has at most one row per snapshot, which bounds every window partition in this module.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import day_sequence
from larder.operators.days import create_days_df, get_distinct_days, get_adjacent_days
from larder.operators.joins import lookup
from larder.storage.scratch import materialize


def _build_timeline(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's attributes per snapshot (`now`) and in adjacent ones (`before`, `after`; null if absent)."""
    df = (
        snapshots_df.select(key, "ds", *attributes)
        .distinct()
        .join(get_adjacent_days(snapshots_df), "ds")
    )
    window = Window.partitionBy(key).orderBy("ds")

    def get_adjacent_state(offset: int, date_column: str) -> Column:
        is_adjacent = F.lead("ds", offset).over(window) == F.col(date_column)
        return F.when(is_adjacent, F.lead("now", offset).over(window))

    df = df.select(
        key, "ds", "previous_ds", "next_ds", F.struct(*attributes).alias("now")
    )
    return df.withColumns(
        {
            "before": get_adjacent_state(-1, "previous_ds"),
            "after": get_adjacent_state(1, "next_ds"),
        }
    )


def compute_snapshot_changes(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots.

    An update lists its `changed_columns`; a delete carries the last known attributes.
    """
    previous, current = F.col("before"), F.col("now")

    def build_change(date_column: str, kind: Column, columns: Column) -> Column:
        return F.struct(
            F.col(date_column).alias("ds"),
            kind.alias("change_kind"),
            columns.alias("changed_columns"),
        )

    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~previous[name].eqNullSafe(current[name]), name)
            for name in attributes
        )
    )
    upsert_op = F.when(
        previous.isNull() & F.col("previous_ds").isNotNull(), "insert"
    ).when(previous != current, "update")
    delete_op = F.when(F.col("after").isNull() & F.col("next_ds").isNotNull(), "delete")
    changes = F.array(
        build_change("ds", upsert_op, F.when(previous.isNotNull(), changed_columns)),
        build_change("next_ds", delete_op, F.lit(None).cast("string")),
    )
    return (
        _build_timeline(snapshots_df, key, attributes)
        .filter(upsert_op.isNotNull() | delete_op.isNotNull())
        .select(key, "now", F.inline(changes))
        .filter(F.col("change_kind").isNotNull())
        .select("ds", key, "change_kind", "changed_columns", "now.*")
    )


def build_version_history(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of consecutive snapshots with unchanged attributes.

    A version is valid from its first snapshot up to, but excluding, the snapshot after its last.
    """
    current = F.col("now")
    boundaries_df = (
        _build_timeline(snapshots_df, key, attributes)
        .withColumns(
            {
                "starts": ~current.eqNullSafe(F.col("before")),
                "ends": ~current.eqNullSafe(F.col("after")),
            }
        )
        .filter(F.col("starts") | F.col("ends"))
    )
    window = Window.partitionBy(key).orderBy("ds")
    valid_to = F.when(F.col("ends"), F.col("next_ds")).otherwise(
        F.lead("next_ds").over(window)
    )
    versions_df = boundaries_df.withColumn("valid_to", valid_to).filter("starts")
    return versions_df.select(
        key,
        F.row_number().over(window).alias("version_no"),
        "now.*",
        F.col("ds").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def join_as_of(
    facts_df: DataFrame,
    date_column: str,
    snapshots_df: DataFrame,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest snapshot on or before its date, adding `snapshot_ds`, `listed`
    (whether the key exists in that snapshot) and the key's attributes.

    Each calendar day is first mapped to its snapshot, which turns a range join into two equi-joins.
    """
    days = get_distinct_days(snapshots_df)
    end_date = F.coalesce(F.date_sub("next_ds", 1), "ds")
    day_lookup_df = get_adjacent_days(
        create_days_df(facts_df.sparkSession, days)
    ).select(
        F.col("ds").alias("snapshot_ds"),
        F.explode(day_sequence(F.col("ds"), end_date)).alias("_day"),
    )
    max_date = F.lit(max(days, default=None)).cast("date")
    dated_df = facts_df.withColumn(
        "_day",
        F.when(F.col(date_column) > max_date, max_date).otherwise(F.col(date_column)),
    )
    dim_df = snapshots_df.select(
        F.col("ds").alias("snapshot_ds"), key, F.lit(True).alias("listed"), *attributes
    )
    joined_df = lookup(
        dated_df.join(day_lookup_df, "_day", "left"),
        materialize(dim_df.distinct()),
        ["snapshot_ds", key],
    )
    return joined_df.select(
        *facts_df.columns,
        "snapshot_ds",
        F.col("listed").isNotNull().alias("listed"),
        *attributes
    )


def merge_snapshot(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    day: date,
) -> DataFrame:
    """Merge a full daily source snapshot into the target dimension and return the result.

    Target rows include `merge_action` and `updated_on`. A key missing from the source is soft-deleted
    (marked 'delete') and becomes an 'insert' if it reappears. Rerunning the same day is idempotent.
    """
    existing_df = target_df.select(
        key, F.struct(*attributes).alias("old"), "merge_action", "updated_on"
    )
    joined_df = existing_df.join(
        source_df.select(key, F.struct(*attributes).alias("new")), key, "full"
    )
    was_active = F.col("old").isNotNull() & (F.col("merge_action") != "delete")
    is_active = F.col("new").isNotNull()
    change = (
        F.when(is_active & ~was_active, "insert")
        .when(was_active & ~is_active, "delete")
        .when(F.col("new") != F.col("old"), "update")
    )
    default_action = F.when(
        ~is_active | (F.col("updated_on") == day), F.col("merge_action")
    ).otherwise("keep")
    merged_df = joined_df.withColumns(
        {"change": change, "current": F.coalesce("new", "old")}
    )
    return merged_df.select(
        key,
        "current.*",
        F.coalesce("change", default_action).alias("merge_action"),
        F.when(F.col("change").isNull(), F.col("updated_on"))
        .otherwise(day)
        .alias("updated_on"),
    )
