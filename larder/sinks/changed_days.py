"""Date-partitioned fact tables where each load overwrites only the changed partitions.

The source delivers its full history every day, but historical partitions rarely change. Reading a partition to
detect changes costs about a tenth as much as rewriting it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import is_in_days
from larder.operators.days import get_distinct_days
from larder.operators.digests import compare_partitions
from larder.operators.validation import TableSchema
from larder.sinks.warehouse import LakeWarehouse
from larder.storage.scratch import materialize
from larder.storage.tables import DatePartitionedTable

_PARTITIONED_BY_DAY = "kept by day"


def replace_changed_days(table: DatePartitionedTable, rows: DataFrame) -> DataFrame:
    """Sync the table to `rows`, which must have no null dates, and return the per-partition comparison.

    The comparison uses the data actually stored, so a rerun after an interruption writes only the remaining changes.
    """
    existing_df = table.read() if table.exists() else rows.limit(0)
    comparison = materialize(compare_partitions(existing_df, rows, table.day))
    if table.label() == _PARTITIONED_BY_DAY:
        changed_days = get_distinct_days(comparison.filter("differ"), table.day)
        table.replace_days(
            rows.filter(is_in_days(table.day, changed_days)), changed_days
        )
    else:
        table.replace(rows, label=_PARTITIONED_BY_DAY)
    return comparison


class ChangedDaysWarehouse(LakeWarehouse):
    """Lake warehouse that overwrites date-partitioned tables by partition and all other tables in full.

    Loads are not atomic across partitions: readers may see some days updated before others.
    """

    def replace(
        self, name: str, df: DataFrame, table_schema: TableSchema | None
    ) -> int:
        """Sync the table to `df` and return its resulting row count."""
        if table_schema is None or table_schema.dated_by is None:
            return super().replace(name, df, table_schema)
        comparison = replace_changed_days(
            self.lake.daily_table("warehouse", name, table_schema.dated_by), df
        )
        return comparison.agg(F.zeroifnull(F.sum("rows_after"))).first()[0]
