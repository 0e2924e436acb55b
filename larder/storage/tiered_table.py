"""A table with a long history, where each write atomically replaces a few months."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.calendar import is_in_days, month_start
from larder.storage.tables import DatePartitionedTable, BlueGreenTable

_MONTH_COLUMN = "month"


@dataclass(frozen=True)
class TieredTable:
    """Stores the months changed by the last write in a small `recent` tier, and all others in a `settled` tier.

    A write first copies the recent months it does not change to the settled tier, where readers do not see them
    yet, and then replaces the recent tier. Its cost therefore depends on the months written, not on the length of
    the history. Its input may be derived from the table itself, and an interruption leaves the previous data live.
    """

    spark: SparkSession
    path: str
    day: str

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._recent.exists()

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given months, each identified by its first day."""
        df = self._recent.read()
        if self._settled.exists():
            df = df.unionByName(
                self._settled.read().filter(
                    ~is_in_days(_MONTH_COLUMN, self._recent_months())
                )
            )
        return (
            df if months is None else df.filter(is_in_days(_MONTH_COLUMN, months))
        ).drop(_MONTH_COLUMN)

    def replace_months(self, df: DataFrame, months: Iterable[date]) -> int:
        """Overwrite `months` with `df` and return the number of rows written. All rows must fall within `months`."""
        months = set(months)
        if unchanged := self._recent_months() - months:
            self._settled.replace_days(
                self._recent.read().filter(is_in_days(_MONTH_COLUMN, unchanged)),
                unchanged,
            )
        label = " ".join(map(str, sorted(months)))
        return self._recent.replace(
            df.withColumn(_MONTH_COLUMN, month_start(self.day)), label
        )

    @property
    def _recent(self) -> BlueGreenTable:
        return BlueGreenTable(self.spark, f"{self.path}/recent")

    @property
    def _settled(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.path}/settled", _MONTH_COLUMN)

    def _recent_months(self) -> set[date]:
        return set(map(date.fromisoformat, (self._recent.label() or "").split()))
