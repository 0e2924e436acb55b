"""The settings file, which names the lake and the systems around it. See `larder.example.toml`."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sinks.changed_days import ChangedDaysWarehouse
from larder.sinks.database import COLUMNAR_TABLE_OPTIONS, DatabaseWarehouse
from larder.sinks.distributed import SegmentedWarehouse
from larder.sinks.warehouse import LakeWarehouse, Warehouse
from larder.sources import feed_service
from larder.sources.database import Database
from larder.sources.shop import DatabaseSource, ExportSource, ShopSource
from larder.storage.lake import Lake

_LAKE_LAYOUTS = {
    "whole": LakeWarehouse,
    "changed_days": ChangedDaysWarehouse,
    "segmented": SegmentedWarehouse,
}


class SettingsError(ValueError):
    """Raised when the settings cannot be read, or a required setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Parsed settings. Each section is validated lazily, when a command needs it."""

    spark: SparkSession
    values: Mapping[str, Any]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a local TOML file."""
        try:
            with open(path, "rb") as file:
                return cls(spark, tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"cannot read the settings in {path}: {error}"
            ) from error

    @property
    def lake(self) -> Lake:
        """The data lake shared by all jobs."""
        return Lake(self.spark, self._required("lake", "root").rstrip("/"))

    def source(self) -> ShopSource:
        """Return the configured source: the shop database or a directory of its exports."""
        if "exports" in self._section("source"):
            return ExportSource(self.spark, self._required("source", "exports"))
        return DatabaseSource(
            self._database("source"),
            **self._given("source", "slices", "slice_keys", "main_schema"),
        )

    def warehouse(self) -> Warehouse:
        """Return a database warehouse if a URL is configured, otherwise a lake-backed warehouse."""
        section = self._section("warehouse")
        if "url" in section:
            table_options = COLUMNAR_TABLE_OPTIONS if section.get("columnar") else ""
            options = self._given("warehouse", "connections", "schema", "column_names")
            return DatabaseWarehouse(
                self._database("warehouse"), table_options=table_options, **options
            )
        layout = section.get("layout", "whole")
        if layout not in _LAKE_LAYOUTS:
            raise SettingsError(
                f"[warehouse] layout must be one of {list(_LAKE_LAYOUTS)}, not {layout!r}"
            )
        options = self._given("warehouse", "segments") if layout == "segmented" else {}
        return _LAKE_LAYOUTS[layout](self.lake, **options)

    def feed_responses(self, days: Sequence[date]) -> DataFrame:
        """Return recorded responses if a table is configured, otherwise fetch all feeds for the given days."""
        if "responses" in self._section("feed"):
            return self.spark.read.parquet(self._required("feed", "responses"))
        return self.pull(self.feed_requests(days))

    def feed_requests(self, days: Sequence[date]) -> DataFrame:
        """Build one (feed_id, ds) request per configured feed and day."""
        feed_ids = F.lit(self._section("feed").get("feed_ids", [1])).cast(
            "array<bigint>"
        )
        feeds = self.spark.range(1).select(F.explode(feed_ids).alias("feed_id"))
        return feed_service.build_requests(feeds, days)

    def pull(self, requests: DataFrame) -> DataFrame:
        """Call the out-of-stock service for each (feed_id, ds)."""
        service = feed_service.FeedService(
            *(self._required("feed", key) for key in ("login_url", "data_url", "user")),
            self._password("feed"),
            **self._given("feed", "timeout_seconds", "token_seconds"),
        )
        return feed_service.pull(
            requests, service, **self._given("feed", "connections")
        )

    def _database(self, section: str) -> Database:
        properties = {
            key: str(value)
            for key, value in self._section(section).get("properties", {}).items()
        }
        properties |= self._given(section, "user")
        if "password_variable" in self._section(section):
            properties["password"] = self._password(section)
        return Database(self.spark, self._required(section, "url"), properties)

    def _password(self, section: str) -> str:
        env_var = self._required(section, "password_variable")
        if env_var not in os.environ:
            raise SettingsError(
                f"the environment variable {env_var}, named in [{section}], is not set"
            )
        return os.environ[env_var]

    def _section(self, section: str) -> Mapping[str, Any]:
        return self.values.get(section, {})

    def _given(self, section: str, *keys: str) -> dict[str, Any]:
        return {
            key: value for key, value in self._section(section).items() if key in keys
        }

    def _required(self, section: str, key: str) -> Any:
        if key not in self._section(section):
            raise SettingsError(f"the settings lack {key} in [{section}]")
        return self._section(section)[key]
