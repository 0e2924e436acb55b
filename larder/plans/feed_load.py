"""Load the out-of-stock feed: responses to bronze, documents to silver, history to the warehouse.

Each step processes a batch of days and overwrites only those days, so it can be rerun or backfilled.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import days_between, is_in_days
from larder.functions.day_folders import format_day_folder_column
from larder.model.shop import FIRST_LOAD_DAY
from larder.model.warehouse import FACT_OOS
from larder.operators.days import create_days_df, get_distinct_days
from larder.operators.sizing import repartition_if_small
from larder.session import run_in_parallel
from larder.sinks.warehouse import LakeWarehouse, Warehouse, publish
from larder.sources import feed
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.load_log import BRONZE, SILVER, WAREHOUSE, WriteCounts
from larder.storage.scratch import cached, materialize
from larder.storage.tables import DatePartitionedTable

JOB = TABLE = "oos"

_RESPONSE_COLUMNS = ["response_id", "feed_id", "ds", "fetched_at", "body"]
_DAY_COUNTS = ["responses", "documents", "elements", "rejected", "silver_rows"]

DAY_STATUS_SCHEMA = ", ".join(
    ["ds date", "status string", *(f"{name} bigint" for name in _DAY_COUNTS)]
)


class FeedLoad:
    """The feed's lake tables and the steps that load them."""

    def __init__(self, lake: Lake, warehouse: Warehouse | None = None):
        self.lake = lake
        self.warehouse = warehouse or LakeWarehouse(lake)
        self.documents = lake.feed_documents
        self.errors = lake.feed_errors
        self.silver = lake.feed_history
        self.quarantine = lake.feed_quarantine
        self.day_status = lake.table("status", "oos_days")

    def adopt(self, history: DataFrame) -> int:
        """Initialize silver from an existing append-only history, and return the row count.

        Each day is deduplicated once, here, so that the daily publish needs no shuffle.
        """
        return self.silver.replace(
            history.select("feed_date", "product_id", "ds").distinct()
        )

    def run(
        self,
        responses: DataFrame,
        days: Sequence[date],
        history: DataFrame | None = None,
    ) -> None:
        """Load the given days' responses into bronze and silver, then republish the full history.

        On a lake's first load, pass `history` to initialize silver in parallel with the bronze step.
        """
        responses = responses.filter(is_in_days("ds", days))
        load_day = max(days, default=date.today())
        attempt = self.lake.log.begin(JOB, load_day)
        land_step = partial(attempt.step, TABLE, BRONZE, lambda: self.land(responses))
        run_in_parallel(
            self.lake.spark,
            (
                [land_step]
                if history is None
                else [land_step, partial(self.adopt, history)]
            ),
        )
        attempt.step(
            TABLE,
            SILVER,
            lambda: self.refine(responses, days, self.documents.read_days(days)),
        )
        attempt.step(
            TABLE, WAREHOUSE, lambda: self.publish(self.silver.read(), load_day)
        )
        attempt.finish()

    def land(self, responses: DataFrame) -> WriteCounts:
        """Upsert the latest document and the latest error per feed and day into separate bronze tables.

        Each is stored as a row with the logical path `folder/file_name`, to avoid writing millions
        of small files. Existing rows are kept unless a later response supersedes them.
        """
        non_null_responses = repartition_if_small(
            responses.select(_RESPONSE_COLUMNS).filter(F.col("body").isNotNull())
        )
        prefix = F.when(F.col("kind") == feed.DATA, "").otherwise("Error_")
        candidates = non_null_responses.withColumn(
            "kind", feed.classify_body(F.col("body"))
        ).withColumns(
            {
                "folder": format_day_folder_column(F.col("ds")),
                "file_name": F.concat(
                    prefix, F.col("ds").cast("string"), F.lit(".json")
                ),
            }
        )
        table_filters = {
            self.documents: F.col("kind") == feed.DATA,
            self.errors: F.col("kind") != feed.DATA,
        }
        days = (
            get_distinct_days(responses)
            if any(table.exists() for table in table_filters)
            else []
        )

        def upsert(table: DatePartitionedTable) -> int:
            rows = candidates.filter(table_filters[table])
            if table.exists():
                rows = rows.unionByName(table.read_days(days))
            return table.replace_days(feed.get_latest_responses(rows))

        # Cache so that each body is parsed only once across both writes.
        with cached(candidates, eagerly=False):
            return WriteCounts(
                *run_in_parallel(
                    self.lake.spark, [partial(upsert, table) for table in table_filters]
                )
            )

    def refine(
        self,
        responses: DataFrame,
        days: Sequence[date],
        documents: DataFrame | None = None,
    ) -> WriteCounts:
        """Overwrite the silver rows of days that have a document, and write a status row for every day.

        `documents` defaults to the current documents in `responses`. Rows are deduplicated within each
        day, and invalid elements are quarantined. Days without a document keep their existing rows.
        """
        responses = responses.filter(is_in_days("ds", days))
        if documents is None:
            documents = feed.get_current_documents(responses)
        return self.store_elements(responses, days, feed.read_elements(documents))

    def store_elements(
        self, responses: DataFrame, days: Sequence[date], elements: DataFrame
    ) -> WriteCounts:
        """Write already parsed elements as described in `refine`. `responses` is used only for the status counts."""
        observation = Observation()
        elements = materialize(
            elements.observe(observation, F.collect_set("ds").alias("days"))
        )
        loaded_days = observation.get["days"]
        row_count, rejected_count, status = run_in_parallel(
            self.lake.spark,
            [
                lambda: self.silver.replace_days(
                    feed.get_valid_elements(elements).distinct(), loaded_days
                ),
                lambda: self.quarantine.replace_days(
                    feed.get_invalid_elements(elements), loaded_days
                ),
                # Collect the status (one row per day) now, but write it only after the data is written.
                lambda: self.lake.spark.createDataFrame(
                    _compute_day_status(days, responses, elements).toArrow()
                ),
            ],
        )
        self.day_status.replace_where(is_in_days("ds", days), status.coalesce(1))
        return WriteCounts(row_count, rejected_count)

    def publish(self, history: DataFrame, load_day: date) -> WriteCounts:
        """Overwrite the fact table with a silver history, using the declared column names."""
        facts = history.withColumnRenamed("feed_date", "oos_date")
        return publish(self.lake, self.warehouse, facts, FACT_OOS, load_day)

    def republish(
        self, load_day: date, history: DataFrame | None = None
    ) -> WriteCounts:
        """Publish `history` (the current silver table by default) and log it as a separate load."""
        if history is None:
            history = self.silver.read_or_empty(feed.HISTORY_SCHEMA)
        return self.lake.log.single_step(
            JOB, load_day, TABLE, WAREHOUSE, lambda: self.publish(history, load_day)
        )

    def loaded_days(self) -> list[date]:
        """Return the days that were loaded into silver from at least one document."""
        return (
            get_distinct_days(self.day_status.read().filter("status = 'loaded'"))
            if self.day_status.exists()
            else []
        )

    def backfill(
        self,
        fetch_responses: Callable[[Sequence[date]], DataFrame],
        first_day: date,
        last_day: date,
        days_per_step: int = 60,
        through_bronze: bool = False,
    ) -> DataFrame:
        """Load the missing days from `first_day` to `last_day` into silver, and return the range's status rows.

        A day's status is written after its rows, so a restart repeats at most one batch. Days that had no
        data are fetched again. With `through_bronze`, responses are landed first and silver is built from
        bronze, which includes documents that the service no longer returns.
        """
        if first_day > last_day:
            raise ValueError(
                f"a backfill cannot run from {first_day} back to {last_day}"
            )
        loaded_days = set(self.loaded_days())
        for days in batched(
            (
                day
                for day in days_between(first_day, last_day)
                if day not in loaded_days
            ),
            days_per_step,
        ):
            responses = fetch_responses(days).filter(is_in_days("ds", days))
            if through_bronze:
                self.land(responses)
            self.refine(
                responses,
                days,
                self.documents.read_days(days) if through_bronze else None,
            )
        return self.day_status.read().filter(F.col("ds").between(first_day, last_day))


def _compute_day_status(
    days: Sequence[date], responses: DataFrame, elements: DataFrame
) -> DataFrame:
    is_element = F.col("response_id").isNotNull()
    is_valid = F.col("element_index").isNotNull() & F.col("reason").isNull()
    rows = elements.drop("element")
    for df in (
        responses.select("ds", F.lit(True).alias("is_response")),
        create_days_df(rows.sparkSession, days),
    ):
        rows = rows.unionByName(df, allowMissingColumns=True)
    return rows.groupBy("ds").agg(
        F.when(F.bool_or(is_element), "loaded").otherwise("no_data").alias("status"),
        F.count("is_response").alias("responses"),
        F.count_if(is_element & (F.zeroifnull("element_index") == 0)).alias(
            "documents"
        ),
        F.count("element_index").alias("elements"),
        F.count("reason").alias("rejected"),
        F.count_distinct(F.when(is_valid, F.col("feed_date")), "product_id").alias(
            "silver_rows"
        ),
    )


def oos_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every day that has responses on top of the existing history, and return the published facts."""
    responses = read_table(spark, sf_dir, "oos_responses")
    load = FeedLoad(Lake.trial(spark))
    load.run(
        responses,
        get_distinct_days(responses),
        read_table(spark, sf_dir, "oos_history"),
    )
    return load.warehouse.read(FACT_OOS.name)


def oos_bronze_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all responses in bronze, and return the stored documents and errors."""
    load = FeedLoad(Lake.trial(spark))
    load.land(read_table(spark, sf_dir, "oos_responses"))
    landed = load.documents.read().unionByName(load.errors.read())
    return landed.select(
        "feed_id", "folder", "file_name", "response_id", "kind", "body"
    )


def oos_silver_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every day into an empty silver table, rerun the latest day, and return the table."""
    responses = read_table(spark, sf_dir, "oos_responses")
    days = get_distinct_days(responses)
    load = FeedLoad(Lake.trial(spark))
    load.refine(responses, days)
    load.refine(responses, days[-1:])
    return load.silver.read().select("ds", "feed_date", "product_id")


def fact_oos_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stored history as is, and return the fact table."""
    load = FeedLoad(Lake.trial(spark))
    load.republish(FIRST_LOAD_DAY, read_table(spark, sf_dir, "oos_history"))
    return load.warehouse.read(FACT_OOS.name)


def oos_element_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the invalid elements of all documents, including superseded ones."""
    documents = feed.get_all_documents(read_table(spark, sf_dir, "oos_responses"))
    quarantine = Lake.trial(spark).feed_quarantine
    quarantine.replace(feed.get_invalid_elements(feed.read_elements(documents)))
    return quarantine.read().drop("element")
