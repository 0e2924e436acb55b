"""Subcommand handlers that run against the configured lake and systems. The CLI prints any returned DataFrame."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import days_between, is_in_days
from larder.model.warehouse import STAR_SCHEMA
from larder.operators.days import DayRange, get_distinct_days, get_expected_range
from larder.plans import (
    calendar_load,
    client_dimension,
    erasure,
    feed_files,
    feed_takeover,
    feed_upkeep,
    product_dimension,
)
from larder.plans import catch_up as missed_days
from larder.plans.csv_refresh import CsvRefresh
from larder.plans.feed_load import FeedLoad
from larder.plans.shop_load import ShopLoad
from larder.quality.feed import GAP_OUTCOMES, find_feed_gaps
from larder.quality.verification import verify_load
from larder.report_list import REPORTS
from larder.settings import Settings, SettingsError
from larder.sinks.database import DatabaseWarehouse
from larder.sources import catalog
from larder.sources.feed import HISTORY_SCHEMA, responses_from_files
from larder.sources.named_tables import read_table
from larder.sources.raw_files import read_raw_files
from larder.storage.load_log import BRONZE
from larder.streaming.feed_ingest import FeedIngest
from larder.streaming.order_files import OrderFilesIngest
from larder.streaming.orders_while_out import OutOfStockOrders
from larder.streaming.product_upsert import ProductUpsert
from larder.streaming.stock_alerts import StockAlerts
from larder.streaming.store_totals import StoreTotals

CSV_REFRESHES = {
    "latest": CsvRefresh.refresh_latest,
    "days": CsvRefresh.rebuild_days,
    "deltas": CsvRefresh.replicate,
}

STREAMS = {
    job.name: job
    for job in (
        FeedIngest,
        OrderFilesIngest,
        OutOfStockOrders,
        ProductUpsert,
        StockAlerts,
        StoreTotals,
    )
}


def list_tables(settings: Settings, options: Namespace) -> None:
    """Print the source tables to load, one per line, so a scheduler can generate tasks from them."""
    for name in settings.source().table_names():
        print(name)


def route_tables(settings: Settings, options: Namespace) -> DataFrame:
    """Show the warehouse target for each source base table, listing name collisions first."""
    return catalog.route_tables(settings.source().catalog()).orderBy(
        F.desc("collides"), "target", "table_schema"
    )


def load_shop(settings: Settings, options: Namespace) -> DataFrame:
    """Load the shop tables through bronze and silver into the warehouse, or resume an interrupted load."""
    source = (
        settings.source()
        if BRONZE in options.layers or options.tables is None
        else None
    )
    load_args = (options.bronze_format, options.null_policy, options.least_share)
    load = ShopLoad(
        source, settings.lake, options.day, settings.warehouse(), *load_args
    )
    load.run(options.tables, options.layers, resume=not options.afresh)
    return load.audit()


def restore_shop(settings: Settings, options: Namespace) -> None:
    """Roll the given silver and warehouse tables back or forward to a retained bronze snapshot."""
    load = ShopLoad(
        None,
        settings.lake,
        options.day,
        settings.warehouse(),
        null_policy=options.null_policy,
    )
    load.restore(options.tables)


def verify_shop(settings: Settings, options: Namespace) -> DataFrame:
    """Reconcile warehouse values against a load date's bronze snapshots and fail on any mismatch."""
    source = settings.source() if options.against_source else None
    load = ShopLoad(
        source,
        settings.lake,
        options.day,
        settings.warehouse(),
        null_policy=options.null_policy,
    )
    results_df = verify_load(load, options.tables)
    if results_df.isEmpty():
        raise SystemExit(f"nothing was published for {options.day}")
    mismatched = [
        row.target
        for row in results_df.collect()
        if row.missing_rows or row.surplus_rows
    ]
    if mismatched:
        raise SystemExit(
            f"rows of {', '.join(mismatched)} differ; they are kept in {settings.lake.root}/verification"
        )
    return results_df


def load_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Fetch one day's stock-outs, load them into bronze and silver, and republish the history."""
    return _load_responses(
        settings, settings.feed_responses([options.day]), [options.day]
    )


def load_calendar(settings: Settings, options: Namespace) -> None:
    """Populate the calendar dimension for the date range of the silver orders and stock-outs."""
    lake = settings.lake
    history = lake.feed_history.read_or_empty(HISTORY_SCHEMA)
    calendar_load.load_calendar(
        lake, settings.warehouse(), lake.silver("orders").read(), history, options.day
    )


def declare_warehouse(settings: Settings, options: Namespace) -> None:
    """Create any star schema tables missing from the warehouse database."""
    warehouse = settings.warehouse()
    if not isinstance(warehouse, DatabaseWarehouse):
        raise SettingsError(
            "the settings lack url in [warehouse]; tables in the lake need no declaring"
        )
    for table_definition in STAR_SCHEMA:
        warehouse.declare(table_definition)


def backfill_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Fetch and load the missing dates in a range, then republish the history."""
    load = FeedLoad(settings.lake, settings.warehouse())
    status = load.backfill(
        settings.feed_responses, options.first, options.last, through_bronze=True
    )
    load.republish(options.last)
    return status.orderBy("ds")


def refetch_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Refetch and load only the feeds and dates that have no usable response in bronze."""
    bronze_df = read_table(settings.spark, settings.lake.root, "oos_responses")
    # A failed request writes nothing to bronze, but its date still has a status record.
    attempted_days = get_distinct_days(FeedLoad(settings.lake).day_status.read())
    end_date = options.last or max(
        (day for day in attempted_days if day <= date.today()), default=date.today()
    )
    expected = DayRange(
        options.first or get_expected_range(attempted_days, end_date).first, end_date
    )
    gaps = find_feed_gaps(
        bronze_df.unionByName(
            settings.feed_requests(attempted_days), allowMissingColumns=True
        ),
        expected,
    )
    responses = settings.pull(gaps.filter(F.col("outcome").isin(GAP_OUTCOMES)))
    return _load_responses(settings, responses, get_distinct_days(responses))


def catch_up(settings: Settings, options: Namespace) -> DataFrame:
    """Backfill a table from saved snapshots. Only the latest is loaded into silver and the warehouse."""
    snapshots = settings.spark.read.parquet(options.snapshots)
    missed_days.backfill_table(
        settings.lake, options.table, snapshots, settings.warehouse()
    )
    return missed_days.summarize_loaded_days(settings.lake, options.table).orderBy("ds")


def refresh_from_csv(settings: Settings, options: Namespace) -> DataFrame:
    """Build silver from raw CSV snapshots: the latest only, all dates, or an incrementally updated replica."""
    files = read_raw_files(settings.spark, options.folder, "*.csv")
    return CSV_REFRESHES[options.keep](CsvRefresh(settings.lake, options.table, files))


def import_feed_files(settings: Settings, options: Namespace) -> DataFrame:
    """Load a feed's historical responses from raw JSON files in date folders."""
    responses = responses_from_files(
        read_raw_files(settings.spark, options.folder, "*.json"), options.feed_id
    )
    return _load_responses(settings, responses, get_distinct_days(responses))


def compact_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Rewrite the silver feed table without duplicates or nulls, first adding older history if provided."""
    silver = settings.lake.feed_history
    history = silver.read_or_empty(HISTORY_SCHEMA)
    if options.history:
        history = history.unionByName(
            settings.spark.read.parquet(options.history).select(history.columns)
        )
    return feed_upkeep.compact_history(history, silver).orderBy("ds")


def take_over_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Migrate a legacy silver feed table that has no load date, then republish the history."""
    load = FeedLoad(settings.lake, settings.warehouse())
    counts = feed_takeover.import_history(load, options.folder, date.today())
    load.republish(date.today())
    return counts


def export_feed(settings: Settings, options: Namespace) -> None:
    """Export the feed history as JSON, either one file per day or in size-limited pages."""
    export = feed_upkeep.export_history if options.pages else feed_files.write_day_files
    export(settings.lake.feed_history.read(), options.folder)


def replay_feed(settings: Settings, options: Namespace) -> DataFrame:
    """Overwrite silver feed partitions from exported daily files, then republish the history."""
    load = FeedLoad(settings.lake, settings.warehouse())
    status = feed_files.replay_day_files(load, options.folder)
    load.republish(date.today())
    return status.orderBy("ds")


def merge_products(settings: Settings, options: Namespace) -> DataFrame:
    """Merge the latest products snapshot into a dimension that retains deleted products."""
    lake = settings.lake
    day = lake.bronze_days("products")[-1]
    dimension = lake.merged_products
    product_dimension.merge_products(
        dimension, lake.bronze("products", day).read(), day
    )
    return dimension.read().groupBy("merge_action").count()


def merge_stock_outs(settings: Settings, options: Namespace) -> None:
    """Merge stock-outs for a range of load dates into a table with one row per product and day."""
    lake = settings.lake
    reports = lake.feed_history.read_days(days_between(options.first, options.last))
    feed_upkeep.merge_reports(lake.distinct_stock_outs, reports)


def infer_clients(settings: Settings, options: Namespace) -> DataFrame:
    """Build the client dimension from silver, adding an inferred member for each client found only in orders."""
    lake = settings.lake
    dimension = lake.complete_clients
    client_dimension.complete_clients(
        dimension, lake.silver("clients").read(), lake.silver("orders").read()
    )
    return dimension.read().groupBy("inferred").count()


def sample_clients(settings: Settings, options: Namespace) -> DataFrame:
    """Write a deterministic sample of the latest clients snapshot, with all their orders, to sample/ in the lake."""
    lake = settings.lake
    clients, orders = (
        read_table(lake.spark, lake.root, name)
        for name in ("shop_clients", "shop_orders")
    )
    return client_dimension.extract_client_sample(lake, clients, orders, options.share)


def erase_clients(settings: Settings, options: Namespace) -> DataFrame:
    """Permanently erase clients from a raw file archive if they are missing from the latest snapshot."""
    clients = read_table(settings.spark, settings.lake.root, "shop_clients")
    if clients.isEmpty():
        raise SystemExit(
            "the newest snapshot lists no client at all; nothing was erased"
        )
    return erasure.erase_unlisted_clients(
        options.archive, clients, settings.lake.erasures
    ).filter("erased_records > 0")


def sql(settings: Settings, options: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse. Put table names in braces, e.g. SELECT * FROM {dim_aisles}"""
    lake = settings.lake
    warehouse = settings.warehouse()
    lake_tables = {
        "fact_oos_distinct": lake.distinct_stock_outs,
        "dim_products_merged": lake.merged_products,
        "dim_clients_complete": lake.complete_clients,
    }
    names = {name for _, name, _, _ in Formatter().parse(options.query) if name}
    tables = {
        name: lake_tables[name].read() if name in lake_tables else warehouse.read(name)
        for name in names
    }
    return settings.spark.sql(options.query, **tables)


def report(settings: Settings, options: Namespace) -> DataFrame:
    """Run a check, report or model, and write its result to reports/NAME in the lake."""
    table = settings.lake.table("reports", options.name)
    table.replace(
        REPORTS[options.name](settings.spark, options.exports or settings.lake.root)
    )
    return table.read()


def stream(settings: Settings, options: Namespace) -> DataFrame:
    """Run a streaming job on files arriving in the given folders, resuming from its checkpoint."""
    job = STREAMS[options.name](settings.lake)
    job.start(*job.watch(*options.folders), every=options.every).awaitTermination()
    return job.result()


def show_log(settings: Settings, options: Namespace) -> DataFrame:
    """Show the logged steps for a load date, including failures."""
    return (
        settings.lake.log.read().filter(F.col("ds") == options.day).orderBy("ended_at")
    )


def _load_responses(
    settings: Settings, responses: DataFrame, days: Sequence[date]
) -> DataFrame:
    load = FeedLoad(settings.lake, settings.warehouse())
    load.run(responses, days)
    return load.day_status.read().filter(is_in_days("ds", days)).orderBy("ds")
