"""Maintenance of the out-of-stock history: compaction, merging into one row per stock-out, and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.days import get_distinct_days
from larder.operators.ordering import with_preceding_sums
from larder.operators.sizing import cluster_for_write
from larder.session import run_in_parallel
from larder.sources import feed
from larder.sources.named_tables import read_table
from larder.storage.lake import Lake
from larder.storage.scratch import materialize
from larder.storage.tables import DatePartitionedTable
from larder.storage.tiered_table import TieredTable

PAGE_SIZE = 100

_SILVER_COLUMNS = ["feed_date", "product_id", "ds"]


def compact_history(history: DataFrame, silver: DatePartitionedTable) -> DataFrame:
    """Overwrite silver with each day's distinct, complete rows, and return per-day counts of the rows removed.

    `history` may be read from `silver` itself, which is replaced atomically at the end. A day is flagged
    as a suspected rerun if every one of its rows is duplicated.
    """
    row_counts = materialize(
        history.groupBy(_SILVER_COLUMNS).agg(F.count("*").alias("copies"))
    )
    is_complete = F.col("feed_date").isNotNull() & F.col("product_id").isNotNull()
    silver.replace(row_counts.filter(is_complete).drop("copies"))
    return row_counts.groupBy("ds").agg(
        F.sum("copies").alias("rows_before"),
        F.sum(F.when(is_complete, 0).otherwise(F.col("copies"))).alias("null_rows"),
        F.sum(F.when(is_complete, F.col("copies") - 1).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.count_if(is_complete).alias("rows_after"),
        (F.min("copies") > 1).alias("rerun_suspected"),
    )


def merge_reports(stock_outs: TieredTable, reports: DataFrame) -> None:
    """Upsert silver rows into a table with one row per product and day, rewriting only the affected months.

    The table keeps the first and last `ds` that reported each pair, so merges are idempotent and
    order-independent.
    """
    rows = reports.select(
        "product_id",
        F.col("feed_date").alias("oos_date"),
        F.col("ds").alias("first_ds"),
        F.col("ds").alias("last_ds"),
    ).dropna()
    months = {day.replace(day=1) for day in get_distinct_days(rows, "oos_date")}
    if stock_outs.exists():
        rows = rows.unionByName(stock_outs.read(months))
    merged = rows.groupBy("product_id", "oos_date").agg(
        F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds")
    )
    stock_outs.replace_months(merged, months)


def merge_responses(
    stock_outs: TieredTable, quarantine: DatePartitionedTable, responses: DataFrame
) -> None:
    """Upsert the valid elements of the responses' current documents, and overwrite the quarantine for those days."""
    elements = materialize(feed.read_elements(feed.get_current_documents(responses)))
    run_in_parallel(
        responses.sparkSession,
        [
            lambda: merge_reports(stock_outs, feed.get_valid_elements(elements)),
            lambda: quarantine.replace_days(
                feed.get_invalid_elements(elements), get_distinct_days(elements)
            ),
        ],
    )


def encode_pages(history: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Sort and paginate each day's distinct, complete rows into numbered documents in the feed's JSON format."""
    rows = history.select(_SILVER_COLUMNS).dropna().distinct()
    numbered = with_preceding_sums(
        rows, ["feed_date", "product_id"], {"before": F.lit(1)}, within=["ds"]
    )
    page_no = (F.expr(f"before div {page_size:d}") + 1).cast("int")
    element = F.struct(F.col("feed_date").cast("string").alias("date"), "product_id")
    return numbered.groupBy("ds", page_no.alias("page_no")).agg(
        F.count("*").cast("int").alias("elements"),
        F.to_json(F.sort_array(F.collect_list(element))).alias("body"),
    )


def export_history(
    history: DataFrame, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write the paginated history to a new folder as UTF-8 text, one document per line, and return the pages."""
    pages = materialize(encode_pages(history, page_size))
    sorted_pages = cluster_for_write(pages, "ds").sortWithinPartitions("ds", "page_no")
    sorted_pages.select("ds", "body").write.partitionBy("ds").text(path)
    return pages


def oos_silver_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the append-only history, and return per-day counts of null and duplicate rows."""
    return compact_history(
        read_table(spark, sf_dir, "oos_history"), Lake.trial(spark).feed_history
    )


def fact_oos_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a table of distinct stock-outs from the history, merge in the responses, and return the table."""
    lake = Lake.trial(spark)
    stock_outs = lake.distinct_stock_outs
    merge_reports(stock_outs, read_table(spark, sf_dir, "oos_history"))
    merge_responses(
        stock_outs, lake.feed_quarantine, read_table(spark, sf_dir, "oos_responses")
    )
    return stock_outs.read()


def oos_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the history as feed documents, so that past days can be replayed."""
    return export_history(
        read_table(spark, sf_dir, "oos_history"),
        Lake.trial(spark).path("export", "oos"),
    )
