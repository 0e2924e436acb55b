"""Data quality checks on source order rows and on how the load processes them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import month_start
from larder.model.shop import FIRST_ORDER_DAY
from larder.model.warehouse import FACT_ORDERS
from larder.operators.ordering import with_preceding_maxima
from larder.operators.rules import NullPolicy, keep_since
from larder.operators.validation import is_rejected
from larder.sources.named_tables import read_table


def _sum_units_if(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("quantity"))))


def compare_null_policies(orders: DataFrame) -> DataFrame:
    """Count the rows and units that each null policy would keep in silver, by month."""

    def summarize_policy(policy: NullPolicy) -> Column:
        is_kept = policy.keeps(orders.columns, FACT_ORDERS.columns)
        return F.struct(
            F.lit(policy.value).alias("null_policy"),
            "order_month",
            F.count_if(is_kept).alias("kept_rows"),
            F.count_if(~is_kept).alias("dropped_rows"),
            _sum_units_if(is_kept).alias("kept_units"),
        )

    orders_since_cutoff = orders.transform(keep_since("order_date", FIRST_ORDER_DAY))
    by_month = orders_since_cutoff.withColumn(
        "order_month", month_start("order_date")
    ).groupBy("order_month")
    return by_month.agg(
        F.array(*map(summarize_policy, NullPolicy)).alias("outcomes")
    ).select(F.inline("outcomes"))


def reconcile_layers(orders: DataFrame) -> DataFrame:
    """Count each order date's source rows by status: excluded by cutoff, dropped for nulls, rejected or published."""
    status = (
        F.when(
            F.col("order_date").isNull() | (F.col("order_date") < FIRST_ORDER_DAY),
            "cut_off",
        )
        .when(~NullPolicy.REQUIRED.keeps(orders.columns, FACT_ORDERS.columns), "null")
        .when(is_rejected(orders, FACT_ORDERS), "rejected")
        .otherwise("published")
    )
    status_totals = orders.groupBy("order_date", status.alias("fate")).agg(
        F.count("*").alias("rows"), F.sum("quantity").alias("quantity")
    )

    def count_rows_with_status(name: str) -> Column:
        return F.sum(F.when(F.col("fate") == name, F.col("rows")).otherwise(0)).alias(
            f"{name}_rows"
        )

    return status_totals.groupBy("order_date").agg(
        F.sum("rows").alias("source_rows"),
        *map(count_rows_with_status, ("cut_off", "null", "rejected", "published")),
        _sum_units_if(F.lit(True)).alias("source_units"),
        _sum_units_if(F.col("fate") == "published").alias("published_units"),
    )


def find_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have duplicate rows or reference more than one client, date or store."""
    order_lines = orders.filter(F.col("order_id").isNotNull())
    header_columns = {
        "client_count": "client_id",
        "date_count": "order_date",
        "store_count": "store_id",
    }
    # Pre-aggregating by the header columns reduces each order to about one row before the shuffle.
    header_counts = (
        order_lines.groupBy("order_id", *header_columns.values())
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("line_count"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in header_columns.items()
            ),
        )
    )
    duplicate_counts = (
        order_lines.groupBy(order_lines.columns)
        .count()
        .filter(F.col("count") > 1)
        .groupBy("order_id")
        .agg(F.sum(F.col("count") - 1).alias("repeated_rows"))
    )
    return (
        header_counts.join(duplicate_counts, "order_id", "left")
        .select(
            "order_id",
            "line_count",
            F.zeroifnull("repeated_rows").alias("repeated_rows"),
            *header_columns,
        )
        .filter((F.col("repeated_rows") > 0) | (F.greatest(*header_columns) > 1))
    )


def find_backdated_orders(orders: DataFrame) -> DataFrame:
    """Return orders dated before their `high_water_date`, the latest date among orders with a lower id."""
    order_lines = orders.dropna(subset=["order_id", "order_date"])
    headers = order_lines.groupBy("order_id").agg(
        F.max("order_date").alias("order_date")
    )
    return (
        with_preceding_maxima(
            headers, ["order_id"], {"high_water_date": F.col("order_date")}
        )
        .withColumn("days_late", F.datediff("high_water_date", "order_date"))
        .filter(F.col("days_late") > 0)
    )


def orders_null_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each of the three null policies keeps and drops, by month."""
    return compare_null_policies(read_table(spark, sf_dir, "shop_orders"))


def orders_layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile order row counts from source to warehouse, by date."""
    return reconcile_layers(read_table(spark, sf_dir, "shop_orders"))


def order_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report source orders with duplicate or conflicting lines."""
    return find_inconsistent_orders(read_table(spark, sf_dir, "shop_orders"))


def orders_backdated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the backdated orders that an incremental load by date would miss."""
    return find_backdated_orders(read_table(spark, sf_dir, "shop_orders"))
