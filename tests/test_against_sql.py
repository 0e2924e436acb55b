"""Compare every job that has an exact result with its DuckDB reference query on each test dataset."""

import pytest

from larder.mining import baskets
from larder.mining import sql as mining_sql
from larder.plans import (
    bronze_snapshot,
    calendar_load,
    catch_up,
    client_dimension,
    csv_refresh,
    database_publish,
    erasure,
    fact_replay,
    feed_files,
    feed_load,
    feed_upkeep,
    product_dimension,
    shop_load,
)
from larder.plans import sql as plans_sql
from larder.quality import (
    ambiguous_keys,
    bronze,
    declarations,
    feed,
    incremental,
    orders,
    orphans,
    profile,
    skew,
    verification,
    volumes,
)
from larder.quality import sql as quality_sql
from larder.reports import clients, products, sales, stock, wide_lines
from larder.reports import sql as reports_sql
from larder.sources import catalog
from larder.sources import sql as sources_sql
from larder.streaming import (
    feed_ingest,
    order_files,
    orders_while_out,
    product_upsert,
    stock_alerts,
    store_totals,
)
from larder.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql

EXACT_JOBS = {
    shop_load.shop_daily_load: plans_sql.LOAD_AUDIT_SQL,
    bronze_snapshot.shop_bronze_snapshot: plans_sql.CSV_SNAPSHOT_TOTALS_SQL,
    shop_load.fact_orders_load: plans_sql.PUBLISHED_ORDERS_SQL,
    shop_load.dim_products_load: plans_sql.PUBLISHED_PRODUCTS_SQL,
    shop_load.dim_clients_load: plans_sql.PUBLISHED_CLIENTS_SQL,
    shop_load.dim_aisles_load: plans_sql.PUBLISHED_AISLES_SQL,
    shop_load.dim_departments_load: plans_sql.PUBLISHED_DEPARTMENTS_SQL,
    shop_load.dim_stores_load: plans_sql.PUBLISHED_STORES_SQL,
    calendar_load.dim_time_build: plans_sql.CALENDAR_SQL,
    feed_load.oos_daily_load: plans_sql.RELOADED_STOCK_OUTS_SQL,
    feed_load.oos_bronze_landing: plans_sql.LANDED_RESPONSES_SQL,
    feed_load.oos_silver_append: plans_sql.FEED_SILVER_SQL,
    feed_load.fact_oos_publish: plans_sql.PUBLISHED_STOCK_OUTS_SQL,
    csv_refresh.orders_silver_from_csv: plans_sql.LATEST_CSV_ORDERS_SQL,
    csv_refresh.products_silver_from_csv: plans_sql.LATEST_CSV_PRODUCTS_SQL,
    csv_refresh.clients_silver_from_csv: plans_sql.DAILY_CSV_CLIENTS_SQL,
    catch_up.products_catch_up: plans_sql.BACKFILLED_DAYS_SQL,
    catalog.catalog_table_list: sources_sql.TABLE_LIST_SQL,
    catalog.catalog_table_routing: sources_sql.TABLE_ROUTES_SQL,
    database_publish.warehouse_database_overwrite: plans_sql.PUBLISHED_PRODUCTS_SQL,
    declarations.warehouse_contract_rejects: quality_sql.REJECTED_ROWS_SQL,
    bronze.bronze_type_inference: quality_sql.INFERRED_TYPES_SQL,
    orders.orders_null_policies: quality_sql.NULL_POLICY_OUTCOMES_SQL,
    erasure.bronze_client_erasure: plans_sql.ERASED_FILES_SQL,
    feed_files.oos_day_files_replay: plans_sql.REPLAYED_DAY_FILES_SQL,
    feed_upkeep.oos_json_export: plans_sql.EXPORTED_PAGES_SQL,
    client_dimension.orders_client_remap: plans_sql.REMAPPED_LINES_SQL,
    orders.orders_layer_reconciliation: quality_sql.LAYER_RECONCILIATION_SQL,
    orphans.star_orphan_keys: quality_sql.ORPHAN_KEYS_SQL,
    profile.source_column_profile: quality_sql.COLUMN_PROFILES_SQL,
    orders.order_consistency_check: quality_sql.INCONSISTENT_ORDERS_SQL,
    orders.orders_backdated: quality_sql.BACKDATED_ORDERS_SQL,
    skew.distribution_key_skew: quality_sql.KEY_FREQUENCY_HISTOGRAM_SQL,
    bronze.bronze_folder_inventory: quality_sql.FOLDER_INVENTORY_SQL,
    bronze.bronze_schema_drift: quality_sql.SCHEMA_DRIFT_SQL,
    feed_load.oos_element_quarantine: plans_sql.INVALID_ELEMENTS_SQL,
    feed.oos_report_lag: quality_sql.REPORT_LAG_SQL,
    product_dimension.product_snapshot_diff: plans_sql.PRODUCT_CHANGES_SQL,
    product_dimension.dim_products_merge: plans_sql.MERGED_PRODUCTS_SQL,
    product_dimension.dim_products_history: plans_sql.PRODUCT_VERSIONS_SQL,
    product_dimension.orders_as_of_product: plans_sql.LINES_AS_OF_SQL,
    csv_refresh.order_snapshot_delta: plans_sql.ORDER_DELTAS_SQL,
    client_dimension.dim_clients_inferred_members: plans_sql.CLIENTS_WITH_INFERRED_SQL,
    feed_upkeep.fact_oos_merge: plans_sql.MERGED_STOCK_OUTS_SQL,
    feed_upkeep.oos_silver_compaction: plans_sql.COMPACTION_REPORT_SQL,
    wide_lines.order_lines_wide: reports_sql.DENORMALIZED_LINES_SQL,
    sales.department_units_rollup: reports_sql.SALES_ROLLUP_SQL,
    sales.top_products_per_aisle: reports_sql.BEST_SELLERS_SQL,
    products.product_moving_demand: reports_sql.MOVING_DEMAND_SQL,
    products.product_abc_classes: reports_sql.ABC_CLASSES_SQL,
    products.product_reorder_rate: reports_sql.REORDER_RATES_SQL,
    clients.client_rfm_scores: reports_sql.RFM_SCORES_SQL,
    clients.client_cohort_retention: reports_sql.COHORT_RETENTION_SQL,
    baskets.basket_pairs: mining_sql.PAIR_RULES_SQL,
    stock.oos_spells: reports_sql.STOCK_OUT_PERIODS_SQL,
    stock.oos_rate_by_department: reports_sql.DEPARTMENT_OOS_RATES_SQL,
    stock.oos_lost_units: reports_sql.LOST_UNITS_SQL,
    stock.oos_substitutes: reports_sql.SUBSTITUTES_SQL,
    feed_ingest.stream_oos_feed_ingest: streaming_sql.REPORTED_PAIRS_SQL,
    order_files.stream_order_files_ingest: streaming_sql.ORDER_FILE_COUNTS_SQL,
    product_upsert.stream_dim_products_upsert: streaming_sql.CURRENT_PRODUCTS_SQL,
    store_totals.stream_store_daily_units: streaming_sql.STORE_TOTALS_SQL,
    stock_alerts.stream_oos_alerts: streaming_sql.STOCK_ALERTS_SQL,
    orders_while_out.stream_orders_while_oos: streaming_sql.OUT_OF_STOCK_LINES_SQL,
    baskets.copurchase_groups: mining_sql.LINKED_GROUPS_SQL,
    baskets.copurchase_rank: mining_sql.CENTRALITY_SQL,
    baskets.frequent_baskets: mining_sql.FREQUENT_SETS_SQL,
    fact_replay.fact_orders_changed_days: plans_sql.REWRITTEN_ORDER_DATES_SQL,
    volumes.daily_volume_check: quality_sql.DAILY_VOLUMES_SQL,
    feed.oos_feed_gaps: quality_sql.FEED_GAPS_SQL,
    feed.oos_feed_health: quality_sql.FEED_HEALTH_SQL,
    feed.oos_withdrawn_reports: quality_sql.WITHDRAWN_REPORTS_SQL,
    declarations.warehouse_reject_impact: quality_sql.REJECT_IMPACT_SQL,
    verification.shop_load_verification: quality_sql.VERIFIED_TABLES_SQL,
    incremental.orders_incremental_misses: quality_sql.INCREMENTAL_MISSES_SQL,
    ambiguous_keys.star_ambiguous_keys: quality_sql.AMBIGUOUS_KEYS_SQL,
}


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "tables",
    [
        "odd_tables",
        pytest.param("sample_tables", marks=pytest.mark.thorough),
        pytest.param("empty_tables", marks=pytest.mark.thorough),
    ],
)
def test_job_matches_reference_sql(spark, request, tables, job):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), EXACT_JOBS[job], folder)


# On a cluster, these jobs' dimension tables exceed the broadcast threshold, so Spark uses a different join strategy.
JOBS_WITH_LARGE_JOINS = [
    baskets.basket_pairs,
    baskets.copurchase_groups,
    baskets.frequent_baskets,
    client_dimension.orders_client_remap,
    declarations.warehouse_reject_impact,
    orders.orders_backdated,
    orders_while_out.stream_orders_while_oos,
    product_dimension.orders_as_of_product,
    sales.department_units_rollup,
    stock.oos_substitutes,
    wide_lines.order_lines_wide,
]


@pytest.mark.thorough
@pytest.mark.parametrize("job", JOBS_WITH_LARGE_JOINS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, sample_tables, without_broadcasts, job
):
    assert_matches_sql(job(spark, sample_tables), EXACT_JOBS[job], sample_tables)
