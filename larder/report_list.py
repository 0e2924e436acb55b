"""Registry of checks, reports and models for `larder report NAME`. Each takes a SparkSession and a data directory."""

from larder.learning import (
    client_loss,
    demand,
    departments,
    duplicates,
    recommendations,
    segments,
    stock_risk,
)
from larder.mining import baskets
from larder.plans import client_dimension, fact_replay, feed_load, product_dimension
from larder.quality import (
    ambiguous_keys,
    bronze,
    csv_hop,
    declarations,
    feed,
    incremental,
    orders,
    orphans,
    profile,
    skew,
    volumes,
)
from larder.reports import clients, products, sales, sketches, stock, wide_lines
from larder.sources import catalog

_CHECKS = (
    catalog.catalog_table_list,
    catalog.catalog_table_routing,
    bronze.bronze_folder_inventory,
    bronze.bronze_schema_drift,
    bronze.bronze_type_inference,
    csv_hop.shop_csv_hop_losses,
    declarations.warehouse_contract_rejects,
    declarations.warehouse_reject_impact,
    profile.source_column_profile,
    orphans.star_orphan_keys,
    ambiguous_keys.star_ambiguous_keys,
    volumes.daily_volume_check,
    orders.order_consistency_check,
    orders.orders_backdated,
    orders.orders_layer_reconciliation,
    orders.orders_null_policies,
    incremental.orders_incremental_misses,
    fact_replay.fact_orders_changed_days,
    skew.approx_heavy_keys,
    skew.distribution_key_skew,
    skew.extract_range_bounds,
    feed.oos_feed_gaps,
    feed.oos_feed_health,
    feed.oos_report_lag,
    feed.oos_withdrawn_reports,
    feed_load.oos_element_quarantine,
)

_TABLES = (
    product_dimension.product_snapshot_diff,
    product_dimension.dim_products_history,
    product_dimension.orders_as_of_product,
    client_dimension.orders_client_remap,
)

_SALES_AND_STOCK = (
    sales.department_units_rollup,
    sales.top_products_per_aisle,
    products.product_abc_classes,
    products.product_moving_demand,
    products.product_reorder_rate,
    clients.client_cohort_retention,
    clients.client_rfm_scores,
    sketches.approx_distinct_clients,
    sketches.approx_order_size_quantiles,
    stock.oos_lost_units,
    stock.oos_rate_by_department,
    stock.oos_spells,
    stock.oos_substitutes,
    baskets.basket_pairs,
    baskets.copurchase_groups,
    baskets.copurchase_rank,
    baskets.frequent_baskets,
)

_MODELS = (
    demand.product_demand_forecast,
    stock_risk.oos_risk_forecast,
    departments.product_department_fill,
    segments.client_segments,
    recommendations.product_recommendations,
    duplicates.client_fuzzy_duplicates,
    client_loss.oos_effect_on_client_loss,
)

REPORTS = {
    job.__name__: job for job in (*_CHECKS, *_TABLES, *_SALES_AND_STOCK, *_MODELS)
}

# The command stores every result, and this one is too large to write twice.
REPORTS["order_lines_wide"] = wide_lines.read_wide_lines
