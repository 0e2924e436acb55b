"""Batch DuckDB reference queries that give the expected final output of each streaming job in tests."""

from larder.model.sql import OUT_OF_STOCK_DAYS, LINES, PRODUCT_SNAPSHOTS
from larder.sources.sql import (
    CSV_LINES,
    CSV_ORDER_LINES,
    CSV_ORDERS,
    DAY_FOLDER_FILES,
    ELEMENTS,
)

REPORTED_PAIRS_SQL = f"SELECT DISTINCT product_id, feed_date AS oos_date FROM {ELEMENTS} WHERE reason IS NULL"

ORDER_FILE_COUNTS_SQL = f"""
WITH landed AS (
    SELECT ds, count(*) AS file_count FROM {DAY_FOLDER_FILES} WHERE is_data AND table_name = 'orders' GROUP BY ds
),
seen AS (SELECT ds, count(*) AS n FROM {CSV_LINES} WHERE table_name = 'orders' AND line_no > 1 GROUP BY ds),
good AS (SELECT ds, count(*) AS n FROM {CSV_ORDERS} GROUP BY ds),
kept AS (SELECT ds, count(*) AS n, sum(quantity)::BIGINT AS units FROM {CSV_ORDER_LINES} GROUP BY ds)
SELECT ds, file_count, coalesce(seen.n, 0) AS records, records - coalesce(good.n, 0) AS bad_records,
       coalesce(kept.n, 0) AS silver_rows, coalesce(kept.units, 0) AS units
FROM landed LEFT JOIN seen USING (ds) LEFT JOIN good USING (ds) LEFT JOIN kept USING (ds)
"""

CURRENT_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (ds), min(ds) OVER (PARTITION BY product_id) AS first_ds, ds AS last_ds
FROM {PRODUCT_SNAPSHOTS} QUALIFY ds = max(ds) OVER (PARTITION BY product_id)
"""

STORE_TOTALS_SQL = f"""
SELECT store_id, order_date, count(*) AS line_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned
FROM {LINES} GROUP BY ALL
"""

STOCK_ALERTS_SQL = f"""
SELECT product_id, oos_date AS alert_date FROM {OUT_OF_STOCK_DAYS}
QUALIFY lag(oos_date, 6) OVER (PARTITION BY product_id ORDER BY oos_date) = oos_date - 6
"""

OUT_OF_STOCK_LINES_SQL = f"""
SELECT * FROM {LINES} l SEMI JOIN oos_history h ON h.product_id = l.product_id AND h.feed_date = l.order_date
"""
