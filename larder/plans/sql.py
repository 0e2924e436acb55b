"""Reference DuckDB SQL for the outputs of this package's jobs, used as expected results in tests."""

from larder.model.sql import (
    ACCEPTED_AISLES,
    ACCEPTED_CLIENTS,
    ACCEPTED_DEPARTMENTS,
    ACCEPTED_LINES,
    ACCEPTED_PRODUCTS,
    IN_INT_RANGE,
    LINES,
    REMAPPED_DEPARTMENT,
    PRODUCT_IS_ACCEPTED,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
)
from larder.sources.sql import (
    BASE_TABLES,
    CSV_CLIENTS,
    CSV_ORDER_LINES,
    CSV_ORDERS,
    CSV_PRODUCTS,
    CURRENT_DOCUMENTS,
    CURRENT_ELEMENTS,
    ELEMENTS,
    RESPONSES,
    SNAPSHOT_DAYS,
    parse_integer_sql,
)

PUBLISHED_ORDERS_SQL = f"SELECT * FROM {ACCEPTED_LINES}"
PUBLISHED_PRODUCTS_SQL = f"SELECT * FROM {ACCEPTED_PRODUCTS}"
PUBLISHED_CLIENTS_SQL = f"SELECT * FROM {ACCEPTED_CLIENTS}"
PUBLISHED_AISLES_SQL = f"SELECT * FROM {ACCEPTED_AISLES}"
PUBLISHED_DEPARTMENTS_SQL = f"SELECT * FROM {ACCEPTED_DEPARTMENTS}"
PUBLISHED_STORES_SQL = "SELECT * FROM shop_stores"

LOAD_AUDIT_SQL = f"""
WITH counts(table_name, bronze_rows, silver_rows, warehouse_rows) AS (
    SELECT 'orders', count(*), (SELECT count(*) FROM {LINES}), (SELECT count(*) FROM {ACCEPTED_LINES}) FROM shop_orders
    UNION ALL SELECT 'clients', count(*), count(*), (SELECT count(*) FROM {ACCEPTED_CLIENTS}) FROM shop_clients
    UNION ALL SELECT 'products', count(*), count(*), (SELECT count(*) FROM {ACCEPTED_PRODUCTS}) FROM shop_products
    UNION ALL SELECT 'aisles', count(*), count(*) + 3, (SELECT count(*) FROM {ACCEPTED_AISLES}) FROM shop_aisles
    UNION ALL SELECT 'departments', count(*), count(*) + 3, (SELECT count(*) FROM {ACCEPTED_DEPARTMENTS})
              FROM shop_departments
    UNION ALL SELECT 'stores', count(*), count(*), count(*) FROM shop_stores
)
SELECT DISTINCT table_name, target, bronze_rows, silver_rows, silver_rows - warehouse_rows AS rejected_rows,
       warehouse_rows
FROM {BASE_TABLES} JOIN counts USING (table_name)
"""


def _csv_column_totals_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, '{table}/2021/2021_11/2021_11_17' AS folder, unnest(totals)
    FROM (
        SELECT {{
            'row_count': count(*),
            'null_count': count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')),
            'code_points': if(typeof(min(COLUMNS(*))) = 'VARCHAR',
                              coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0)::BIGINT, NULL)
        }} AS "\\0"
        FROM shop_{table}
    ) UNPIVOT (totals FOR column_name IN (COLUMNS(*)))
    """


CSV_SNAPSHOT_TOTALS_SQL = "UNION ALL".join(
    map(
        _csv_column_totals_sql,
        ["orders", "clients", "products", "aisles", "departments", "stores"],
    )
)

CALENDAR_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT order_date AS d FROM shop_orders UNION ALL SELECT feed_date FROM oos_history)
)
SELECT d AS action_date, isodow(d)::INT AS day_week, day(d)::INT AS day_month,
       (d - date_trunc('quarter', d)::DATE + 1)::INT AS day_quarter, dayofyear(d)::INT AS day_year,
       dayname(d) AS day_name, ((day_month + 6) // 7)::INT AS week_month, ((day_quarter + 6) // 7)::INT AS week_quarter,
       week(d)::INT AS week_year, (month(d) - 3 * quarter(d) + 3)::INT AS month_quarter, month(d)::INT AS month_year,
       monthname(d) AS month_name, quarter(d)::INT AS quarter_year, 'Q' || quarter(d) AS quarter_name,
       year(d)::INT AS "year"
FROM days
"""

BACKFILLED_DAYS_SQL = f"""
SELECT ds, strftime(ds, 'products/%Y/%Y_%-m/%Y_%-m_%-d') AS folder, count(*) AS bronze_rows,
       count(*) FILTER (ds = latest) AS silver_rows,
       count(*) FILTER (ds = latest AND {PRODUCT_IS_ACCEPTED}) AS warehouse_rows
FROM (SELECT *, max(ds) OVER () AS latest FROM product_snapshots)
GROUP BY ds
"""

FEED_SILVER_SQL = f"SELECT DISTINCT ds, feed_date, product_id FROM {CURRENT_ELEMENTS} WHERE reason IS NULL"

RELOADED_STOCK_OUTS_SQL = f"""
SELECT product_id::INT AS product_id, feed_date AS oos_date
FROM (
    SELECT ds, feed_date, product_id FROM oos_history WHERE ds NOT IN (SELECT ds FROM {CURRENT_DOCUMENTS})
    UNION {FEED_SILVER_SQL}
)
WHERE feed_date IS NOT NULL AND product_id {IN_INT_RANGE}
"""

PUBLISHED_STOCK_OUTS_SQL = f"""
SELECT product_id::INT AS product_id, feed_date AS oos_date FROM oos_history
WHERE feed_date IS NOT NULL AND product_id {IN_INT_RANGE}
"""

LANDED_RESPONSES_SQL = f"""
SELECT feed_id, strftime(ds, '%Y/%Y_%-m/%Y_%-m_%-d') AS folder,
       if(kind = 'data', '', 'Error_') || ds || '.json' AS file_name, response_id, kind, body
FROM {RESPONSES} WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY fetched_at DESC, response_id DESC) = 1
"""

INVALID_ELEMENTS_SQL = f"SELECT response_id, ds, element_index, reason FROM {ELEMENTS} WHERE reason IS NOT NULL"

COMPACTION_REPORT_SQL = """
SELECT ds, count(*) AS rows_before, count(*) FILTER (NOT is_complete) AS null_rows,
       count(*) FILTER (is_complete AND copy_no > 1) AS repeated_rows,
       count(*) FILTER (is_complete AND copy_no = 1) AS rows_after, bool_and(copies > 1) AS rerun_suspected
FROM (
    SELECT ds, feed_date IS NOT NULL AND product_id IS NOT NULL AS is_complete,
           row_number() OVER same AS copy_no, count(*) OVER same AS copies
    FROM oos_history WINDOW same AS (PARTITION BY ds, feed_date, product_id)
)
GROUP BY ds
"""

MERGED_STOCK_OUTS_SQL = f"""
SELECT product_id, feed_date AS oos_date, min(ds) AS first_ds, max(ds) AS last_ds
FROM (SELECT ds, feed_date, product_id FROM oos_history UNION {FEED_SILVER_SQL})
WHERE product_id IS NOT NULL AND feed_date IS NOT NULL
GROUP BY ALL
"""

EXPORTED_PAGES_SQL = """
SELECT ds, page_no, count(*)::INT AS elements,
       '[' || string_agg('{"date":"' || feed_date || '","product_id":' || product_id || '}', ','
                         ORDER BY feed_date, product_id) || ']' AS body
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY ds ORDER BY feed_date, product_id) + 99) // 100)::INT AS page_no
    FROM (SELECT DISTINCT * FROM oos_history WHERE feed_date IS NOT NULL AND product_id IS NOT NULL)
)
GROUP BY ds, page_no
"""

LATEST_CSV_ORDERS_SQL = f"""
SELECT * EXCLUDE (ds) FROM {CSV_ORDER_LINES}
WHERE ds = (SELECT max(ds) FROM {SNAPSHOT_DAYS} WHERE table_name = 'orders')
"""

LATEST_CSV_PRODUCTS_SQL = f"""
SELECT product_id, product_name, aisle_id, {REMAPPED_DEPARTMENT} FROM {CSV_PRODUCTS}
WHERE ds = (SELECT max(ds) FROM {SNAPSHOT_DAYS} WHERE table_name = 'products')
"""

DAILY_CSV_CLIENTS_SQL = f"SELECT * FROM {CSV_CLIENTS}"

ORDER_DELTAS_SQL = f"""
WITH records AS MATERIALIZED (FROM {CSV_ORDERS}),
days AS (SELECT ds, lead(ds) OVER (ORDER BY ds) AS next_ds FROM {SNAPSHOT_DAYS} WHERE table_name = 'orders'),
later AS (FROM records WHERE ds IN (SELECT next_ds FROM days)),
earlier AS (SELECT records.* REPLACE (next_ds AS ds) FROM records JOIN days USING (ds) WHERE next_ds IS NOT NULL)
SELECT *, count(*) AS delta FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""

REWRITTEN_ORDER_DATES_SQL = f"""
WITH facts AS MATERIALIZED (
    SELECT * EXCLUDE (store_id) FROM {CSV_ORDER_LINES} WHERE client_id {IN_INT_RANGE} AND product_id {IN_INT_RANGE}
),
days AS (SELECT ds, lead(ds) OVER (ORDER BY ds) AS next_ds FROM {SNAPSHOT_DAYS} WHERE table_name = 'orders'),
earlier AS (SELECT facts.* REPLACE (next_ds AS ds) FROM facts JOIN days USING (ds) WHERE next_ds IS NOT NULL),
changed AS (
    SELECT DISTINCT ds, order_date
    FROM ((FROM facts EXCEPT ALL FROM earlier) UNION ALL (FROM earlier EXCEPT ALL FROM facts))
)
SELECT *, (SELECT count(*) FROM earlier e WHERE e.ds = c.ds AND e.order_date = c.order_date) AS rows_before,
       (SELECT count(*) FROM facts f WHERE f.ds = c.ds AND f.order_date = c.order_date) AS rows_after
FROM changed c
"""

PRODUCT_CHANGES_SQL = """
WITH copies AS (SELECT DISTINCT * FROM product_snapshots),
days AS (SELECT ds, lead(ds) OVER (ORDER BY ds) AS next_ds FROM (SELECT DISTINCT ds FROM copies)),
b AS (FROM copies WHERE ds IN (SELECT next_ds FROM days)),
a AS (SELECT copies.* REPLACE (next_ds AS ds) FROM copies JOIN days USING (ds) WHERE next_ds IS NOT NULL)
SELECT ds, product_id,
       CASE WHEN a.ds IS NULL THEN 'insert' WHEN b.ds IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       if(change_kind = 'update', concat_ws(',',
           if(a.product_name IS DISTINCT FROM b.product_name, 'product_name', NULL),
           if(a.aisle_id IS DISTINCT FROM b.aisle_id, 'aisle_id', NULL),
           if(a.department_id IS DISTINCT FROM b.department_id, 'department_id', NULL)), NULL) AS changed_columns,
       if(b.ds IS NULL, a.product_name, b.product_name) AS product_name,
       if(b.ds IS NULL, a.aisle_id, b.aisle_id) AS aisle_id,
       if(b.ds IS NULL, a.department_id, b.department_id) AS department_id
FROM a FULL JOIN b USING (ds, product_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

MERGED_PRODUCTS_SQL = f"""
SELECT product_id,
       if(b.product_id IS NULL, a.product_name, b.product_name) AS product_name,
       if(b.product_id IS NULL, a.aisle_id, b.aisle_id) AS aisle_id,
       if(b.product_id IS NULL, a.department_id, b.department_id) AS department_id,
       CASE WHEN a.product_id IS NULL THEN 'insert'
            WHEN b.product_id IS NULL THEN 'delete'
            WHEN a.product_name IS DISTINCT FROM b.product_name OR a.aisle_id IS DISTINCT FROM b.aisle_id
                 OR a.department_id IS DISTINCT FROM b.department_id THEN 'update'
            ELSE 'keep' END AS merge_action,
       if(merge_action = 'keep', a.ds, DATE '2021-11-17') AS updated_on
FROM (FROM {PRODUCT_SNAPSHOTS} QUALIFY ds = max(ds) OVER ()) a FULL JOIN {PRODUCTS} b USING (product_id)
"""

PRODUCT_VERSIONS_SQL = f"""
WITH days AS (SELECT ds, row_number() OVER (ORDER BY ds) AS n FROM (SELECT DISTINCT ds FROM product_snapshots)),
runs AS (
    SELECT product_id, product_name, aisle_id, department_id, min(ds) AS valid_from, max(n) + 1 AS n
    FROM (
        SELECT *,
               n - row_number() OVER (PARTITION BY product_id, product_name, aisle_id, department_id ORDER BY n) AS run
        FROM {PRODUCT_SNAPSHOTS} JOIN days USING (ds)
    )
    GROUP BY product_id, product_name, aisle_id, department_id, run
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY valid_from))::INT AS version_no,
       product_name, aisle_id, department_id, valid_from, ds AS valid_to, ds IS NULL AS is_current
FROM runs LEFT JOIN days USING (n)
"""

LINES_AS_OF_SQL = f"""
SELECT order_id, l.product_id, quantity, order_date, d.ds AS snapshot_ds, p.ds IS NOT NULL AS listed,
       aisle_id, department_id
FROM {LINES} l
ASOF LEFT JOIN (SELECT DISTINCT ds FROM product_snapshots) d ON l.order_date >= d.ds
LEFT JOIN {PRODUCT_SNAPSHOTS} p ON p.ds = d.ds AND p.product_id = l.product_id
"""

CLIENTS_WITH_INFERRED_SQL = f"""
SELECT client_id, fullname, false AS inferred FROM shop_clients
UNION SELECT client_id, 'unknown', true FROM {LINES} WHERE client_id NOT IN (SELECT client_id FROM shop_clients)
"""

REMAPPED_LINES_SQL = f"""
WITH named AS (SELECT *, lower(regexp_replace(trim(fullname, ' '), ' +', ' ', 'g')) AS name FROM shop_clients),
moves AS (
    SELECT client_id, min(client_id) OVER (PARTITION BY name, location_area_id) AS first_id
    FROM named WHERE name <> '' AND location_area_id IS NOT NULL
)
SELECT order_id, l.client_id AS source_client_id, coalesce(first_id, l.client_id) AS client_id,
       product_id, quantity, order_date
FROM {LINES} l LEFT JOIN moves USING (client_id)
"""

REPLAYED_DAY_FILES_SQL = """
SELECT ds, strftime(ds, '%Y/%Y_%-m/%Y_%-m_%-d/%Y-%m-%d.json') AS file_path, feed_date, product_id
FROM (SELECT DISTINCT ds FROM oos_history)
LEFT JOIN (SELECT DISTINCT * FROM oos_history WHERE COLUMNS(*) IS NOT NULL) USING (ds)
"""

ERASED_FILES_SQL = rf"""
WITH files AS (
    SELECT file_id, regexp_extract_all(file_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^\n])+\n?|\n') AS lines
    FROM bronze_files WHERE file_path LIKE 'clients/%' OR file_path LIKE 'orders/%'
),
lines AS (
    SELECT *, regexp_replace(line, '\r?\n$', '') AS record,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(record || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
),
named AS (
    SELECT *, fields[list_position(arg_min(fields, place) FILTER (record <> '') OVER own, 'client_id')] AS client
    FROM lines WINDOW own AS (PARTITION BY file_id)
),
judged AS (
    SELECT named.*, {parse_integer_sql("client")} IS NOT NULL AND client_id IS NULL AS is_erased
    FROM named LEFT JOIN shop_clients ON client_id = {parse_integer_sql("client")}
)
SELECT file_id, count(*) FILTER (is_erased) AS erased_records,
       greatest(count(*) FILTER (record <> '' AND NOT is_erased) - 1, 0) AS kept_records,
       coalesce(string_agg(line, '' ORDER BY place) FILTER (NOT is_erased), '') AS file_text
FROM files LEFT JOIN judged USING (file_id) GROUP BY file_id
"""
