"""DuckDB reference queries that the tests compare with this package's data quality checks."""

from larder.model.sql import (
    ACCEPTED_AISLES,
    ACCEPTED_CLIENTS,
    ACCEPTED_DEPARTMENTS,
    ACCEPTED_LINES,
    ACCEPTED_PRODUCTS,
    IN_INT_RANGE,
    LINES,
    NEW_AISLES,
    NEW_DEPARTMENTS,
    PRODUCTS,
)
from larder.sources.sql import (
    BASE_TABLES,
    CSV_LINES,
    CSV_ORDERS,
    CURRENT_ELEMENTS,
    DAY_FOLDER_FILES,
    ELEMENTS,
    RESPONSES,
    SNAPSHOT_DAYS,
    parse_date_sql,
    parse_integer_sql,
)


def _rejects_sql(table: str, target: str, **limits: int | str | None) -> str:
    def violation_sql(column: str, limit: int | str | None) -> str:
        limit_check = {
            None: "",
            "int": f"WHEN {column} NOT {IN_INT_RANGE} THEN 'range'",
        }.get(limit, f"WHEN length({column}) > {limit} THEN 'length'")
        return (
            f"'{column}:' || CASE WHEN {column} IS NULL THEN 'null' {limit_check} END"
        )

    violations = ", ".join(
        violation_sql(column, limit) for column, limit in limits.items()
    )
    return f"""
    SELECT '{target}' AS target, {next(iter(limits))} AS row_id, concat_ws('|', {violations}) AS reject_reason
    FROM shop_{table} WHERE reject_reason <> ''
    """


REJECTED_ROWS_SQL = "UNION ALL".join(
    [
        _rejects_sql(
            "orders",
            "fact_orders",
            order_id=None,
            client_id="int",
            product_id="int",
            quantity=None,
            order_date=None,
        ),
        _rejects_sql("clients", "dim_clients", client_id="int", fullname=127),
        _rejects_sql(
            "products",
            "dim_products",
            product_id="int",
            product_name=127,
            aisle_id="int",
            department_id="int",
        ),
        _rejects_sql("aisles", "dim_aisles", aisle_id="int", aisle=51),
        _rejects_sql(
            "departments", "dim_departments", department_id="int", department=51
        ),
    ]
)

_HAS_REQUIRED = "(order_id IS NOT NULL AND client_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)"

NULL_POLICY_OUTCOMES_SQL = f"""
SELECT null_policy, order_month, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       coalesce(sum(quantity) FILTER (kept), 0)::BIGINT AS kept_units
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, quantity,
           unnest(['keep', 'required', 'any']) AS null_policy,
           unnest([true, {_HAS_REQUIRED}, {_HAS_REQUIRED} AND store_id IS NOT NULL]) AS kept
    FROM shop_orders WHERE order_date >= DATE '2021-02-01'
)
GROUP BY ALL
"""

LAYER_RECONCILIATION_SQL = f"""
SELECT order_date, count(*) AS source_rows, count(*) FILTER (NOT in_time) AS cut_off_rows,
       count(*) FILTER (in_time AND NOT complete) AS null_rows,
       count(*) FILTER (in_time AND complete AND NOT fits) AS rejected_rows,
       count(*) FILTER (in_time AND complete AND fits) AS published_rows,
       coalesce(sum(quantity), 0)::BIGINT AS source_units,
       coalesce(sum(quantity) FILTER (in_time AND complete AND fits), 0)::BIGINT AS published_units
FROM (
    SELECT *, coalesce(order_date >= DATE '2021-02-01', false) AS in_time, {_HAS_REQUIRED} AS complete,
           client_id {IN_INT_RANGE} AND product_id {IN_INT_RANGE} AS fits
    FROM shop_orders
)
GROUP BY ALL
"""

INCONSISTENT_ORDERS_SQL = """
SELECT order_id, count(*) AS line_count,
       count(*) - count(DISTINCT (client_id, product_id, quantity, order_date, store_id)) AS repeated_rows,
       count(DISTINCT client_id) AS client_count, count(DISTINCT order_date) AS date_count,
       count(DISTINCT store_id) AS store_count
FROM shop_orders WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING repeated_rows > 0 OR client_count > 1 OR date_count > 1 OR store_count > 1
"""

BACKDATED_ORDERS_SQL = """
SELECT *, max(order_date) OVER (ORDER BY order_id ROWS UNBOUNDED PRECEDING) AS high_water_date,
       (high_water_date - order_date)::INT AS days_late
FROM (SELECT order_id, max(order_date) AS order_date FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL)
QUALIFY order_date < high_water_date
"""


def _orphans_sql(
    table: str, key: str, dimension: str, source_sql: str | None = None
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS missing_id, count(*) AS row_count
    FROM {source_sql or table} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dimension}) GROUP BY ALL
    """


ORPHAN_KEYS_SQL = "UNION ALL".join(
    [
        _orphans_sql("shop_orders", "client_id", "shop_clients"),
        _orphans_sql("shop_orders", "product_id", "shop_products"),
        _orphans_sql("shop_orders", "store_id", "shop_stores"),
        _orphans_sql("oos_history", "product_id", "shop_products"),
        _orphans_sql(
            "shop_products", "aisle_id", f"(FROM shop_aisles UNION FROM {NEW_AISLES})"
        ),
        _orphans_sql(
            "shop_products",
            "department_id",
            f"(FROM shop_departments UNION FROM {NEW_DEPARTMENTS})",
            PRODUCTS,
        ),
    ]
)

KEY_FREQUENCY_HISTOGRAM_SQL = f"""
WITH keys AS (
    SELECT unnest(['client_id', 'product_id', 'order_id', 'order_date']) AS key_name,
           unnest([client_id::VARCHAR, product_id::VARCHAR, order_id::VARCHAR, order_date::VARCHAR]) AS key_value
    FROM {LINES}
)
SELECT key_name, pow(2, floor(log2(n)))::BIGINT AS size_class, count(*) AS key_count, sum(n)::BIGINT AS line_count,
       max(n) AS largest, sum(n) / (SELECT count(*) FROM {LINES}) AS line_share
FROM (SELECT key_name, count(*) AS n FROM keys GROUP BY key_name, key_value)
GROUP BY key_name, size_class
"""


def _profile_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
           min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
           (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
           max(if(typeof(v) = 'VARCHAR', length(v::VARCHAR), NULL))::INT AS max_length
    FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY ALL)
    """


_PROFILED_COLUMNS = {
    "shop_orders": [
        "order_id",
        "client_id",
        "product_id",
        "quantity",
        "order_date",
        "store_id",
    ],
    "shop_clients": ["client_id", "fullname", "location_area_id"],
    "shop_products": ["product_id", "product_name", "aisle_id", "department_id"],
}

COLUMN_PROFILES_SQL = "UNION ALL".join(
    _profile_sql(table, column)
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns
)

FOLDER_INVENTORY_SQL = f"""
WITH files AS (SELECT table_name, ds, is_data, strlen(file_text) AS bytes FROM {DAY_FOLDER_FILES}),
days AS (
    SELECT table_name, unnest((SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM files))::DATE AS ds
    FROM (SELECT DISTINCT table_name FROM files)
)
SELECT table_name, ds, count(*) FILTER (is_data) AS data_files, count(*) FILTER (NOT is_data) AS stray_files,
       sum(if(is_data, bytes, 0))::BIGINT AS total_bytes, max(if(is_data, bytes, 0)) AS largest_bytes,
       data_files = 0 AS missing
FROM days LEFT JOIN files USING (table_name, ds)
GROUP BY table_name, ds
"""

SCHEMA_DRIFT_SQL = rf"""
WITH headers AS (
    SELECT DISTINCT table_name, ds,
           unnest(string_split([line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''][1], ','))
               AS column_name
    FROM {DAY_FOLDER_FILES} WHERE is_data
),
steps AS (
    SELECT *, lag(ds) OVER (PARTITION BY table_name ORDER BY ds) AS previous_ds
    FROM (SELECT DISTINCT table_name, ds FROM headers)
)
SELECT s.table_name, s.ds, previous_ds, column_name, if(max(h.ds) = s.ds, 'added', 'removed') AS change_kind
FROM steps s JOIN headers h ON h.table_name = s.table_name AND h.ds BETWEEN previous_ds AND s.ds
GROUP BY s.table_name, s.ds, previous_ds, column_name
HAVING count(*) = 1
"""

INFERRED_TYPES_SQL = rf"""
SELECT table_name, ds, column_name, count(v) AS filled,
       CASE WHEN filled = 0 THEN 'string'
            WHEN count({parse_integer_sql("v", "INT")}) = filled THEN 'int'
            WHEN count({parse_integer_sql("v")}) = filled THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count({parse_date_sql("v")}) = filled THEN 'date'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT table_name, ds, unnest(header) AS column_name, unnest(if(line_no > 1, fields, [])) AS v
    FROM {CSV_LINES} WHERE len(fields) = len(header)
)
GROUP BY table_name, ds, column_name
"""

REPORT_LAG_SQL = """
SELECT DISTINCT feed_date, lag_days, count(*) OVER (PARTITION BY feed_date, lag_days) AS product_count,
       cume_dist() OVER (PARTITION BY feed_date ORDER BY lag_days) AS known_share
FROM (
    SELECT feed_date, (min(ds) - feed_date)::INT AS lag_days FROM oos_history
    WHERE feed_date IS NOT NULL AND product_id IS NOT NULL GROUP BY feed_date, product_id
)
"""

_LOAD_DAY = "DATE '2021-11-17'"


def _first_expected_day_sql(
    table: str, date_column: str, last_day: str = _LOAD_DAY
) -> str:
    return f"""coalesce((
        SELECT min(d) FROM (
            SELECT d, count(*) FILTER (pause > 92) OVER (ORDER BY d) AS run
            FROM (SELECT {date_column} AS d, d - lag(d) OVER (ORDER BY d) AS pause FROM {table} WHERE d <= {last_day} GROUP BY d)
        ) GROUP BY run ORDER BY count(*) DESC, run DESC LIMIT 1
    ), {last_day})"""


_FIRST_RESPONSE = _first_expected_day_sql("oos_responses", "ds")

_FEED_DAYS = f"""(
    SELECT feed_id, ds, count(response_id) AS responses,
           CASE WHEN count(is_due) = 0 THEN 'unexpected'
                WHEN bool_or(kind = 'data') THEN 'data' WHEN bool_or(kind = 'message') THEN 'no_data'
                WHEN count(kind) > 0 THEN 'invalid' WHEN responses > 0 THEN 'failed' ELSE 'not_asked' END AS outcome
    FROM (
        SELECT feed_id, true AS is_due,
               unnest(generate_series({_FIRST_RESPONSE}, {_LOAD_DAY}, INTERVAL 1 DAY))::DATE AS ds
        FROM (SELECT DISTINCT feed_id FROM oos_responses)
    )
    FULL JOIN {RESPONSES} USING (feed_id, ds)
    GROUP BY feed_id, ds
)"""

FEED_GAPS_SQL = f"FROM {_FEED_DAYS} WHERE outcome NOT IN ('data', 'no_data')"

FEED_HEALTH_SQL = f"""
SELECT feed_id, count(*) FILTER (outcome = 'data') AS data_days, count(*) FILTER (outcome = 'no_data') AS no_data_days,
       count(*) FILTER (outcome = 'invalid') AS invalid_days, count(*) FILTER (outcome = 'failed') AS failed_days,
       count(*) FILTER (outcome = 'not_asked') AS not_asked_days,
       count(*) FILTER (outcome = 'unexpected') AS unexpected_days,
       sum(greatest(responses - 1, 0))::BIGINT AS repeated_requests,
       length(list_max(
           string_split(string_agg(if(outcome IN ('data', 'no_data', 'unexpected'), ',', 'x'), '' ORDER BY ds), ',')
       ))::INT
           AS longest_gap_days,
       max(ds) FILTER (outcome = 'data') AS last_data_ds
FROM {_FEED_DAYS} GROUP BY feed_id
"""

_HISTORY_END = f"""greatest(
    {_FIRST_RESPONSE} - 1, (SELECT max(ds) FROM oos_history WHERE ds <= {_LOAD_DAY})
)"""

DAILY_VOLUMES_SQL = f"""
WITH counts AS (
    SELECT 'shop_orders' AS table_name, order_date AS day, count(*) AS n FROM shop_orders GROUP BY ALL
    UNION ALL SELECT 'oos_responses', ds, count(*) FROM oos_responses GROUP BY ALL
    UNION ALL SELECT 'oos_history', ds, count(*) FROM oos_history GROUP BY ALL
),
spans(table_name, first_day, last_day) AS (
    SELECT 'shop_orders', {_first_expected_day_sql("shop_orders", "order_date")}, {_LOAD_DAY}
    UNION ALL SELECT 'oos_responses', {_FIRST_RESPONSE}, {_LOAD_DAY}
    UNION ALL SELECT 'oos_history', {_first_expected_day_sql("oos_history", "ds", _HISTORY_END)}, {_HISTORY_END}
),
days AS (SELECT table_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans)
SELECT d.table_name, d.day, coalesce(max(c.n) FILTER (c.day = d.day), 0) AS row_count,
       (median(c.n) FILTER (c.day < d.day))::DOUBLE AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN 3 * row_count < 2 * usual_rows THEN 'low'
            WHEN 2 * row_count > 3 * usual_rows THEN 'high' WHEN usual_rows > 0 THEN 'normal' END AS verdict
FROM days d LEFT JOIN counts c ON c.table_name = d.table_name AND d.day - c.day IN (0, 7, 14, 21, 28)
GROUP BY d.table_name, d.day
UNION ALL SELECT *, NULL, 'unexpected' FROM counts ANTI JOIN days USING (table_name, day)
"""

WITHDRAWN_REPORTS_SQL = f"""
SELECT ds, feed_date, product_id FROM {ELEMENTS} WHERE reason IS NULL
EXCEPT SELECT ds, feed_date, product_id FROM {CURRENT_ELEMENTS} WHERE reason IS NULL
"""

REJECT_IMPACT_SQL = f"""
SELECT facts.target, facts.row_id, reject_reason, count(*) AS fact_rows, sum(quantity)::BIGINT AS units
FROM (
    SELECT unnest(['dim_clients', 'dim_products']) AS target, unnest([client_id, product_id]) AS row_id, quantity
    FROM {ACCEPTED_LINES}
) facts
JOIN ({REJECTED_ROWS_SQL}) USING (target, row_id)
GROUP BY ALL
"""

VERIFIED_TABLES_SQL = f"""
SELECT table_name, target, n AS expected_rows, n AS stored_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM (
    SELECT 'orders' AS table_name, 'fact_orders' AS target, count(*) AS n FROM {ACCEPTED_LINES}
    UNION ALL SELECT 'clients', 'dim_clients', count(*) FROM {ACCEPTED_CLIENTS}
    UNION ALL SELECT 'products', 'dim_products', count(*) FROM {ACCEPTED_PRODUCTS}
    UNION ALL SELECT 'aisles', 'dim_aisles', count(*) FROM {ACCEPTED_AISLES}
    UNION ALL SELECT 'departments', 'dim_departments', count(*) FROM {ACCEPTED_DEPARTMENTS}
    UNION ALL SELECT 'stores', 'dim_stores', count(*) FROM shop_stores
)
WHERE table_name IN (SELECT table_name FROM {BASE_TABLES})
"""

INCREMENTAL_MISSES_SQL = f"""
WITH records AS MATERIALIZED (FROM {CSV_ORDERS}),
days AS (SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous_ds FROM {SNAPSHOT_DAYS} WHERE table_name = 'orders'),
marks AS (
    SELECT ds, (SELECT max(order_id) FROM records WHERE records.ds < days.ds) AS high_water_id
    FROM days WHERE previous_ds IS NOT NULL
),
fetched AS (
    SELECT records.* FROM records JOIN marks USING (ds)
    WHERE order_id IS NOT NULL AND coalesce(order_id > high_water_id, true)
),
assumed AS (
    SELECT records.* REPLACE (days.ds AS ds) FROM records JOIN days ON records.ds = previous_ds UNION ALL FROM fetched
)
SELECT *, (SELECT count(*) FROM records r WHERE r.ds = m.ds) AS snapshot_rows,
       (SELECT count(*) FROM fetched r WHERE r.ds = m.ds) AS fetched_rows,
       (SELECT count(*) FROM (FROM records EXCEPT ALL FROM assumed) r WHERE r.ds = m.ds) AS missed_inserts,
       (SELECT count(*) FROM (FROM assumed EXCEPT ALL FROM records) r WHERE r.ds = m.ds) AS missed_deletes
FROM marks m
"""

AMBIGUOUS_KEYS_SQL = f"""
WITH members AS (
    SELECT 'dim_aisles' AS target, aisle_id AS row_id FROM {ACCEPTED_AISLES}
    UNION ALL SELECT 'dim_departments', department_id FROM {ACCEPTED_DEPARTMENTS}
),
facts AS (
    SELECT unnest(['dim_aisles', 'dim_departments']) AS target, unnest([aisle_id, department_id]) AS row_id, quantity
    FROM {ACCEPTED_LINES} JOIN {ACCEPTED_PRODUCTS} USING (product_id)
)
SELECT target, row_id, dimension_rows, count(quantity) AS fact_rows,
       coalesce(sum(quantity * (dimension_rows - 1)), 0)::BIGINT AS overcounted_units
FROM (SELECT *, count(*) AS dimension_rows FROM members GROUP BY ALL HAVING count(*) > 1)
LEFT JOIN facts USING (target, row_id)
GROUP BY ALL
"""
