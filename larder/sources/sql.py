"""DuckDB SQL reference implementations of this package's readers, used for expected results in tests."""

BASE_TABLES = """(
    SELECT table_schema, table_name, if(table_name = 'orders', 'fact_orders', 'dim_' || table_name) AS target
    FROM source_catalog
    WHERE table_type = 'BASE TABLE' AND table_schema <> 'pg_catalog' AND table_schema <> 'information_schema'
)"""

TABLE_LIST_SQL = f"""
SELECT string_agg(table_name, ',' ORDER BY table_name) AS table_list, count(*) AS table_count FROM {BASE_TABLES}
"""

TABLE_ROUTES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY target) > 1 AS collides, contains(table_name, ',') AS splits FROM {BASE_TABLES}
"""


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string expression as an integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a yyyy-MM-dd date, yielding null if it is invalid."""
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({is_iso_date}, try_cast({expr} AS DATE), NULL)"


RESPONSES = """(
    SELECT * EXCLUDE (document), CASE
        WHEN json_type(document) = 'ARRAY' THEN 'data'
        WHEN list_contains(json_keys(document), 'message') THEN 'message'
        WHEN body IS NOT NULL THEN 'invalid' END AS kind
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM oos_responses)
)"""

CURRENT_DOCUMENTS = f"""(
    FROM {RESPONSES} WHERE kind = 'data'
    QUALIFY row_number() OVER (PARTITION BY ds, feed_id ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

ELEMENTS = f"""(
    WITH arrays AS (
        SELECT response_id, ds, json_extract(if(kind = 'data', body, '[]'), '$[*]') AS items FROM {RESPONSES}
    ),
    items AS (SELECT response_id, ds, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM arrays)
    SELECT response_id, ds, (place - 1)::INT AS element_index,
        {parse_date_sql("(item ->> '$.date')")} AS feed_date,
        {parse_integer_sql("(item -> '$.product_id')::VARCHAR")} AS product_id,
        CASE WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
             WHEN (item ->> '$.date') IS NULL THEN 'date_missing'
             WHEN feed_date IS NULL THEN 'date_invalid'
             WHEN (item ->> '$.product_id') IS NULL THEN 'product_id_missing'
             WHEN product_id IS NULL THEN 'product_id_invalid' END AS reason
    FROM items
)"""

CURRENT_ELEMENTS = f"(FROM {ELEMENTS} WHERE response_id IN (SELECT response_id FROM {CURRENT_DOCUMENTS}))"

DAY_FOLDER_FILES = """(
    SELECT *, len(parts) = 5 AND ends_with(file_path, '.csv') AS is_data
    FROM (
        SELECT *, string_split(file_path, '/') AS parts, parts[1] AS table_name,
               try_strptime(parts[4], '%Y_%m_%d')::DATE AS ds
        FROM bronze_files
    )
    WHERE starts_with(file_path, table_name || strftime(ds, '/%Y/%Y_%-m/%Y_%-m_%-d/'))
)"""

CSV_LINES = rf"""(
    WITH files AS (
        SELECT file_id, table_name, ds,
               regexp_extract_all(file_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^\r\n])+') AS lines
        FROM {DAY_FOLDER_FILES} WHERE is_data
    ),
    lines AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
    split AS (
        SELECT *, [
            nullif(if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
            FOR field IN regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS fields
        FROM lines
    )
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM split
)"""


def _valid_records_sql(table: str, **column_types: str) -> str:
    def field_sql(name: str) -> str:
        return f"fields[list_position(header, '{name}')]"

    def cast_sql(name: str, sql_type: str) -> str:
        return {
            "VARCHAR": field_sql(name),
            "DATE": parse_date_sql(field_sql(name)),
        }.get(sql_type) or parse_integer_sql(field_sql(name), sql_type)

    select_list = ", ".join(
        f"{cast_sql(name, sql_type)} AS {name}"
        for name, sql_type in column_types.items()
    )
    all_fields_valid = " AND ".join(
        f"({field_sql(name)} IS NULL OR {name} IS NOT NULL)" for name in column_types
    )
    return f"""(
        SELECT ds, {select_list} FROM {CSV_LINES}
        WHERE table_name = '{table}' AND line_no > 1 AND len(fields) = len(header) AND {all_fields_valid}
    )"""


CSV_ORDERS = _valid_records_sql(
    "orders",
    order_id="BIGINT",
    client_id="BIGINT",
    product_id="BIGINT",
    quantity="INT",
    order_date="DATE",
    store_id="BIGINT",
)
CSV_PRODUCTS = _valid_records_sql(
    "products",
    product_id="BIGINT",
    product_name="VARCHAR",
    aisle_id="BIGINT",
    department_id="BIGINT",
)
CSV_CLIENTS = _valid_records_sql("clients", client_id="BIGINT", fullname="VARCHAR")

CSV_ORDER_LINES = f"""(
    FROM {CSV_ORDERS} WHERE order_date >= DATE '2021-02-01' AND COLUMNS(* EXCLUDE (store_id)) IS NOT NULL
)"""

SNAPSHOT_DAYS = (
    f"(SELECT DISTINCT table_name, ds FROM {DAY_FOLDER_FILES} WHERE is_data)"
)
