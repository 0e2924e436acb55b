"""The shop's business rules as DuckDB subqueries, used by the reference queries that verify the jobs in tests."""

IN_INT_RANGE = "BETWEEN -2147483648 AND 2147483647"

REMAPPED_DEPARTMENT = "if(department_id IN (1, 2, 3), department_id + 100, department_id) AS department_id"

LINES = """(
    SELECT * FROM shop_orders
    WHERE order_date >= DATE '2021-02-01'
      AND order_id IS NOT NULL AND client_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
)"""

PRODUCTS = f"(SELECT * REPLACE ({REMAPPED_DEPARTMENT}) FROM shop_products)"

PRODUCT_SNAPSHOTS = (
    f"(SELECT DISTINCT * REPLACE ({REMAPPED_DEPARTMENT}) FROM product_snapshots)"
)

NEW_AISLES = "(SELECT 1000 + n AS aisle_id, 'new_aisle' || n AS aisle FROM range(1, 4) numbers(n))"

NEW_DEPARTMENTS = "(SELECT 100 + n AS department_id, 'new_department' || n AS department FROM range(1, 4) numbers(n))"

OUT_OF_STOCK_DAYS = """(
    SELECT DISTINCT product_id, feed_date AS oos_date FROM oos_history
    WHERE product_id IS NOT NULL AND feed_date IS NOT NULL
)"""

PRODUCT_IS_ACCEPTED = f"""(
    product_id {IN_INT_RANGE} AND length(product_name) <= 127 AND aisle_id {IN_INT_RANGE} AND department_id {IN_INT_RANGE}
)"""

ACCEPTED_LINES = f"""(
    SELECT order_id, client_id::INT AS client_id, product_id::INT AS product_id, quantity, order_date
    FROM {LINES} WHERE client_id {IN_INT_RANGE} AND product_id {IN_INT_RANGE}
)"""

ACCEPTED_PRODUCTS = f"""(
    SELECT product_id::INT AS product_id, product_name, aisle_id::INT AS aisle_id, department_id::INT AS department_id
    FROM {PRODUCTS} WHERE {PRODUCT_IS_ACCEPTED}
)"""

ACCEPTED_CLIENTS = f"""(
    SELECT client_id::INT AS client_id, fullname FROM shop_clients
    WHERE client_id {IN_INT_RANGE} AND length(fullname) <= 127
)"""

ACCEPTED_AISLES = f"""(
    SELECT aisle_id::INT AS aisle_id, aisle FROM (FROM shop_aisles UNION ALL FROM {NEW_AISLES})
    WHERE aisle_id {IN_INT_RANGE} AND length(aisle) <= 51
)"""

ACCEPTED_DEPARTMENTS = f"""(
    SELECT department_id::INT AS department_id, department FROM (FROM shop_departments UNION ALL FROM {NEW_DEPARTMENTS})
    WHERE department_id {IN_INT_RANGE} AND length(department) <= 51
)"""
