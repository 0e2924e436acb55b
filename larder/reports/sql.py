"""DuckDB reference queries that the tests compare with this package's exact reports."""

from larder.model.sql import (
    OUT_OF_STOCK_DAYS,
    LINES,
    NEW_AISLES,
    NEW_DEPARTMENTS,
    PRODUCTS,
)

_MONTH = "date_trunc('month', order_date)::DATE"

DENORMALIZED_LINES_SQL = f"""
SELECT order_id, order_date, quantity, client_id, fullname, product_id, product_name,
       if(a.aisle_id IS NULL, new_a.aisle, a.aisle) AS aisle,
       if(d.department_id IS NULL, new_d.department, d.department) AS department, store_name
FROM {LINES} l
LEFT JOIN shop_clients USING (client_id)
LEFT JOIN {PRODUCTS} p USING (product_id)
LEFT JOIN shop_stores USING (store_id)
LEFT JOIN shop_aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN {NEW_AISLES} new_a ON new_a.aisle_id = p.aisle_id
LEFT JOIN shop_departments d ON d.department_id = p.department_id
LEFT JOIN {NEW_DEPARTMENTS} new_d ON new_d.department_id = p.department_id
"""

SALES_ROLLUP_SQL = f"""
SELECT CASE grouping(order_month, department_id, aisle_id)
           WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       order_month, department_id, aisle_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT client_id) AS client_count
FROM (SELECT *, {_MONTH} AS order_month FROM {LINES} LEFT JOIN {PRODUCTS} USING (product_id))
GROUP BY ROLLUP (order_month, department_id, aisle_id)
HAVING count(*) > 0
"""

BEST_SELLERS_SQL = f"""
SELECT order_month, aisle_id,
       (row_number() OVER (PARTITION BY order_month, aisle_id ORDER BY units DESC, product_id))::INT AS product_rank,
       product_id, product_name, units
FROM (
    SELECT {_MONTH} AS order_month, aisle_id, product_id, product_name, sum(quantity)::BIGINT AS units
    FROM {LINES} JOIN shop_products USING (product_id) WHERE aisle_id IS NOT NULL GROUP BY ALL
)
QUALIFY product_rank <= 5
"""

MOVING_DEMAND_SQL = f"""
WITH daily AS (SELECT product_id, order_date, sum(quantity)::BIGINT AS units FROM {LINES} GROUP BY ALL)
SELECT a.*, sum(if(a.order_date - b.order_date < 7, b.units, 0))::BIGINT AS units_7d,
       sum(if(a.order_date - b.order_date < 28, b.units, 0))::BIGINT AS units_28d,
       sum(if(a.order_date - b.order_date BETWEEN 7 AND 13, b.units, 0))::BIGINT AS units_previous_7d,
       sum(b.units)::BIGINT AS units_to_date
FROM daily a JOIN daily b ON a.product_id = b.product_id AND b.order_date <= a.order_date
GROUP BY ALL
"""

ABC_CLASSES_SQL = f"""
SELECT product_id, units, product_rank, running / total AS cumulative_share,
       CASE WHEN 5 * (running - units) < 4 * total THEN 'A'
            WHEN 20 * (running - units) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS product_rank, sum(units) OVER ranking AS running, sum(units) OVER () AS total
    FROM (SELECT product_id, sum(quantity)::BIGINT AS units FROM {LINES} GROUP BY ALL HAVING units > 0)
    WINDOW ranking AS (ORDER BY units DESC, product_id)
)
"""

REORDER_RATES_SQL = f"""
SELECT product_id, count(DISTINCT client_id) AS buyers, count(DISTINCT client_id) FILTER (gap > 0) AS repeat_buyers,
       repeat_buyers / buyers AS reorder_rate, median(gap)::DOUBLE AS median_gap_days
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY client_id, product_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT client_id, product_id, order_date FROM {LINES})
)
GROUP BY product_id
"""

RFM_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY units) - 1) // count(*) OVER ())::INT AS volume_score
FROM (
    SELECT client_id, (DATE '2021-11-17' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units
    FROM {LINES} GROUP BY client_id
)
"""

COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT client_id, {_MONTH} AS order_month, min({_MONTH}) OVER (PARTITION BY client_id) AS cohort_month,
           max({_MONTH}) OVER () AS last_month
    FROM {LINES}
),
cells AS (
    SELECT DISTINCT cohort_month, unnest(range(date_diff('month', cohort_month, last_month) + 1))::INT AS months_since
    FROM visits
)
SELECT cohort_month, months_since, count(DISTINCT client_id) AS cohort_size,
       count(DISTINCT client_id) FILTER (date_diff('month', cohort_month, order_month) = months_since)
           AS active_clients,
       active_clients / cohort_size AS retention
FROM cells JOIN visits USING (cohort_month)
GROUP BY cohort_month, months_since
"""

STOCK_OUT_PERIODS_SQL = f"""
WITH days AS {OUT_OF_STOCK_DAYS},
starts AS (SELECT product_id, oos_date AS start_date FROM days EXCEPT SELECT product_id, oos_date + 1 FROM days),
ends AS (SELECT product_id, oos_date AS end_date FROM days EXCEPT SELECT product_id, oos_date - 1 FROM days)
SELECT s.product_id, start_date, end_date, (end_date - start_date + 1)::INT AS days_out,
       (start_date - lag(end_date) OVER (PARTITION BY s.product_id ORDER BY start_date) - 1)::INT
           AS days_since_previous,
       end_date = max(end_date) OVER () AS still_open
FROM starts s ASOF JOIN ends e ON s.product_id = e.product_id AND start_date <= end_date
"""

DEPARTMENT_OOS_RATES_SQL = f"""
SELECT oos_date, department_id, count(*) AS product_count, count(o.product_id) AS out_count,
       out_count / product_count AS oos_rate
FROM (SELECT *, unnest((SELECT list(DISTINCT ds) FROM oos_history)) AS oos_date FROM {PRODUCTS})
LEFT JOIN {OUT_OF_STOCK_DAYS} o USING (product_id, oos_date)
GROUP BY oos_date, department_id
"""

LOST_UNITS_SQL = f"""
WITH observed AS (SELECT DISTINCT ds FROM oos_history WHERE ds >= DATE '2021-02-01'),
missing AS (SELECT product_id, list(oos_date) AS days FROM {OUT_OF_STOCK_DAYS} WHERE oos_date IN (FROM observed) GROUP BY ALL),
totals AS (
    SELECT product_id, len(days)::INT AS days_out, ((SELECT count(*) FROM observed) - len(days))::INT AS days_in,
           coalesce(sum(quantity) FILTER (list_contains(days, order_date)), 0)::BIGINT AS units_out,
           coalesce(sum(quantity) FILTER (NOT list_contains(days, order_date)), 0)::BIGINT AS units_in
    FROM missing LEFT JOIN (FROM {LINES} WHERE order_date IN (FROM observed)) USING (product_id)
    GROUP BY product_id, days
)
SELECT *, greatest(units_in * days_out - units_out * days_in, 0) / nullif(days_in, 0) AS lost_units FROM totals
"""

SUBSTITUTES_SQL = f"""
WITH bought AS (
    SELECT client_id, aisle_id, order_date, product_id, sum(quantity) AS units
    FROM {LINES} JOIN shop_products USING (product_id) WHERE aisle_id IS NOT NULL GROUP BY ALL
),
visits AS (
    SELECT order_date AS oos_date, products,
           lag(products[1]) OVER (PARTITION BY client_id, aisle_id ORDER BY order_date) AS product_id
    FROM (
        SELECT client_id, aisle_id, order_date, list(product_id ORDER BY units DESC, product_id) AS products
        FROM bought GROUP BY ALL
    )
),
taken AS (
    SELECT product_id, unnest(products) AS substitute_id FROM visits JOIN {OUT_OF_STOCK_DAYS} USING (product_id, oos_date)
    WHERE NOT list_contains(products, product_id)
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, substitute_id))::INT AS substitute_rank,
       substitute_id, count(*) AS switches
FROM taken GROUP BY product_id, substitute_id
QUALIFY substitute_rank <= 3
"""
