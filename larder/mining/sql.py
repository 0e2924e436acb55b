"""Brute-force DuckDB reference queries that the tests use to verify this package's results."""

from larder.model.sql import LINES

_BASKETS_CTE = f"""
items AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM {LINES}),
products AS MATERIALIZED (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT a, b, together, pa.n AS n_a, pb.n AS n_b
    FROM (
        SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
        FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id <> y.product_id
        GROUP BY ALL HAVING together >= 3
    )
    JOIN products pa ON pa.product_id = a JOIN products pb ON pb.product_id = b
)"""

PAIR_RULES_SQL = f"""
WITH {_BASKETS_CTE}
SELECT a AS product_a, b AS product_b, together, together / n_a AS confidence_ab, together / n_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM items) / (n_a * n_b) AS lift
FROM pairs WHERE a < b
"""

LINKED_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT b, origin FROM reached JOIN pairs ON a = product_id
    WHERE 20 * together >= n_a + n_b - together AND origin < b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
"""

CENTRALITY_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
shares AS MATERIALIZED (
    SELECT a, b, together / sum(together) OVER (PARTITION BY a) AS share, count(DISTINCT a) OVER () AS n FROM pairs
),
scores(iteration, product_id, neighbours, score) AS (
    SELECT 0, a, count(*), 1 / n FROM shares GROUP BY a, n
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON a = product_id WHERE iteration < 20 GROUP BY iteration, b, n
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
"""

FREQUENT_SETS_SQL = f"""
WITH RECURSIVE items AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM {LINES}),
threshold AS MATERIALIZED (SELECT greatest(ceil(count(DISTINCT order_id) / 100000), 5) FROM items),
held(product_ids, set_size, last_id, order_id) AS (
    SELECT product_id::VARCHAR, 1, product_id, order_id FROM items
    UNION ALL
    SELECT product_ids || ',' || product_id, set_size + 1, product_id, order_id
    FROM held JOIN items USING (order_id) WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM threshold)
)
SELECT product_ids, set_size, count(*) AS basket_count FROM held WHERE set_size > 1 GROUP BY ALL
"""
