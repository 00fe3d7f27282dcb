"""Reference statements for product pairs and offers, over the landed lines."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
bought AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

NEXT_PRODUCT_OFFERS_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
bought AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS owned, b.product_id, count(*) AS together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL),
near AS (
    SELECT owned, p.product_id, together / sqrt(a.orders::DOUBLE * b.orders) AS affinity
    FROM pairs p JOIN single a ON a.product_id = owned JOIN single b ON b.product_id = p.product_id),
owners AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
scores AS (
    SELECT o.customer_id, n.product_id, sum(affinity) AS score
    FROM owners o JOIN near n ON n.owned = o.product_id ANTI JOIN owners h ON h.customer_id = o.customer_id AND h.product_id = n.product_id
    GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS offer_rank, product_id, score
FROM scores QUALIFY offer_rank <= 10
"""
