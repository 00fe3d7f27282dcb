"""Reference statement for the drivers of profit changes, over the landed lines."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

PROFIT_CHANGE_DRIVERS_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
yearly AS (
    SELECT product_id, order_year, sum(quantity)::DOUBLE AS q, sum(profit) AS p, sum(sales / (1 - discount)) AS l,
           sum(sales / (1 - discount) - sales) AS r, sum(sales - profit) AS c
    FROM lines
    WHERE product_id IS NOT NULL AND order_year IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL AND quantity > 0 AND discount < 1
    GROUP BY ALL),
later AS (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly)
SELECT product_id, order_year::BIGINT AS order_year, coalesce(b.p, 0) AS profit_before, coalesce(a.p, 0) AS profit_after,
       coalesce((a.q - b.q) * b.p / b.q, coalesce(a.p, 0) - coalesce(b.p, 0)) AS volume_effect,
       coalesce(a.q * (a.l / a.q - b.l / b.q), 0) AS price_effect,
       coalesce(a.q * (b.r / b.q - a.r / a.q), 0) AS discount_effect,
       coalesce(a.q * (b.c / b.q - a.c / a.q), 0) AS cost_effect
FROM yearly a FULL JOIN later b USING (product_id, order_year)
WHERE order_year > (SELECT min(order_year) FROM yearly) AND order_year <= (SELECT max(order_year) FROM yearly)
"""
