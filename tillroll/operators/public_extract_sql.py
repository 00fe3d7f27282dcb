"""Reference statement for the public extract, over the landed lines."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

_CUSTOMERS = "count(DISTINCT customer_id) OVER (PARTITION BY segment, country, region, state, city)"

PUBLIC_EXTRACT_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
cities AS (SELECT * REPLACE (CASE WHEN {_CUSTOMERS} >= 10 THEN city END AS city) FROM lines),
states AS (SELECT * REPLACE (CASE WHEN {_CUSTOMERS} >= 10 THEN state END AS state) FROM cities),
regions AS (SELECT * REPLACE (CASE WHEN {_CUSTOMERS} >= 10 THEN region END AS region) FROM states),
countries AS (SELECT * REPLACE (CASE WHEN {_CUSTOMERS} >= 10 THEN country END AS country) FROM regions)
SELECT order_month, segment, country, region, state, city, category, sub_category, sales, quantity, discount, profit
FROM countries QUALIFY {_CUSTOMERS} >= 10
"""
