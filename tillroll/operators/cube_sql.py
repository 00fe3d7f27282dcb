"""Reference statement for the sales cube, over the landed lines."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

SALES_CUBE_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL})
SELECT order_month, region, category, segment,
       grouping(order_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, grouping(segment) = 1 AS all_segments,
       coalesce(sum(sales), 0) AS sales, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY CUBE (order_month, region, category, segment)
"""
