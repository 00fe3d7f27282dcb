"""Reference statement for the product forecasts: every month filled in, one row
each, and the fit by centred sums."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

PRODUCT_SALES_FORECAST_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
span AS (SELECT min(order_month) AS low, max(order_month) AS high FROM lines),
months AS (
    SELECT CAST(m AS DATE) AS m, datediff('month', low, m) AS t, month(m) AS season
    FROM (SELECT low, unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS m FROM span)),
sold AS (
    SELECT product_id, order_month, coalesce(sum(sales), 0) AS sales
    FROM lines WHERE product_id IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT p.product_id, t, season, coalesce(s.sales, 0) AS y,
           avg(t) OVER (PARTITION BY p.product_id, season) AS t_mean
    FROM (SELECT DISTINCT product_id FROM sold) p CROSS JOIN months
    LEFT JOIN sold s ON s.product_id = p.product_id AND s.order_month = m),
slopes AS (
    SELECT product_id, sum(y * (t - t_mean)) / sum((t - t_mean) * (t - t_mean)) AS slope FROM filled GROUP BY product_id),
levels AS (
    SELECT product_id, season, avg(y) - slope * avg(t) AS level FROM filled JOIN slopes USING (product_id)
    GROUP BY product_id, season, slope),
ahead AS (
    SELECT CAST(high + to_months(CAST(k AS INTEGER)) AS DATE) AS m, datediff('month', low, high) + k AS t
    FROM span, (SELECT unnest(range(1, 13)) AS k))
SELECT product_id, m AS forecast_month, greatest(level + slope * t, 0) AS forecast_sales
FROM slopes CROSS JOIN ahead JOIN levels USING (product_id)
WHERE season = month(m) AND (SELECT count(*) FROM months) >= 13
"""
