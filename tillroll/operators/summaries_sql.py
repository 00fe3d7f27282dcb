"""SQL statements (DuckDB dialect) of the grouped summaries over clean lines,
used by the tests as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, money_sum

_RH2 = "(round_even({x} * 100, 0) / 100 + 0.0)"
_RH4 = "(round_even({x} * 10000, 0) / 10000 + 0.0)"


def _r2(x: str) -> str:
    return _RH2.format(x=x)


def _r4(x: str) -> str:
    return _RH4.format(x=x)


_MARGIN = "CASE WHEN sales <> 0 THEN profit::DOUBLE / sales::DOUBLE END"

MONTHLY_TOTALS_CTE = CLEAN_LINES_CTE + f""",
months AS (
  SELECT order_month, {money_sum('sales')} AS sales, {money_sum('profit')} AS profit,
         count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers
  FROM clean WHERE order_month IS NOT NULL GROUP BY order_month
)
"""

MONTHLY_SALES_SQL = MONTHLY_TOTALS_CTE + """
SELECT order_month, sales, profit, orders,
       avg(sales) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sales_3m_avg
FROM months
"""

CATEGORY_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT category, {_r4('s')} AS sales, {_r4('p')} AS profit, orders, {_r4('am')} AS avg_margin,
       {_r4('CASE WHEN s <> 0 THEN p / s END')} AS margin_pct
FROM (SELECT category, {money_sum('sales')} AS s, {money_sum('profit')} AS p,
             count(DISTINCT order_id)::BIGINT AS orders, avg({_MARGIN}) AS am
      FROM clean WHERE category IS NOT NULL GROUP BY category)
"""

REGION_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT region, {_r2('s')} AS sales, {_r2('p')} AS profit, orders, customers,
       {_r2('CASE WHEN s <> 0 THEN p / s * 100 END')} AS margin_pct
FROM (SELECT region, {money_sum('sales')} AS s, {money_sum('profit')} AS p,
             count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers
      FROM clean WHERE region IS NOT NULL GROUP BY region)
"""

ORDER_TOTALS_SQL = CLEAN_LINES_CTE + f"""
SELECT order_id, {money_sum('sales')} AS order_total_sales, {money_sum('profit')} AS order_total_profit,
       count(row_id)::BIGINT AS order_line_items
FROM clean WHERE order_id IS NOT NULL GROUP BY order_id
"""

MONTHLY_CATEGORY_SALES_SQL = CLEAN_LINES_CTE + f"""
SELECT order_month, category, s AS sales, p AS profit, orders, CASE WHEN s <> 0 THEN p / s END AS margin_pct
FROM (SELECT order_month, category, {money_sum('sales')} AS s, {money_sum('profit')} AS p,
             count(DISTINCT order_id)::BIGINT AS orders
      FROM clean WHERE order_month IS NOT NULL AND category IS NOT NULL GROUP BY order_month, category)
"""

MARGIN_BY_DISCOUNT_SQL = CLEAN_LINES_CTE + f"""
SELECT discount, lines, s AS sales, p AS profit, CASE WHEN s <> 0 THEN p / s END AS margin_pct, am AS avg_margin
FROM (SELECT discount, count(*)::BIGINT AS lines, {money_sum('sales')} AS s, {money_sum('profit')} AS p,
             avg({_MARGIN}) AS am
      FROM clean WHERE discount IS NOT NULL GROUP BY discount)
"""

TOP_CUSTOMERS_BY_SALES_SQL = CLEAN_LINES_CTE + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sales DESC, customer_id ASC)::BIGINT AS rank, customer_id, sales, profit, orders
  FROM (SELECT customer_id, {money_sum('sales')} AS sales, {money_sum('profit')} AS profit,
               count(DISTINCT order_id)::BIGINT AS orders
        FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id))
WHERE rank <= 10
"""

LOSS_MAKING_PRODUCTS_SQL = CLEAN_LINES_CTE + f"""
SELECT * FROM (
  SELECT product_id, count(*)::BIGINT AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
         {money_sum('sales')} AS sales, {money_sum('profit')} AS profit
  FROM clean WHERE product_id IS NOT NULL GROUP BY product_id)
WHERE profit < 0
"""

SHIP_DAYS_BY_MODE_SQL = CLEAN_LINES_CTE + """
SELECT ship_mode, count(*)::BIGINT AS lines, avg(ship_days) AS avg_ship_days,
       min(ship_days)::BIGINT AS min_ship_days, max(ship_days)::BIGINT AS max_ship_days,
       count(*) FILTER (WHERE ship_days < 0)::BIGINT AS early_lines
FROM clean WHERE ship_mode IS NOT NULL AND ship_days IS NOT NULL GROUP BY ship_mode
"""

CUSTOMER_ORDER_INTERVALS_SQL = CLEAN_LINES_CTE + """,
days AS (SELECT DISTINCT customer_id, order_date FROM clean
         WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
         FROM days)
SELECT customer_id, count(*)::BIGINT AS order_days, min(order_date) AS first_order, max(order_date) AS last_order,
       CASE WHEN count(*) > 1 THEN (max(order_date) - min(order_date))::DOUBLE / (count(*) - 1) END AS mean_gap_days,
       max(gap)::BIGINT AS max_gap_days
FROM gaps GROUP BY customer_id
"""

SUBCATEGORY_REGION_PROFIT_SQL = CLEAN_LINES_CTE + f""",
subs AS (SELECT DISTINCT sub_category FROM clean WHERE sub_category IS NOT NULL),
regs AS (SELECT DISTINCT region FROM clean WHERE region IS NOT NULL),
cells AS (SELECT sub_category, region, {money_sum('profit')} AS profit FROM clean
          WHERE sub_category IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
totals AS (SELECT sub_category, {money_sum('CASE WHEN region IS NOT NULL THEN profit END')} AS total FROM clean
           WHERE sub_category IS NOT NULL GROUP BY ALL),
pos AS (SELECT sub_category, row_number() OVER (ORDER BY total DESC, sub_category)::BIGINT AS row_position
        FROM totals)
SELECT s.sub_category, r.region, coalesce(c.profit, 0.0) AS profit, pos.row_position
FROM subs s, regs r
LEFT JOIN cells c ON c.sub_category = s.sub_category AND c.region = r.region
JOIN pos ON pos.sub_category = s.sub_category
"""
