"""SQL statements (DuckDB dialect) of the enrichment joins and previews, used
by the tests as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, money_sum
from tillroll.operators.rfm_sql import RFM_SCORES_CTE

_MN = "(year({d}) * 12 + month({d}))"

_FEATURES = f""",
months AS (
  SELECT order_month, {money_sum('sales')} AS sales, {money_sum('profit')} AS profit
  FROM clean WHERE order_month IS NOT NULL GROUP BY order_month
),
mf AS (
  SELECT order_month, sales, profit,
         avg(sales) OVER w3 AS sales_3m_rollavg, avg(profit) OVER w3 AS profit_3m_rollavg,
         sales / nullif(lag(sales, 12) OVER w, 0) - 1 AS sales_yoy_growth,
         profit / nullif(lag(profit, 12) OVER w, 0) - 1 AS profit_yoy_growth,
         ({_MN.format(d='order_month')} - min({_MN.format(d='order_month')}) OVER ())::BIGINT AS months_since_start
  FROM months
  WINDOW w AS (ORDER BY order_month), w3 AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
ot AS (
  SELECT order_id, {money_sum('sales')} AS order_total_sales, {money_sum('profit')} AS order_total_profit,
         count(row_id)::BIGINT AS order_line_items
  FROM clean WHERE order_id IS NOT NULL GROUP BY order_id
),
enriched AS (
  SELECT c.*, CASE WHEN c.sales <> 0 THEN c.profit::DOUBLE / c.sales::DOUBLE END AS profit_margin,
         coalesce(c.discount > 0, false) AS discounted,
         ot.order_total_sales, ot.order_total_profit, ot.order_line_items,
         mf.sales_3m_rollavg, mf.profit_3m_rollavg, mf.sales_yoy_growth, mf.profit_yoy_growth, mf.months_since_start
  FROM clean c LEFT JOIN ot USING (order_id) LEFT JOIN mf USING (order_month)
)
"""

ATTACH_ORDER_TOTALS_SQL = CLEAN_LINES_CTE + _FEATURES + """
SELECT row_id, order_id, order_total_sales, order_total_profit, order_line_items FROM enriched
"""

ATTACH_MONTHLY_FEATURES_SQL = CLEAN_LINES_CTE + _FEATURES + """
SELECT row_id, order_month, sales_3m_rollavg, profit_3m_rollavg, sales_yoy_growth, profit_yoy_growth,
       months_since_start FROM enriched
"""

ORDERS_ENRICHED_SQL = CLEAN_LINES_CTE + _FEATURES + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, region,
       state, city, postal_code, category, sub_category, product_id, product_name, sales, quantity, discount,
       profit, order_year, order_month, order_yearmonth, ship_days, profit_margin, discounted, order_total_sales,
       order_total_profit, order_line_items, sales_3m_rollavg, profit_3m_rollavg, sales_yoy_growth,
       profit_yoy_growth, months_since_start
FROM enriched
"""

ATTACH_RFM_SQL = RFM_SCORES_CTE + """
SELECT c.row_id, c.customer_id, l.recency, l.frequency, l.monetary, l.r_score, l.f_score, l.m_score,
       l.rfm_score, l.rfm_sum, l.segment_rfm, l.first_purchase AS customer_first_purchase
FROM clean c LEFT JOIN labelled l ON c.customer_id = l.customer_id
"""

_DASHBOARD = RFM_SCORES_CTE + _FEATURES + f""",
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM clean
           WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY customer_id),
dash AS (
  SELECT e.row_id, e.order_id, e.order_date, e.ship_date, e.ship_mode, e.ship_days, e.customer_id,
         e.customer_name, e.segment, e.country, e.region, e.state, e.city, e.postal_code, e.category,
         e.sub_category, e.product_id, e.product_name, e.sales, e.quantity, e.discount, e.discounted, e.profit,
         e.profit_margin, e.order_total_sales, e.order_total_profit, e.order_line_items, e.order_year,
         e.order_month, e.order_yearmonth, e.months_since_start, e.sales_3m_rollavg, e.profit_3m_rollavg,
         e.sales_yoy_growth, e.profit_yoy_growth, l.recency, l.frequency, l.monetary, l.r_score, l.f_score,
         l.m_score, l.rfm_score, l.rfm_sum, l.segment_rfm, l.first_purchase AS customer_first_purchase,
         f.cohort_month,
         ({_MN.format(d='e.order_month')} - {_MN.format(d='f.cohort_month')})::BIGINT AS cohort_index
  FROM enriched e LEFT JOIN labelled l ON e.customer_id = l.customer_id
  LEFT JOIN firsts f ON e.customer_id = f.customer_id
)
"""

DASHBOARD_EXPORT_SQL = _DASHBOARD + "SELECT * FROM dash"

SEGMENT_REVENUE_BY_REGION_SQL = _DASHBOARD + f"""
SELECT segment_rfm, region, count(*)::BIGINT AS lines, count(DISTINCT customer_id)::BIGINT AS customers,
       {money_sum('sales')} AS sales, {money_sum('profit')} AS profit
FROM dash WHERE segment_rfm IS NOT NULL AND region IS NOT NULL GROUP BY segment_rfm, region
"""

SORTED_LINES_SQL = CLEAN_LINES_CTE + """
SELECT row_number() OVER (ORDER BY order_date ASC NULLS LAST, row_id)::BIGINT AS position, row_id, order_date
FROM clean
"""

MONTHLY_HEAD_TAIL_SQL = CLEAN_LINES_CTE + _FEATURES + """
SELECT * FROM (
  SELECT 'head' AS "end", row_number() OVER (ORDER BY order_month)::BIGINT AS position, order_month, sales, profit,
         sales_yoy_growth, months_since_start FROM mf)
WHERE position <= 6
UNION ALL
SELECT * FROM (
  SELECT 'tail' AS "end", row_number() OVER (ORDER BY order_month DESC)::BIGINT AS position, order_month, sales,
         profit, sales_yoy_growth, months_since_start FROM mf)
WHERE position <= 6
"""
