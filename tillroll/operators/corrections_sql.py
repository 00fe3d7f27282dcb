"""SQL statements (DuckDB dialect) of the restatement merge, used by the
tests as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, _WS
from tillroll.operators.summaries_sql import money_sum

_CORRECTED = CLEAN_LINES_CTE + f""",
corr AS (
  SELECT *, lower(regexp_replace(change_type, '^{_WS}+|{_WS}+$', '', 'g')) AS kind
  FROM (SELECT DISTINCT * FROM line_corrections)
),
counted AS (SELECT * FROM corr WHERE kind IN ('update', 'delete')),
latest AS (
  SELECT row_id,
         arg_max(kind, (changed_at, correction_id)) AS kind,
         count(*)::BIGINT AS corrections, max(changed_at) AS last_changed_at,
         arg_max(sales, (changed_at, correction_id)) FILTER (WHERE sales IS NOT NULL) AS new_sales,
         arg_max(quantity, (changed_at, correction_id)) FILTER (WHERE quantity IS NOT NULL) AS new_quantity,
         arg_max(discount, (changed_at, correction_id)) FILTER (WHERE discount IS NOT NULL) AS new_discount,
         arg_max(profit, (changed_at, correction_id)) FILTER (WHERE profit IS NOT NULL) AS new_profit
  FROM counted GROUP BY row_id
),
corrected AS (
  SELECT c.row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
         region, state, city, postal_code, category, sub_category, product_id, product_name,
         coalesce(l.new_sales, c.sales) AS sales, coalesce(l.new_quantity, c.quantity) AS quantity,
         coalesce(l.new_discount, c.discount) AS discount, coalesce(l.new_profit, c.profit) AS profit,
         order_year, order_month, order_yearmonth, ship_days
  FROM clean c LEFT JOIN latest l ON c.row_id = l.row_id
  WHERE l.kind IS NULL OR l.kind <> 'delete'
)
"""

APPLY_LINE_CORRECTIONS_SQL = _CORRECTED + "SELECT * FROM corrected"

CORRECTED_MONTHLY_SALES_SQL = _CORRECTED + f""",
months AS (SELECT order_month, {money_sum('sales')} AS sales, {money_sum('profit')} AS profit,
                  count(DISTINCT order_id)::BIGINT AS orders
           FROM corrected WHERE order_month IS NOT NULL GROUP BY order_month)
SELECT order_month, sales, profit, orders,
       avg(sales) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sales_3m_avg
FROM months
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT correction_id, row_id, changed_at, change_type FROM (SELECT DISTINCT * FROM line_corrections)
WHERE row_id NOT IN (SELECT DISTINCT row_id FROM order_lines)
"""

RESTATEMENT_AUDIT_SQL = _CORRECTED + """
SELECT c.row_id, c.order_id, l.kind AS action, l.corrections, l.last_changed_at,
       c.sales AS sales_before, CASE WHEN l.kind <> 'delete' THEN coalesce(l.new_sales, c.sales) END AS sales_after,
       c.quantity AS quantity_before,
       CASE WHEN l.kind <> 'delete' THEN coalesce(l.new_quantity, c.quantity) END AS quantity_after,
       c.discount AS discount_before,
       CASE WHEN l.kind <> 'delete' THEN coalesce(l.new_discount, c.discount) END AS discount_after,
       c.profit AS profit_before,
       CASE WHEN l.kind <> 'delete' THEN coalesce(l.new_profit, c.profit) END AS profit_after
FROM clean c JOIN latest l ON c.row_id = l.row_id
WHERE l.kind = 'delete'
   OR coalesce(l.new_sales, c.sales) IS DISTINCT FROM c.sales
   OR coalesce(l.new_quantity, c.quantity) IS DISTINCT FROM c.quantity
   OR coalesce(l.new_discount, c.discount) IS DISTINCT FROM c.discount
   OR coalesce(l.new_profit, c.profit) IS DISTINCT FROM c.profit
"""
