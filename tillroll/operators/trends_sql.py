"""SQL statements (DuckDB dialect) of the month-grain trend results, used by
the tests as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, money_sum
from tillroll.operators.summaries_sql import MONTHLY_TOTALS_CTE

_MN = "(year({d}) * 12 + month({d}))"

MONTHLY_ROLLING_MEANS_SQL = MONTHLY_TOTALS_CTE + """
SELECT order_month, sales, profit,
       avg(sales) OVER w AS sales_3m_rollavg, avg(profit) OVER w AS profit_3m_rollavg
FROM months WINDOW w AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

MONTHLY_YOY_GROWTH_SQL = MONTHLY_TOTALS_CTE + """
SELECT order_month, sales, profit,
       sales / nullif(lag(sales, 12) OVER w, 0) - 1 AS sales_yoy_growth,
       profit / nullif(lag(profit, 12) OVER w, 0) - 1 AS profit_yoy_growth
FROM months WINDOW w AS (ORDER BY order_month)
"""

MONTHS_SINCE_START_SQL = CLEAN_LINES_CTE + f"""
SELECT order_month, ({_MN.format(d='order_month')} - min({_MN.format(d='order_month')}) OVER ())::BIGINT
       AS months_since_start
FROM (SELECT DISTINCT order_month FROM clean WHERE order_month IS NOT NULL)
"""

MONTH_GAPS_SQL = CLEAN_LINES_CTE + """,
m AS (SELECT DISTINCT order_month FROM clean WHERE order_month IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS missing_month
        FROM m)
SELECT missing_month FROM cal WHERE missing_month NOT IN (SELECT order_month FROM m)
"""

MONTHLY_FEATURES_SQL = MONTHLY_TOTALS_CTE + f"""
SELECT order_month, sales, profit, orders, customers,
       avg(sales) OVER w3 AS sales_3m_rollavg, avg(profit) OVER w3 AS profit_3m_rollavg,
       sales / nullif(lag(sales, 12) OVER w, 0) - 1 AS sales_yoy_growth,
       profit / nullif(lag(profit, 12) OVER w, 0) - 1 AS profit_yoy_growth,
       ({_MN.format(d='order_month')} - min({_MN.format(d='order_month')}) OVER ())::BIGINT AS months_since_start
FROM months
WINDOW w AS (ORDER BY order_month), w3 AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

REGIONAL_MONTHLY_TREND_SQL = CLEAN_LINES_CTE + f""",
g AS (SELECT region, order_month, {money_sum('sales')} AS sales, {_MN.format(d='order_month')} AS mn
      FROM clean WHERE region IS NOT NULL AND order_month IS NOT NULL GROUP BY region, order_month)
SELECT a.region, a.order_month, a.sales,
       (SELECT avg(b.sales) FROM g b WHERE b.region = a.region AND b.mn BETWEEN a.mn - 2 AND a.mn) AS sales_3m_avg,
       a.sales / nullif(y.sales, 0) - 1 AS sales_yoy_growth
FROM g a LEFT JOIN g y ON y.region = a.region AND y.mn = a.mn - 12
"""
