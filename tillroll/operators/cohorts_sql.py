"""SQL statements (DuckDB dialect) of the cohort results, used by the tests
as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, money_sum

_MN = "(year({d}) * 12 + month({d}))"

COHORT_FIELDS_CTE = CLEAN_LINES_CTE + f""",
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM clean
           WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY customer_id),
fields AS (
  SELECT c.*, f.cohort_month,
         ({_MN.format(d='c.order_month')} - {_MN.format(d='f.cohort_month')})::BIGINT AS cohort_index
  FROM clean c LEFT JOIN firsts f ON c.customer_id = f.customer_id
)
"""

COHORT_FIELDS_SQL = COHORT_FIELDS_CTE + """
SELECT row_id, customer_id, order_month, cohort_month, cohort_index FROM fields
"""

COHORT_COUNTS_CTE = COHORT_FIELDS_CTE + """,
counts AS (
  SELECT cohort_month, cohort_index, count(DISTINCT customer_id)::BIGINT AS active_customers
  FROM fields WHERE cohort_month IS NOT NULL AND cohort_index IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT c.*, b.active_customers AS base FROM counts c
  LEFT JOIN counts b ON b.cohort_month = c.cohort_month AND b.cohort_index = 0
)
"""

COHORT_COUNTS_SQL = COHORT_COUNTS_CTE + "SELECT cohort_month, cohort_index, active_customers FROM counts"

COHORT_RETENTION_SQL = COHORT_COUNTS_CTE + """
SELECT cohort_month, cohort_index,
       round_even(active_customers::DOUBLE / base * 10000, 0) / 10000 + 0.0 AS retention
FROM based
"""

COHORT_RETENTION_PCT_SQL = COHORT_COUNTS_CTE + """
SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_index,
       active_customers * 100.0 / base AS retention_pct
FROM based
"""

RETENTION_KPI_SQL = COHORT_COUNTS_CTE + """
SELECT count(DISTINCT cohort_month)::BIGINT AS cohorts, count(DISTINCT cohort_index)::BIGINT AS month_buckets,
       avg(CASE WHEN cohort_index = 1 THEN active_customers::DOUBLE / base END) * 100 AS month1_retention_pct
FROM based
"""

COHORT_REVENUE_SQL = COHORT_FIELDS_CTE + f"""
SELECT cohort_month, cohort_index, {money_sum('sales')} AS sales, {money_sum('profit')} AS profit,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS active_customers
FROM fields WHERE cohort_month IS NOT NULL AND cohort_index IS NOT NULL GROUP BY ALL
"""

ORDER_VALUE_QUINTILES_SQL = CLEAN_LINES_CTE + f""",
totals AS (SELECT order_id, {money_sum('sales')} AS order_total_sales FROM clean
           WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, order_total_sales,
       greatest(1, (5 * (rank() OVER (ORDER BY order_total_sales) - 1) + count(*) OVER () - 2)
                   // (count(*) OVER () - 1))::BIGINT AS value_bin
FROM totals
"""
