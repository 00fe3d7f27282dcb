"""SQL statements (DuckDB dialect) of the quality checks, used by the tests
as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, CLEAN_LINES_SQL, _WS, _date

DATASET_OVERVIEW_SQL = CLEAN_LINES_CTE + """
SELECT count(*)::BIGINT AS rows, 25::BIGINT AS columns, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT product_id)::BIGINT AS products
FROM clean
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT ((SELECT count(*) FROM order_lines)
        - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingested_at, source_file) FROM order_lines)))::BIGINT
       AS duplicate_rows
"""

_CLEAN_COLS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
               "segment", "country", "region", "state", "city", "postal_code", "category", "sub_category",
               "product_id", "product_name", "sales", "quantity", "discount", "profit", "order_year",
               "order_month", "order_yearmonth", "ship_days"]

NULL_COUNTS_SQL = CLEAN_LINES_CTE + ", counts AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in _CLEAN_COLS) + """ FROM clean)
SELECT column_name, null_count FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

_MEASURES = CLEAN_LINES_CTE + """,
vals AS (UNPIVOT (SELECT sales::DOUBLE AS sales, quantity::DOUBLE AS quantity, discount::DOUBLE AS discount,
                         profit::DOUBLE AS profit FROM clean)
         ON sales, quantity, discount, profit INTO NAME measure VALUE value),
ms AS (SELECT * FROM (VALUES ('sales'), ('quantity'), ('discount'), ('profit')) t(measure))
"""


def _r2(x):
    return f"round_even({x} * 100, 0) / 100 + 0.0"


NUMERIC_SUMMARY_SQL = _MEASURES + f"""
SELECT ms.measure, coalesce(count(value), 0)::BIGINT AS count, {_r2('avg(value)')} AS mean,
       {_r2('stddev_samp(value)')} AS std, {_r2('min(value)')} AS min,
       {_r2('quantile_cont(value, 0.25)')} AS p25, {_r2('quantile_cont(value, 0.5)')} AS p50,
       {_r2('quantile_cont(value, 0.75)')} AS p75, {_r2('max(value)')} AS max
FROM ms LEFT JOIN vals USING (measure) GROUP BY ms.measure
"""

REPEATED_LANDINGS_SQL = """
WITH ids AS (SELECT row_id, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files
             FROM order_lines GROUP BY row_id HAVING count(*) > 1),
versions AS (SELECT row_id, count(*)::BIGINT AS versions
             FROM (SELECT DISTINCT * EXCLUDE (ingested_at, source_file) FROM order_lines) GROUP BY row_id)
SELECT ids.row_id, copies, files, versions FROM ids JOIN versions USING (row_id)
"""

CUSTOMER_IDENTITY_CONFLICTS_SQL = CLEAN_LINES_CTE + """,
v AS (SELECT customer_id, count(*)::BIGINT AS variants FROM
        (SELECT DISTINCT customer_id, customer_name, segment FROM clean
         WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL)
      GROUP BY customer_id HAVING count(*) > 1),
l AS (SELECT customer_id, count(*)::BIGINT AS lines FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT v.customer_id, variants, lines FROM v JOIN l USING (customer_id)
"""

PRODUCT_NAME_CONFLICTS_SQL = CLEAN_LINES_CTE + """
SELECT product_id, count(DISTINCT product_name)::BIGINT AS names, count(*)::BIGINT AS lines
FROM clean WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_name) > 1
"""

_ODATE = _date("order_date").rsplit(" AS ", 1)[0]

QUARANTINE_BAD_LINES_SQL = f"""
SELECT row_id, source_file, ingested_at, reason FROM (
  SELECT row_id, source_file, ingested_at, CASE
    WHEN ({_ODATE}) IS NULL THEN 'bad_order_date'
    WHEN coalesce(regexp_replace(order_id, '^{_WS}+|{_WS}+$', '', 'g'), '') = '' THEN 'missing_order_id'
    WHEN coalesce(regexp_replace(customer_id, '^{_WS}+|{_WS}+$', '', 'g'), '') = '' THEN 'missing_customer_id'
  END AS reason FROM order_lines)
WHERE reason IS NOT NULL
"""

MONTH_GAPS_CHECK_SQL = CLEAN_LINES_SQL
