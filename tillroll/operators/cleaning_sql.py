"""SQL statements (DuckDB dialect) of the cleaning rules, used by the tests
as an independent statement of what the clean line table holds.

``CLEAN_LINES_CTE`` defines a ``clean`` relation over a relation named
``order_lines``; other statements append their own SELECT to it.
"""

# White space stripped from both ends of text: Unicode White_Space plus
# U+001C-U+001F, written as an RE2 character class.
_WS = (r"[\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]")

_TEXT = ["order_id", "ship_mode", "customer_id", "customer_name", "segment", "country",
         "region", "state", "city", "postal_code", "category", "sub_category",
         "product_id", "product_name"]


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS {c}"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE END AS {c}")


PARSED_LINES_SQL = (
    "SELECT row_id, " + _trim("order_id") + ", " + _date("order_date") + ", " + _date("ship_date") + ", "
    + ", ".join(_trim(c) for c in _TEXT[1:])
    + ", sales, quantity, discount, profit FROM order_lines"
)

CLEAN_LINES_CTE = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
distinct_lines AS (SELECT DISTINCT * FROM parsed),
clean AS (
  SELECT *,
         year(order_date)::BIGINT AS order_year,
         date_trunc('month', order_date)::DATE AS order_month,
         strftime(order_date, '%Y-%m') AS order_yearmonth,
         (ship_date - order_date)::BIGINT AS ship_days
  FROM distinct_lines
)
"""

CLEAN_LINES_SQL = CLEAN_LINES_CTE + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, region, state, city, postal_code, category, sub_category, product_id,
       product_name, sales, quantity, discount, profit, order_year, order_month,
       order_yearmonth, ship_days
FROM clean
"""


def money_sum(c: str) -> str:
    """Exact money sum as double, 0 when all values are null."""
    return f"coalesce(sum(TRY_CAST({c} AS DECIMAL(38,10))), 0)::DOUBLE"


_MARGIN = "CASE WHEN sales <> 0 THEN profit::DOUBLE / sales::DOUBLE END"

PARSE_ORDER_DATES_SQL = f"SELECT row_id, {_date('order_date')}, {_date('ship_date')} FROM order_lines"

TRIM_TEXT_COLUMNS_SQL = "SELECT row_id, " + ", ".join(_trim(c) for c in _TEXT) + " FROM order_lines"

DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT * FROM ({PARSED_LINES_SQL})"

CALENDAR_FEATURES_SQL = f"""
SELECT row_id, order_date, year(order_date)::BIGINT AS order_year,
       date_trunc('month', order_date)::DATE AS order_month, strftime(order_date, '%Y-%m') AS order_yearmonth
FROM (SELECT row_id, {_date('order_date')} FROM order_lines)
"""

SHIP_DAYS_SQL = f"""
SELECT row_id, (ship_date - order_date)::BIGINT AS ship_days
FROM (SELECT row_id, {_date('order_date')}, {_date('ship_date')} FROM order_lines)
"""

LINE_PROFIT_MARGIN_SQL = f"SELECT row_id, {_MARGIN} AS profit_margin FROM order_lines"

DISCOUNT_FLAG_SQL = "SELECT row_id, coalesce(discount > 0, false) AS discounted FROM order_lines"

CLIPPED_MARGIN_SQL = f"""
SELECT row_id, CASE WHEN m < -1 THEN -1.0 WHEN m > 1 THEN 1.0 ELSE m END AS clipped_margin
FROM (SELECT row_id, {_MARGIN} AS m FROM order_lines)
"""

ROUND_LINE_MEASURES_SQL = """
SELECT row_id, round_even(sales * 100, 0) / 100 + 0.0 AS sales, round_even(discount * 100, 0) / 100 + 0.0 AS discount,
       round_even(profit * 100, 0) / 100 + 0.0 AS profit
FROM order_lines
"""

LOAD_CLEAN_LINES_SQL = CLEAN_LINES_SQL
