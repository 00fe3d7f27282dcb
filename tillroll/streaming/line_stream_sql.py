"""SQL statements (DuckDB dialect) of the stream results that differ from
their batch counterparts, used by the tests as independent statements."""

from tillroll.operators.cleaning_sql import PARSED_LINES_SQL

_BUSINESS = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, "
             "region, state, city, postal_code, category, sub_category, product_id, product_name, sales, "
             "quantity, discount, profit")

LATE_ARRIVING_LINES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL.replace(' FROM order_lines', ', ingested_at FROM order_lines')}),
arrivals AS (SELECT {_BUSINESS}, min(ingested_at) AS first_ingested_at FROM parsed GROUP BY {_BUSINESS})
SELECT row_id, order_date, first_ingested_at,
       ((first_ingested_at AT TIME ZONE 'UTC')::DATE - order_date)::BIGINT AS days_late
FROM arrivals
WHERE order_date IS NOT NULL
  AND epoch_us(first_ingested_at) > epoch_us(order_date::TIMESTAMP) + 720::BIGINT * 3600 * 1000000
"""
