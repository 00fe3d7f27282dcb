"""Reference statement for the customer dimension, over the landed lines."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

CUSTOMER_HISTORY_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}),
days AS (
    SELECT customer_id, order_date, customer_name, segment FROM lines
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date
                               ORDER BY row_id DESC NULLS LAST, customer_name DESC, segment DESC) = 1),
starts AS (
    SELECT *, lag(customer_name) OVER w AS old_name, lag(segment) OVER w AS old_segment
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY old_name IS DISTINCT FROM customer_name OR old_segment IS DISTINCT FROM segment)
SELECT customer_id, customer_name, segment, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS DATE) AS valid_to
FROM starts
"""
