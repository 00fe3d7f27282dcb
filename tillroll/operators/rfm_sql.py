"""SQL statements (DuckDB dialect) of the RFM results, used by the tests as
independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, money_sum


def _bin(rank: str, n: str) -> str:
    return f"greatest(1, (5 * ({rank} - 1) + {n} - 2) // ({n} - 1))"


RFM_METRICS_CTE = CLEAN_LINES_CTE + f""",
snap AS (SELECT max(order_date) + 1 AS s FROM clean),
metrics AS (
  SELECT customer_id, customer_name, segment,
         ((SELECT s FROM snap) - max(order_date))::BIGINT AS recency,
         count(DISTINCT order_id)::BIGINT AS frequency,
         {money_sum('sales')} AS monetary,
         min(order_date) AS first_purchase, max(order_date) AS last_purchase,
         {money_sum('profit')} AS total_profit
  FROM clean
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
  GROUP BY customer_id, customer_name, segment
)
"""

RFM_METRICS_SQL = RFM_METRICS_CTE + "SELECT * FROM metrics"

RFM_SCORES_CTE = RFM_METRICS_CTE + f""",
ranked AS (
  SELECT *,
         rank() OVER (ORDER BY recency) AS r_rank, count(recency) OVER () AS r_n,
         rank() OVER (ORDER BY monetary) AS m_rank, count(monetary) OVER () AS m_n,
         row_number() OVER (ORDER BY frequency, customer_id, customer_name, segment) AS f_rank,
         count(*) OVER () AS f_n
  FROM metrics
),
scored AS (
  SELECT customer_id, customer_name, segment, recency, frequency, monetary,
         first_purchase, last_purchase, total_profit,
         CASE WHEN recency IS NOT NULL THEN 6 - {_bin('r_rank', 'r_n')} END::BIGINT AS r_score,
         {_bin('f_rank', 'f_n')}::BIGINT AS f_score,
         CASE WHEN monetary IS NOT NULL THEN {_bin('m_rank', 'm_n')} END::BIGINT AS m_score
  FROM ranked
),
coded AS (
  SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
         (r_score + f_score + m_score)::BIGINT AS rfm_sum
  FROM scored
),
labelled AS (
  SELECT *, CASE
    WHEN r_score IS NULL OR f_score IS NULL OR m_score IS NULL THEN NULL
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 3 THEN 'Cant Lose Them'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
    WHEN r_score >= 3 AND f_score <= 2 AND m_score <= 2 THEN 'Promising'
    ELSE 'Needs Attention' END AS segment_rfm
  FROM coded
)
"""

FREQUENCY_RANK_SQL = RFM_METRICS_CTE + """
SELECT customer_id, customer_name, segment, frequency,
       row_number() OVER (ORDER BY frequency, customer_id, customer_name, segment)::BIGINT AS frequency_rank
FROM metrics
"""

RFM_SCORES_SQL = RFM_SCORES_CTE + """
SELECT customer_id, customer_name, segment, recency, frequency, monetary,
       r_score, f_score, m_score, rfm_score, rfm_sum FROM labelled
"""

RFM_SEGMENTS_SQL = RFM_SCORES_CTE + """
SELECT customer_id, customer_name, segment, r_score, f_score, m_score, segment_rfm FROM labelled
"""

CUSTOMER_RFM_SQL = RFM_SCORES_CTE + """
SELECT customer_id, customer_name, segment, recency, frequency, monetary, first_purchase, last_purchase,
       total_profit, r_score, f_score, m_score, rfm_score, rfm_sum, segment_rfm FROM labelled
"""

RFM_SEGMENT_SUMMARY_SQL = RFM_SCORES_CTE + f"""
SELECT segment_rfm, count(DISTINCT customer_id)::BIGINT AS customers,
       round_even({money_sum('monetary')} * 100, 0) / 100 + 0.0 AS revenue,
       round_even(avg(recency) * 100, 0) / 100 + 0.0 AS avg_recency,
       round_even(avg(frequency) * 100, 0) / 100 + 0.0 AS avg_frequency
FROM labelled WHERE segment_rfm IS NOT NULL GROUP BY segment_rfm
"""

SEGMENT_DISTRIBUTION_SQL = RFM_SCORES_CTE + """
SELECT segment_rfm, count(*)::BIGINT AS count FROM labelled WHERE segment_rfm IS NOT NULL GROUP BY segment_rfm
"""


YEARLY_RFM_CTE = CLEAN_LINES_CTE + f""",
years AS (SELECT unnest(range(min(order_year), max(order_year) + 1))::BIGINT AS snapshot_year
          FROM clean WHERE order_date IS NOT NULL),
snap_lines AS (SELECT y.snapshot_year, c.* FROM years y JOIN clean c
               ON c.order_date IS NOT NULL AND c.order_date <= make_date(y.snapshot_year::INT, 12, 31)),
snaps AS (SELECT snapshot_year, max(order_date) + 1 AS s FROM snap_lines GROUP BY snapshot_year),
ymetrics AS (
  SELECT l.snapshot_year, customer_id, customer_name, segment, (max(s) - max(order_date))::BIGINT AS recency,
         count(DISTINCT order_id)::BIGINT AS frequency, {money_sum('sales')} AS monetary
  FROM snap_lines l JOIN snaps USING (snapshot_year)
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
  GROUP BY l.snapshot_year, customer_id, customer_name, segment
),
yranked AS (
  SELECT *,
         rank() OVER (PARTITION BY snapshot_year ORDER BY recency) AS r_rank,
         count(recency) OVER (PARTITION BY snapshot_year) AS r_n,
         rank() OVER (PARTITION BY snapshot_year ORDER BY monetary) AS m_rank,
         count(monetary) OVER (PARTITION BY snapshot_year) AS m_n,
         row_number() OVER (PARTITION BY snapshot_year ORDER BY frequency, customer_id, customer_name, segment)
           AS f_rank,
         count(*) OVER (PARTITION BY snapshot_year) AS f_n
  FROM ymetrics
),
yscored AS (
  SELECT snapshot_year, customer_id, customer_name, segment, recency, frequency, monetary,
         CASE WHEN recency IS NOT NULL THEN 6 - {_bin('r_rank', 'r_n')} END::BIGINT AS r_score,
         {_bin('f_rank', 'f_n')}::BIGINT AS f_score,
         CASE WHEN monetary IS NOT NULL THEN {_bin('m_rank', 'm_n')} END::BIGINT AS m_score
  FROM yranked
),
ylabelled AS (
  SELECT *, CASE
    WHEN r_score IS NULL OR f_score IS NULL OR m_score IS NULL THEN NULL
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 3 THEN 'Cant Lose Them'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
    WHEN r_score >= 3 AND f_score <= 2 AND m_score <= 2 THEN 'Promising'
    ELSE 'Needs Attention' END AS segment_rfm
  FROM yscored
)
"""

YEARLY_RFM_SNAPSHOTS_SQL = YEARLY_RFM_CTE + """
SELECT snapshot_year, customer_id, customer_name, segment, recency, frequency, monetary, r_score, f_score,
       m_score, segment_rfm FROM ylabelled
"""

SEGMENT_MIGRATION_SQL = YEARLY_RFM_CTE + """
SELECT a.snapshot_year AS from_year, a.segment_rfm AS from_segment, b.segment_rfm AS to_segment,
       count(*)::BIGINT AS customers
FROM ylabelled a JOIN ylabelled b
  ON a.customer_id = b.customer_id AND a.customer_name = b.customer_name AND a.segment = b.segment
 AND b.snapshot_year = a.snapshot_year + 1
WHERE a.segment_rfm IS NOT NULL AND b.segment_rfm IS NOT NULL
GROUP BY 1, 2, 3
"""
