"""SQL statements (DuckDB dialect) of the margin distributions, used by the
tests as independent statements of each result."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

_X = CLEAN_LINES_CTE + """,
x AS (SELECT least(greatest(profit::DOUBLE / sales::DOUBLE, -1.0), 1.0) AS x FROM clean
      WHERE sales <> 0 AND profit IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x)
"""

MARGIN_HISTOGRAM_SQL = _X + """,
w AS (SELECT lo, (hi - lo) / 60 AS w FROM st WHERE lo IS NOT NULL),
g0 AS (SELECT x, lo, w, least(60, floor((x - lo) / w) + 1)::BIGINT AS k FROM x, w),
c AS (SELECT CASE WHEN x < lo + (k - 1) * w AND k > 1 THEN k - 1
                  WHEN x >= lo + k * w AND k < 60 THEN k + 1 ELSE k END AS bin,
             count(*)::BIGINT AS lines FROM g0 GROUP BY 1),
g AS (SELECT unnest(range(1, 61))::BIGINT AS bin, lo, w FROM w)
SELECT g.bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end, coalesce(c.lines, 0)::BIGINT AS lines
FROM g LEFT JOIN c USING (bin)
"""

MARGIN_DENSITY_SQL = CLEAN_LINES_CTE + """,
x AS (SELECT least(greatest(profit::DOUBLE / sales::DOUBLE, -1.0), 1.0) AS x FROM clean
      WHERE sales <> 0 AND profit IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx,
              stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h FROM x HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT unnest(range(1, 201))::BIGINT AS point, mn + (unnest(range(1, 201)) - 1) * (mx - mn) / 199 AS gv FROM st)
SELECT point, gv AS grid_value,
       sum(exp(-0.5 * ((gv - x) / h) * ((gv - x) / h))) / sqrt(2 * pi()) / (n * h) AS density,
       sum(exp(-0.5 * ((gv - x) / h) * ((gv - x) / h))) / sqrt(2 * pi()) / (n * h) * n * (mx - mn) / 60
         AS scaled_density
FROM g, st, x GROUP BY point, gv, n, h, mx, mn
"""

MARGIN_BOX_STATS_SQL = CLEAN_LINES_CTE + """,
m AS (SELECT category, profit::DOUBLE / sales::DOUBLE AS m FROM clean
      WHERE category IS NOT NULL AND sales <> 0 AND profit IS NOT NULL),
q AS (SELECT category, count(*)::BIGINT AS n, quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS median,
             quantile_cont(m, 0.75) AS q3 FROM m GROUP BY category)
SELECT q.category, n, q1, median, q3,
       least(q1, min(m) FILTER (WHERE m >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
       greatest(q3, max(m) FILTER (WHERE m <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
FROM q JOIN m USING (category) GROUP BY q.category, n, q1, median, q3
"""
