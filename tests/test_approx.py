"""Approximate variants checked against their exact versions."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import safe_ratio
from tillroll.operators import distributions


def _rank_ok(sorted_vals, q, value):
    n = len(sorted_vals)
    target = (n - 1) * q + 1
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return value in sorted_vals and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_box_stats(spark, sf_mid):
    lines = jobs.clean_order_lines(spark, sf_mid)
    approx = {r.category: r for r in distributions.margin_box_stats(lines, approximate=True).collect()}
    exact = {r.category: r for r in distributions.margin_box_stats(lines).collect()}
    assert set(approx) == set(exact)
    margins = lines.select("category", safe_ratio("profit", "sales").alias("m")).where("m IS NOT NULL")
    for cat, row in approx.items():
        vals = sorted(r.m for r in margins.where(F.col("category") == cat).collect())
        assert row.n == exact[cat].n == len(vals)
        for q, c in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, q, row[c])
        iqr = row.q3 - row.q1
        assert row.lower_whisker == min(row.q1, min(v for v in vals if v >= row.q1 - 1.5 * iqr))
        assert row.upper_whisker == max(row.q3, max(v for v in vals if v <= row.q3 + 1.5 * iqr))


def test_binned_density_within_two_percent_of_peak(spark, sf_mid):
    lines = jobs.clean_order_lines(spark, sf_mid)
    exact = {r.point: r for r in distributions.margin_density(lines).collect()}
    approx = {r.point: r for r in distributions.binned_margin_density(lines).collect()}
    assert set(exact) == set(approx) == set(range(1, 201))
    peak = max(r.density for r in exact.values())
    peak_scaled = max(r.scaled_density for r in exact.values())
    for p, r in approx.items():
        assert r.grid_value == exact[p].grid_value
        assert abs(r.density - exact[p].density) <= 0.02 * peak
        assert abs(r.scaled_density - exact[p].scaled_density) <= 0.02 * peak_scaled


def test_density_integrates_to_about_one(spark, sf_mid):
    rows = sorted(distributions.margin_density(jobs.clean_order_lines(spark, sf_mid)).collect(),
                  key=lambda r: r.point)
    step = rows[1].grid_value - rows[0].grid_value
    area = sum(r.density for r in rows) * step
    assert 0.8 < area < 1.05
