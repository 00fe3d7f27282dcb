"""Distributions of line margin: the tables behind the margin histogram, its
density curve and the per-category box plot."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import clip, safe_ratio
from tillroll.operators.common import null_safe_join, with_scalars
from tillroll.operators.ranking import exact_quantiles

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
# Bandwidths from which exp(-z*z/2) is 0 in double precision.
_REACH = 39


def clipped_margins(lines: DataFrame, lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    """Non-null line margins clamped to ``[lo, hi]``, one column ``x``."""
    x = clip(safe_ratio("profit", "sales"), lo, hi)
    return lines.select(x.alias("x")).where(F.col("x").isNotNull())


def margin_histogram(lines: DataFrame, bins: int = 60, lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    """Counts of clipped margins in ``bins`` equal-width bins spanning their
    observed minimum to maximum (the last bin closed); every bin present, 0
    when empty; no rows when there are no margins. A constant column spans
    the value plus and minus 0.5."""
    x = clipped_margins(lines, lo, hi)
    stats = x.agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    stats = stats.select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # First guess from the scaled offset, then moved by one where floating
    # point put a value on the wrong side of the reported edges, so that bin
    # k holds exactly the values in [bin_start, bin_end).
    guess = F.least(F.lit(bins).cast("bigint"),
                    (F.floor((F.col("x") - F.col("_lo")) / F.col("_w")) + 1).cast("bigint"))
    start = F.col("_lo") + (guess - 1) * F.col("_w")
    end = F.col("_lo") + guess * F.col("_w")
    idx = (F.when((F.col("x") < start) & (guess > 1), guess - 1)
            .when((F.col("x") >= end) & (guess < bins), guess + 1)
            .otherwise(guess))
    counts = with_scalars(x, stats).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    grid = stats.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint"))).alias("bin"), "_lo", "_w")
    return (grid.join(counts, "bin", "left")
                .select("bin",
                        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
                        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def _density_stats(x: DataFrame, bins: int) -> DataFrame:
    s = x.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_s"),
              F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    s = s.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    return s.withColumns({
        "_h": F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)),
        "_bins": F.lit(float(bins)),
    })


def _grid_value(point, grid: int):
    return F.col("_mn") + (point - 1) * (F.col("_mx") - F.col("_mn")) / (grid - 1)


def _kernel_sum(weighted: DataFrame, stats: DataFrame, grid: int) -> DataFrame:
    # Each (value, weight) row meets the grid points within reach, beyond which
    # its term is exactly 0; partial aggregation keeps the shuffle at `grid`
    # rows per task.
    place = (F.col("x") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")) * (grid - 1) + 1
    reach = _REACH * F.col("_h") / (F.col("_mx") - F.col("_mn")) * (grid - 1)
    first = F.greatest(F.lit(1), F.floor(place - reach).cast("int"))
    last = F.least(F.lit(grid), F.ceil(place + reach).cast("int"))
    spread = with_scalars(weighted, stats).select("*", F.explode(F.sequence(first, last)).alias("point"))
    z = (_grid_value(F.col("point"), grid) - F.col("x")) / F.col("_h")
    contrib = F.col("_w") * F.exp(-0.5 * z * z)
    summed = spread.groupBy("point").agg(F.sum(contrib).alias("_k"))
    points = stats.select(F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
    out = with_scalars(points.join(summed, "point", "left").fillna(0.0, ["_k"]), stats)
    density = F.col("_k") * _INV_SQRT_2PI / (F.col("_n") * F.col("_h"))
    return out.select(F.col("point").cast("bigint").alias("point"),
                      _grid_value(F.col("point"), grid).alias("grid_value"),
                      density.alias("density"),
                      (density * F.col("_n") * (F.col("_mx") - F.col("_mn")) / F.col("_bins"))
                      .alias("scaled_density"))


def margin_density(lines: DataFrame, grid: int = 200, bins: int = 60, lo: float = -1.0,
                   hi: float = 1.0) -> DataFrame:
    """Gaussian kernel density of clipped margins, Scott's bandwidth
    ``h = s n^(-1/5)``, on ``grid`` even points from the minimum to the
    maximum; ``scaled_density`` puts it on the ``bins``-bin count scale. No
    rows when fewer than two values or no spread. Exact: every value meets
    every grid point within 39 bandwidths, equal values once with their number."""
    x = clipped_margins(lines, lo, hi)
    stats = _density_stats(x, bins)
    return _kernel_sum(x.groupBy("x").agg(F.count("*").cast("double").alias("_w")), stats, grid)


def binned_margin_density(lines: DataFrame, grid: int = 200, bins: int = 60, lo: float = -1.0,
                          hi: float = 1.0, bins_per_bandwidth: int = 50) -> DataFrame:
    """The margin density computed from fine bins: values are grouped into
    bins ``h / bins_per_bandwidth`` wide (one row per occupied bin, weighted
    by its count and placed at its mean), and only those meet the grid. The
    cost no longer grows with rows times grid; the error is a small fraction
    of the peak density."""
    x = clipped_margins(lines, lo, hi)
    stats = _density_stats(x, bins)
    fine = (with_scalars(x, stats.select("_mn", "_h"))
            .groupBy(F.floor((F.col("x") - F.col("_mn")) / (F.col("_h") / bins_per_bandwidth)).alias("_b"))
            .agg(F.avg("x").alias("x"), F.count(F.lit(1)).cast("double").alias("_w")))
    return _kernel_sum(fine.select("x", "_w"), stats, grid)


def _box(margins: DataFrame, quarts: DataFrame, by: str) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    # One row per group: the margins stay where they are.
    quarts = F.broadcast(quarts)
    j = null_safe_join(margins, quarts, [by])
    low_ok = F.col("m") >= F.col("q1") - 1.5 * iqr
    high_ok = F.col("m") <= F.col("q3") + 1.5 * iqr
    w = j.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                          F.min(F.when(low_ok, F.col("m"))).alias("_lw"),
                          F.max(F.when(high_ok, F.col("m"))).alias("_uw"))
    out = null_safe_join(quarts, w, [by])
    return out.select(by, F.col("n").cast("bigint"), "q1", "median", "q3",
                      F.least("q1", "_lw").alias("lower_whisker"),
                      F.greatest("q3", "_uw").alias("upper_whisker"))


def margin_box_stats(lines: DataFrame, by: str = "category", approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Per group: count, interpolated quartiles of the unclipped line margin,
    and whiskers (the most extreme margins within 1.5 IQR of the box, never
    inside it). ``approximate`` takes quartiles from ``percentile_approx``."""
    m = lines.where(F.col(by).isNotNull()).select(by, safe_ratio("profit", "sales").alias("m"))
    m = m.where(F.col("m").isNotNull())
    if approximate:
        q = m.groupBy(by).agg(F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        q = q.select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    else:
        q = exact_quantiles(m, "m", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=[by])
    return _box(m, q, by)
