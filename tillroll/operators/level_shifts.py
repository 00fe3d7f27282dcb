"""Months in which a product's sales moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import month_number
from tillroll.functions.numeric import money_sum
from tillroll.operators.common import not_null, with_scalars

#: Fewest months between two shifts, and totals that count as equal.
MIN_MONTHS, TOLERANCE = 3, 1e-9


def best_runs(series: np.ndarray) -> np.ndarray:
    """Where each row's months are best cut into runs: a boolean array of the same
    shape, true at the first month of every run.

    The best cut has the least squared distance from the runs' means, plus a fee
    per run that grows with the month-to-month noise; of equal ones, that with the
    fewest runs, then the earliest starts. It is built from the end: the best cut
    from month i on is a first run up to some j and the best cut from j on. All
    rows are worked on at once.
    """
    rows, n = series.shape
    fee = (np.diff(series, axis=1) ** 2).mean(axis=1) * np.log(n)
    x = series - series.mean(axis=1, keepdims=True)
    total, square = (np.concatenate((np.zeros((rows, 1)), np.cumsum(v, axis=1)), axis=1) for v in (x, x * x))
    cost = np.full((n + 1, rows), np.inf)
    runs = np.zeros((n + 1, rows), int)
    following = np.full((n + 1, rows), n)
    cost[n] = 0.0
    for i in range(n - MIN_MONTHS, -1, -1):
        for j in range(i + MIN_MONTHS, n + 1):
            apart = square[:, j] - square[:, i] - (total[:, j] - total[:, i]) ** 2 / (j - i)
            new = np.maximum(apart, 0.0) + fee + cost[j]
            with np.errstate(invalid="ignore"):
                alike = np.abs(new - cost[i]) <= TOLERANCE * np.maximum(new, cost[i])
            alike &= np.isfinite(new) & np.isfinite(cost[i])
            better = np.where(alike, runs[j] + 1 < runs[i], new < cost[i])
            cost[i], runs[i], following[i] = (np.where(better, a, b[i]) for a, b in ((new, cost), (runs[j] + 1, runs), (j, following)))
    starts, at = np.zeros((rows, n + 1), bool), np.zeros(rows, int)
    while (at < n).any():
        starts[np.arange(rows), at] = True
        at = np.where(at < n, following[np.minimum(at, n), np.arange(rows)], n)
    return starts[:, :n]


_SHIFTS = T.ArrayType(T.StructType([T.StructField("month", T.IntegerType()), T.StructField("level_before", T.DoubleType()),
                                    T.StructField("level_after", T.DoubleType())]))


@F.pandas_udf(_SHIFTS)
def _shifts(series: pd.Series) -> pd.Series:
    if not len(series):
        return pd.Series([], dtype=object)
    values = np.stack(series.to_numpy()).astype(float)
    out = []
    for row, starts in zip(values, best_runs(values), strict=True):
        at = np.flatnonzero(starts)
        levels = np.add.reduceat(row, at) / np.diff(np.append(at, len(row)))
        out.append([dict(month=int(m), level_before=float(a), level_after=float(b)) for m, a, b in zip(at[1:], levels, levels[1:])])
    return pd.Series(out)


def sales_level_shifts(lines: DataFrame) -> DataFrame:
    """``shift_month`` and the mean monthly sales before and after it, for every
    lasting change in the level of a product's sales (see ``best_runs``).

    A product's months run from the first to the last of all lines; months without
    sales count as 0. Fewer than six months give no rows. Lines are summed by month
    first, so a product is one short row when its cuts are sought.
    """
    dated = lines.where(not_null("order_month"))
    span = dated.agg(F.min(month_number("order_month")).alias("_first"), F.max(month_number("order_month")).alias("_last"))
    sold = dated.where(not_null("product_id")).groupBy("product_id", "order_month").agg(money_sum("sales").alias("sales"))
    sold = with_scalars(sold, span).where(F.col("_last") - F.col("_first") + 1 >= 2 * MIN_MONTHS)
    month = month_number("order_month") - F.col("_first")
    products = sold.groupBy("product_id", "_first", "_last").agg(F.map_from_entries(F.collect_list(F.struct(month, "sales"))).alias("by_month"))
    series = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_last") - F.col("_first")), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)))
    shifts = products.select("product_id", "_first", series.alias("series")).select("product_id", "_first", F.inline(_shifts("series")))
    number = F.col("_first") + F.col("month") - 1
    start = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    return shifts.select("product_id", start.alias("shift_month"), "level_before", "level_after")
