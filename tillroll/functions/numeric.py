"""Numeric expressions: guarded ratios, clamping, rounding and money sums."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Money is summed as an exact decimal so totals do not depend on how rows are
# partitioned or in which order partial sums meet; the result is cast back to
# double at the end. Ten places hold every value of the landed feed exactly.
MONEY_TYPE = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A double measure as an exact decimal (null for NaN or infinity). Fails
    for finite amounts too large to hold, rather than leaving them out."""
    c = _c(col).cast("double")
    too_large = (F.abs(c) >= 1e28) & (F.abs(c) < float("inf"))
    return F.when(too_large, F.raise_error(F.lit("amount too large to sum exactly"))).otherwise(c.try_cast(MONEY_TYPE))


def money_sum(col: Column | str, over: WindowSpec | None = None) -> Column:
    """Exact sum of a double measure as double, of a group or ``over`` a window; 0
    when every value is null."""
    total = F.sum(money(col))
    return F.coalesce(total.over(over) if over else total, F.lit(0).cast(MONEY_TYPE)).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double precision; null when either side is null or the
    denominator is zero."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def clip(col: Column | str, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (``least``/``greatest`` would not)."""
    c = _c(col)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c).cast("double")


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` places with ties to even, as NumPy does.

    The value is scaled by ``10**digits`` in double precision, rounded to the
    nearest whole number (ties to even) and scaled back; adding 0.0 turns a
    negative zero into zero.
    """
    scale = float(10**digits)
    return F.rint(_c(col).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
