"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import ORDER_SHARE


def not_null(*cols: str) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_hashes(columns: Sequence[str]) -> dict[str, Column]:
    """Two hashes, 128 bits together, that stand for a row's values in ``columns``
    where whole rows would take too much room. Hashes skip nulls, so where they
    stand is hashed too."""
    every = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return {"hash_1": F.xxhash64(*every), "hash_2": F.xxhash64(F.lit(1), *every)}


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``one_row`` must be a global aggregate (``DataFrame.agg`` without keys)
    or a filter of one. A single value becomes a scalar subquery, computed
    once per query; several values ride on a broadcast of the one row (a
    filtered-out row then removes every row of ``df``).
    """
    if len(one_row.columns) == 1:
        return df.withColumn(one_row.columns[0], one_row.scalar())
    return df.crossJoin(F.broadcast(one_row))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns of the
    right side are dropped."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def broadcast_if_few(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, so that a
    large table need not be shuffled to meet it. Counts up to that many rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fail_when(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Make any action on ``df`` raise ``message`` when ``condition`` holds.

    The check is a filter, so column pruning cannot remove it.
    """
    return df.where(F.when(condition, F.raise_error(F.lit(message))).isNull())


def with_order_share(lines: DataFrame) -> DataFrame:
    """Add the column that spreads lines without an order id, unless it is there."""
    if ORDER_SHARE in lines.columns:
        return lines
    spread = F.pmod(F.xxhash64("row_id"), F.lit(1000)).cast("int") + 1
    return lines.withColumn(ORDER_SHARE, F.when(F.col("order_id").isNull(), spread).otherwise(0))


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, 'left')`` with the rows that have no key spread
    out. They can't match, but would all be hashed to one partition; a salt
    that is 0 for real keys deals them over a thousand. It is taken from the row's
    id if there is one, so that a join needn't carry columns that nobody asks for."""
    unkeyed = F.col(key).isNull()
    spread = F.pmod(F.xxhash64(*(["row_id"] if "row_id" in left.columns else left.columns)), F.lit(1000)).cast("int") + 1
    left = left.withColumn("_salt", F.when(unkeyed, spread).otherwise(0))
    # Not a plain 0: the optimizer would drop a constant from the join keys.
    right = right.withColumn("_salt", F.when(unkeyed, -1).otherwise(0))
    return left.join(right, [key, "_salt"], "left").drop("_salt")
