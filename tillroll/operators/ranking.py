"""Distributed ranks, positions and quantile bins.

A window with no partition over a whole table sends every row to one task.
Instead, rows are range-partitioned on the sort key into buckets, and the
bucket assignment is pinned with a reliable checkpoint so every later branch
sees the same buckets. Each bucket then ranks its own rows with an ordinary
window, and a table of bucket totals (one row per bucket and group) gives the
offset to add. Work per task stays near ``rows / buckets``; ties are
collapsed by a grouped count before ranking, so a value shared by a third of
all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.common import broadcast_if_few, null_safe_join, with_scalars
from tillroll.session import ensure_checkpoint_dir, shuffle_partitions


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def range_buckets(df: DataFrame, sort_keys: Sequence[Column | str], n_buckets: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``sort_keys`` and tag each row with its
    bucket (``_bucket``), pinned by a reliable checkpoint.

    Equal keys always share a bucket, and every key of bucket ``i`` sorts
    before every key of bucket ``i + 1``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = n_buckets or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *[_sort_key(k) for k in sort_keys])
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def running_before(df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = (),
                   weight: str | None = None, out: str = "_before",
                   n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row when None) of the rows that
    come strictly before each row in ``order_by`` order within its
    ``partition_by`` group. Rows with equal keys are ordered arbitrarily, so
    keys should be unique within a group.
    """
    order_cols = [_sort_key(c) for c in order_by]
    parts = list(partition_by)
    b = range_buckets(df, [F.col(p).asc() for p in parts] + order_cols, n_buckets)
    wt = F.col(weight) if weight else F.lit(1)
    w_local = (Window.partitionBy("_bucket", *parts).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("_local_before", F.coalesce(F.sum(wt).over(w_local), F.lit(0)))
    totals = b.groupBy("_bucket", *parts).agg(F.sum(wt).alias("_bucket_total"))
    w_off = (Window.partitionBy(*parts) if parts else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *parts,
                            F.coalesce(F.sum("_bucket_total").over(w_off), F.lit(0)).alias("_offset"))
    if not parts:
        # One row per bucket: the bucket count bounds this side.
        offsets = F.broadcast(offsets)
    joined = null_safe_join(local, offsets, ["_bucket", *parts])
    return (joined.withColumn(out, (F.col("_local_before") + F.col("_offset")).cast("bigint"))
                  .drop("_local_before", "_offset", "_bucket"))


def positions(df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = (),
              out: str = "position", n_buckets: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_by`` order (within
    ``partition_by`` groups), with no ties: a distributed ``row_number``."""
    r = running_before(df, order_by, partition_by, None, "_pos_before", n_buckets)
    return r.withColumn(out, F.col("_pos_before") + 1).drop("_pos_before")


def _bin_expr(before: Column, n: Column, q: int) -> Column:
    # Right-closed quantile bin of the value with 0-based rank `before` among
    # n values: max(1, ceil(q * before / (n - 1))); 1 when n is 1.
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor((before * q + n - 2) / (n - 1)))).cast("bigint")


def bin_of_position(position: Column | str, n: Column | str, q: int = 5) -> Column:
    """Quantile bin from a 1-based rank ``position`` among ``n`` values."""
    p = F.col(position) if isinstance(position, str) else position
    nn = F.col(n) if isinstance(n, str) else n
    return _bin_expr(p - 1, nn, q)


class DuplicateEdgesError(ValueError):
    """Quantile edges repeat, so the bins would not be well defined."""


def _check_edges(with_n: DataFrame, value_col: str, by: Sequence[str], q: int, mode: str) -> None:
    """Raise when two neighbouring quantile edges are equal, or a group has
    one value. ``with_n`` holds one row per distinct value with its count
    (``_cnt``), the count of smaller values (``_before``) and the group size
    (``_n``)."""
    if mode == "keep":
        return
    if mode != "error":
        raise ValueError(f"on_duplicate_edges must be 'error' or 'keep', not {mode!r}")
    # With n values, edge k (of 0..q) sits at 0-based position p = (n-1)k/q.
    # Edges k and k+1 are equal exactly when the sorted values at floor(p_k)
    # and ceil(p_{k+1}) are equal. Each value row checks which of those
    # positions it covers; one small aggregate per group gathers them.
    n = F.col("_n")

    def covers(j):
        return (F.col("_before") <= j) & (j < F.col("_before") + F.col("_cnt"))

    v = F.col(value_col)
    picks = []
    for k in range(q):
        lo = F.floor((n - 1) * k / q).cast("bigint")
        hi = F.ceil((n - 1) * (k + 1) / q).cast("bigint")
        picks += [F.max(F.when(covers(lo), v)).alias(f"_lo{k}"), F.max(F.when(covers(hi), v)).alias(f"_hi{k}")]
    per_group = with_n.groupBy(*by).agg(F.max("_n").alias("_n"), *picks)
    bad = F.col("_n") == 1
    for k in range(q):
        bad = bad | (F.col(f"_lo{k}") == F.col(f"_hi{k}"))
    found = per_group.where(bad).select(*by).limit(1).collect()
    if found:
        where = f" for {found[0].asDict()}" if by else ""
        raise DuplicateEdgesError(
            f"quantile edges of {value_col!r} repeat{where}: the values cannot be cut into {q} bins")


def quantile_bin_table(df: DataFrame, value_col: str, out: str, q: int = 5, by: Sequence[str] = (),
                       reverse: bool = False, on_duplicate_edges: str = "error",
                       n_buckets: int | None = None) -> DataFrame:
    """One row per distinct non-null (``by``, ``value_col``) with its
    quantile bin ``out``; see ``quantile_bins``. Ties are counted with their
    multiplicity, so the input must hold one row per ranked item."""
    keys = list(by)
    vals = (df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
              .agg(F.count(F.lit(1)).alias("_cnt")))
    pos = running_before(vals, [F.col(value_col).asc()], keys, "_cnt", "_before", n_buckets)
    nstats = pos.groupBy(*keys).agg(F.sum("_cnt").cast("bigint").alias("_n"))
    with_n = null_safe_join(pos, broadcast_if_few(nstats), keys) if keys else with_scalars(pos, nstats)
    _check_edges(with_n, value_col, keys, q, on_duplicate_edges)
    b = _bin_expr(F.col("_before"), F.col("_n"), q)
    if reverse:
        b = (F.lit(q + 1) - b).cast("bigint")
    return with_n.select(*keys, value_col, b.alias(out))


def quantile_bins(df: DataFrame, value_col: str, out: str, q: int = 5, by: Sequence[str] = (),
                  reverse: bool = False, on_duplicate_edges: str = "error",
                  n_buckets: int | None = None) -> DataFrame:
    """Put each row in one of ``q`` right-closed quantile bins of
    ``value_col`` (within ``by`` groups), equal values sharing a bin.

    With ``r`` a value's 1-based rank (ties take the lowest) among the ``n``
    non-null values, the bin is ``max(1, ceil(q (r - 1) / (n - 1)))``: the
    bin between the linearly interpolated 0, 1/q, ..., 1 quantiles, the
    first bin including the minimum. ``reverse`` gives ``q + 1 - bin``. A
    null value gets a null bin. With ``on_duplicate_edges='error'`` the call
    raises ``DuplicateEdgesError`` when two edges are equal or ``n`` is 1.
    """
    bins = quantile_bin_table(df, value_col, out, q, by, reverse, on_duplicate_edges, n_buckets)
    return null_safe_join(df, bins, [*list(by), value_col], "left")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per ``by`` group.

    The quantile at ``p`` sits at 0-based position ``(n - 1) p`` of the
    sorted non-null values, interpolated between its two neighbours. Values
    are ranked with ``running_before`` over (group, value) counts, so no
    group is ever held in one task; each row then checks which wanted
    positions it covers, and only those rows reach a small final aggregate.
    """
    keys = list(by)
    vals = (df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
              .agg(F.count(F.lit(1)).alias("_cnt")))
    pos = running_before(vals, [F.col(value_col).asc()], keys, "_cnt", "_before", n_buckets)
    nstats = pos.groupBy(*keys).agg(F.sum("_cnt").cast("bigint").alias("_n"))
    with_n = null_safe_join(pos, broadcast_if_few(nstats), keys) if keys else with_scalars(pos, nstats)
    n = F.col("_n")

    def covers(j):
        return (F.col("_before") <= j) & (j < F.col("_before") + F.col("_cnt"))

    picks, anyc = [], F.lit(False)
    for i, p in enumerate(probs):
        exact = (n - 1).cast("double") * F.lit(float(p))
        lo = F.floor(exact).cast("bigint")
        hi = F.least(lo + 1, n - 1)
        picks += [F.when(covers(lo), F.col(value_col)).alias(f"_lo{i}"),
                  F.when(covers(hi), F.col(value_col)).alias(f"_hi{i}"),
                  (exact - lo).alias(f"_fr{i}")]
        anyc = anyc | covers(lo) | covers(hi)
    hit = with_n.where(anyc).select(*keys, *picks)
    agg = hit.groupBy(*keys).agg(*[F.max(f"_{k}{i}").alias(f"_{k}{i}")
                                   for i in range(len(probs)) for k in ("lo", "hi", "fr")])
    return agg.select(*keys, *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(name)
        for i, name in enumerate(names)])


def sorted_positions(lines: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Clean lines ordered by order date (undated last), then row id, with a
    1-based ``position``: a global sort without a single-task window."""
    keyed = lines.select("row_id", "order_date")
    ranked = positions(keyed, [F.col("order_date").asc_nulls_last(), F.col("row_id").asc()],
                       n_buckets=n_buckets)
    return ranked.select("position", "row_id", "order_date")


def head_tail(df: DataFrame, order_col: str, n: int, cols: Sequence[str]) -> DataFrame:
    """The first and the last ``n`` rows of ``df`` in ``order_col`` order,
    with ``end`` ('head' or 'tail') and ``position`` from each end. Each end
    is a distributed top-n, so only ``n`` rows per task reach the merge."""
    head = df.orderBy(F.col(order_col).asc()).limit(n)
    tail = df.orderBy(F.col(order_col).desc()).limit(n)
    wh = Window.orderBy(F.col(order_col).asc())
    wt = Window.orderBy(F.col(order_col).desc())
    h = head.select(F.lit("head").alias("end"), F.row_number().over(wh).cast("bigint").alias("position"), *cols)
    t = tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).cast("bigint").alias("position"), *cols)
    return h.unionByName(t)


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Order rows by ``by`` with nulls last in either direction. A global
    sort: Spark range-partitions the rows, so no task holds them all."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    keys = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(by, flags)]
    return df.orderBy(*keys)
