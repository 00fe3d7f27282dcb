"""Customer scoring by recency, frequency and monetary value (RFM).

A customer group is one (customer_id, customer_name, segment) triple, so an
id seen with two names or segments has two groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, money_sum, round_half_even
from tillroll.functions.numeric import MONEY_TYPE
from tillroll.operators.common import not_null, null_safe_join, with_scalars
from tillroll.operators.ranking import bin_of_position, positions, quantile_bin_table
from tillroll.session import ensure_checkpoint_dir

CUSTOMER_KEYS = ["customer_id", "customer_name", "segment"]

# Segment labels and their score rules, in the order they are tried; the
# first rule that matches names the segment. Each rule is a (min, max) range
# for the R, F and M scores.
SEGMENT_RULES: list[tuple[str, tuple[int, int], tuple[int, int], tuple[int, int]]] = [
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (1, 5)),
    ("New Customers", (4, 5), (1, 2), (1, 5)),
    ("Potential Loyalists", (3, 5), (3, 5), (3, 5)),
    ("At Risk", (1, 2), (4, 5), (1, 5)),
    ("Cant Lose Them", (1, 2), (2, 5), (3, 5)),
    ("Lost", (1, 2), (1, 2), (1, 2)),
    ("Promising", (3, 5), (1, 2), (1, 2)),
]
DEFAULT_SEGMENT = "Needs Attention"


def rfm_metrics(lines: DataFrame, by=CUSTOMER_KEYS) -> DataFrame:
    """Per customer group: recency (days from the group's last order to the
    snapshot, the day after the table's last order date), frequency
    (distinct orders), monetary (total sales), first and last purchase and
    total profit.

    The distinct order count is planned as two aggregates keyed by
    (group, order) then group, so a hot customer's orders spread over many
    tasks before its single final row is formed.
    """
    keys = list(by)
    g = (lines.where(not_null(*keys)).groupBy(*keys)
              .agg(F.max("order_date").alias("last_purchase"),
                   F.min("order_date").alias("first_purchase"),
                   F.count_distinct("order_id").alias("frequency"),
                   money_sum("sales").alias("monetary"),
                   money_sum("profit").alias("total_profit")))
    snapshot = lines.agg(F.date_add(F.max("order_date"), 1).alias("_snapshot"))
    g = with_scalars(g, snapshot).withColumn(
        "recency", F.datediff("_snapshot", "last_purchase").cast("bigint"))
    return g.select(*keys, "recency", "frequency", "monetary", "first_purchase", "last_purchase",
                    "total_profit")


def frequency_rank(metrics: DataFrame, by=CUSTOMER_KEYS, n_buckets: int | None = None,
                   within: Sequence[str] = ()) -> DataFrame:
    """Add ``frequency_rank``: 1..n by frequency, ties broken by the group
    keys (text by code point), computed without a single-task sort; ranks
    restart in each ``within`` partition (such as a snapshot year)."""
    keys = list(by)
    ranked = positions(metrics.where(F.col("frequency").isNotNull()),
                       [F.col("frequency").asc(), *[F.col(k).asc() for k in keys]],
                       partition_by=list(within), out="frequency_rank", n_buckets=n_buckets)
    unranked = metrics.where(F.col("frequency").isNull()).withColumn("frequency_rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(unranked)


def rfm_scores(metrics: DataFrame, by=CUSTOMER_KEYS, q: int = 5, on_duplicate_edges: str = "error",
               n_buckets: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Score each group 1..q on recency (reversed: recent is high), frequency
    (by its tie-broken rank) and monetary value, by right-closed quantile
    bins; add the code ``rfm_score`` (R, F, M digits) and ``rfm_sum``.

    Raises ``DuplicateEdgesError`` when recency or monetary quantile edges
    repeat or there is one group. Scores are computed separately within
    each ``within`` partition.
    """
    keys, parts = list(by), list(within)
    # The metrics feed three rankings and two edge checks: compute them once.
    ensure_checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    ranked = frequency_rank(metrics, keys, n_buckets, parts)
    if parts:
        n_freq = ranked.groupBy(*parts).agg(F.count("frequency_rank").alias("_nf"))
        # One row per calendar year: the customers stay where they are.
        ranked = null_safe_join(ranked, F.broadcast(n_freq), parts)
    else:
        ranked = with_scalars(ranked, ranked.agg(F.count("frequency_rank").alias("_nf")))
    scored = ranked.withColumn(
        "f_score", F.when(F.col("frequency_rank").isNotNull(), bin_of_position("frequency_rank", "_nf", q)))
    # Recency and monetary are binned in one pass, as two groups of one
    # (metric, value) table, so both share one ranking and one edge check.
    values = scored.select(*parts, F.explode(F.array(
        F.struct(F.lit("monetary").alias("_metric"), F.col("monetary").cast("double").alias("_value")),
        F.struct(F.lit("recency").alias("_metric"), F.col("recency").cast("double").alias("_value")),
    )).alias("_mv")).select(*parts, "_mv._metric", "_mv._value")
    bins = quantile_bin_table(values, "_value", "_bin", q, by=[*parts, "_metric"],
                              on_duplicate_edges=on_duplicate_edges, n_buckets=n_buckets)
    m_bins = bins.where(F.col("_metric") == "monetary").select(
        *parts, F.col("_value").alias("_m_value"), F.col("_bin").alias("m_score"))
    r_bins = bins.where(F.col("_metric") == "recency").select(
        *parts, F.col("_value").alias("_r_value"), (F.lit(q + 1) - F.col("_bin")).cast("bigint").alias("r_score"))
    scored = scored.withColumns({"_m_value": F.col("monetary").cast("double"),
                                 "_r_value": F.col("recency").cast("double")})
    scored = null_safe_join(scored, m_bins, [*parts, "_m_value"], "left")
    scored = null_safe_join(scored, r_bins, [*parts, "_r_value"], "left").drop("_m_value", "_r_value")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.drop("_nf", "frequency_rank").withColumns({
        "rfm_score": F.concat(r.cast("string"), f.cast("string"), m.cast("string")),
        "rfm_sum": (r + f + m).cast("bigint"),
    })


def segment_label(r="r_score", f="f_score", m="m_score", q: int = 5):
    """The segment label of a score triple; null when any score is null.
    The rules speak of fifths, so scores of 1 to ``q`` are brought to 1 to 5."""
    rc, fc, mc = (F.col(c) if q == 5 else F.ceil(F.col(c) * 5 / q) for c in (r, f, m))
    expr = None
    for label, (r_lo, r_hi), (f_lo, f_hi), (m_lo, m_hi) in SEGMENT_RULES:
        cond = (rc.between(r_lo, r_hi) & fc.between(f_lo, f_hi) & mc.between(m_lo, m_hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(DEFAULT_SEGMENT))
    return F.when(rc.isNull() | fc.isNull() | mc.isNull(), F.lit(None).cast("string")).otherwise(expr)


def rfm_segments(scored: DataFrame, q: int = 5) -> DataFrame:
    """Add ``segment_rfm``, the first matching label of the ordered rules, to
    customers scored from 1 to ``q``."""
    return scored.withColumn("segment_rfm", segment_label(q=q))


CUSTOMER_RFM_COLUMNS = [
    "customer_id", "customer_name", "segment", "recency", "frequency", "monetary",
    "first_purchase", "last_purchase", "total_profit", "r_score", "f_score", "m_score",
    "rfm_score", "rfm_sum", "segment_rfm",
]


def customer_rfm(lines: DataFrame, on_duplicate_edges: str = "error", n_buckets: int | None = None) -> DataFrame:
    """The 15-column customer table: metrics, scores, code, sum and label."""
    return scored_customers(rfm_metrics(lines), on_duplicate_edges, n_buckets)


def scored_customers(metrics: DataFrame, on_duplicate_edges: str = "error", n_buckets: int | None = None) -> DataFrame:
    """The customer table from metrics that are already at hand."""
    scored = rfm_scores(metrics, on_duplicate_edges=on_duplicate_edges, n_buckets=n_buckets)
    return rfm_segments(scored).select(*CUSTOMER_RFM_COLUMNS)


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: distinct customers, revenue, mean recency and frequency
    (rounded half-to-even to 2 places); highest revenue first."""
    g = (rfm.where(not_null("segment_rfm")).groupBy("segment_rfm")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 money_sum("monetary").alias("revenue"),
                 F.avg("recency").alias("avg_recency"),
                 F.avg("frequency").alias("avg_frequency")))
    g = g.withColumns({c: round_half_even(c, 2) for c in ["revenue", "avg_recency", "avg_frequency"]})
    return g.orderBy(F.desc("revenue"), F.asc("segment_rfm"))


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Customer rows per segment, largest first."""
    return (rfm.where(not_null("segment_rfm")).groupBy("segment_rfm")
               .agg(F.count(F.lit(1)).alias("count"))
               .orderBy(F.desc("count"), F.asc("segment_rfm")))


SNAPSHOT_COLUMNS = ["snapshot_year", "customer_id", "customer_name", "segment", "recency", "frequency",
                    "monetary", "r_score", "f_score", "m_score", "segment_rfm"]


def yearly_rfm_metrics(lines: DataFrame, by=CUSTOMER_KEYS) -> DataFrame:
    """RFM metrics of every customer group as they stood at the end of each
    order year Y (lines dated on or before 31 December of Y; snapshot = their
    latest order date plus one day), keyed by ``snapshot_year``.

    Lines are aggregated once per (group, year); each group is then expanded
    over the years from its first to the last year of the data (at most one
    row per calendar year) and running windows per group accumulate the
    metrics, so no line is read once per year.
    """
    keys = list(by)
    dated = lines.where(F.col("order_date").isNotNull()).withColumn("_year", F.year("order_date").cast("bigint"))
    grouped = dated.where(not_null(*keys))
    per_year = grouped.groupBy(*keys, "_year").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.sum(money("sales")).alias("_sales"))
    first_order_year = (grouped.where(not_null("order_id")).groupBy(*keys, "order_id")
                               .agg(F.min("_year").alias("_year")))
    new_orders = first_order_year.groupBy(*keys, "_year").agg(F.count(F.lit(1)).alias("_new_orders"))
    bounds = dated.agg(F.max("_year").alias("_last_year"))
    span = with_scalars(per_year.groupBy(*keys).agg(F.min("_year").alias("_from")), bounds)
    years = span.select(*keys, F.explode(F.sequence("_from", "_last_year")).alias("_year"))
    filled = (null_safe_join(years, per_year, [*keys, "_year"], "left")
              .transform(lambda df: null_safe_join(df, new_orders, [*keys, "_year"], "left")))
    w = Window.partitionBy(*keys).orderBy("_year").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        *keys, F.col("_year").alias("snapshot_year"),
        F.max("_last").over(w).alias("last_purchase"),
        F.min("_first").over(w).alias("first_purchase"),
        F.coalesce(F.sum("_new_orders").over(w), F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("_sales").over(w), F.lit(0).cast(MONEY_TYPE)).cast("double").alias("monetary"))
    # One row per calendar year of the data: the latest order date up to it.
    year_max = dated.groupBy("_year").agg(F.max("order_date").alias("_ymax"))
    all_years = dated.agg(F.min("_year").alias("_lo"), F.max("_year").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("_year"))
    wy = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, 0)
    snapshots = all_years.join(year_max, "_year", "left").select(
        F.col("_year").alias("snapshot_year"), F.date_add(F.max("_ymax").over(wy), 1).alias("_snapshot"))
    out = cum.join(F.broadcast(snapshots), "snapshot_year", "left")
    return out.select("snapshot_year", *keys,
                      F.datediff("_snapshot", "last_purchase").cast("bigint").alias("recency"),
                      "frequency", "monetary", "first_purchase", "last_purchase")


def yearly_rfm_snapshots(lines: DataFrame, on_duplicate_edges: str = "error",
                         n_buckets: int | None = None) -> DataFrame:
    """The scored and labelled RFM table at the end of each order year."""
    metrics = yearly_rfm_metrics(lines)
    scored = rfm_scores(metrics, on_duplicate_edges=on_duplicate_edges, n_buckets=n_buckets,
                        within=["snapshot_year"])
    return rfm_segments(scored).select(*SNAPSHOT_COLUMNS)


def segment_migration(snapshots: DataFrame, by=CUSTOMER_KEYS) -> DataFrame:
    """Customer groups moving from one segment at year Y to another at Y + 1,
    counted over groups present with a label in both snapshots."""
    keys = list(by)
    a = snapshots.where(F.col("segment_rfm").isNotNull()).select(
        *keys, F.col("snapshot_year").alias("from_year"), F.col("segment_rfm").alias("from_segment"))
    b = snapshots.where(F.col("segment_rfm").isNotNull()).select(
        *keys, (F.col("snapshot_year") - 1).alias("from_year"), F.col("segment_rfm").alias("to_segment"))
    pairs = a.join(b, [*keys, "from_year"])
    return (pairs.groupBy("from_year", "from_segment", "to_segment")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
