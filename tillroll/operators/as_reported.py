"""Monthly sales as they were known at each month end.

Lines have two time axes: the month they were ordered in, and the months from
which on they, and each restatement of them, were known. Every line is turned into
changes: its amounts enter when it lands, and leave again, replaced by others,
when a restatement comes. Running totals of these changes give every past report,
so lines are read once and not once for each report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, month_number, utc_date
from tillroll.operators.cleaning import arrivals
from tillroll.operators.common import left_join_keyed, not_null
from tillroll.operators.corrections import counted_corrections

_AMOUNTS = ("sales", "profit")


def _known_from(time: str) -> Column:
    """Number of the UTC month at whose end a time has passed."""
    return month_number(utc_date(time))


def restated_versions(corrections: DataFrame) -> DataFrame:
    """Per restated line id, ``versions``: for each month with restatements, what
    holds from its end on, in order of time."""
    c = counted_corrections(corrections).withColumn("from", _known_from("changed_at"))
    order = [F.col("changed_at"), F.col("correction_id")]
    latest = {"kind": F.max(F.struct(*order, "kind"))["kind"]}
    for m in _AMOUNTS:
        latest[m] = F.max(F.when(F.col(m).isNotNull(), F.struct(*order, F.col(m).alias("v"))))["v"]
    months = c.groupBy("row_id", "from").agg(*[v.alias(k) for k, v in latest.items()])
    # At most one row per calendar month and line id.
    so_far = Window.partitionBy("row_id").orderBy("from")
    months = months.withColumns({m: F.last(m, ignorenulls=True).over(so_far) for m in _AMOUNTS})
    return months.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("from", "kind", *_AMOUNTS))).alias("versions"))


def line_changes(landed: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each line adds to (``sign`` 1) and takes from (-1) its order month, and
    the month ``at`` whose end first shows it."""
    lines = arrivals(landed).where(not_null("order_date"))
    lines = lines.select("row_id", "order_id", F.trunc("order_date", "month").alias("order_month"), *_AMOUNTS,
                         _known_from("first_ingested_at").alias("landed"))
    lines = left_join_keyed(lines, restated_versions(corrections), "row_id")
    plain = F.struct(F.lit(0).cast("bigint").alias("from"), F.lit("update").alias("kind"), *[F.lit(None).cast("double").alias(m) for m in _AMOUNTS])
    every = F.concat(F.array(plain), F.coalesce("versions", F.array().cast(f"array<struct<from: bigint, kind: string, {', '.join(m + ': double' for m in _AMOUNTS)}>>")))
    lines = lines.withColumn("versions", every)
    following = F.get("versions", F.col("i") + 1)["from"]
    lines = lines.select("*", F.posexplode("versions").alias("i", "v")).withColumn("until", following)
    # Of the restatements made before the line landed, only the last ever showed.
    lines = lines.where((F.col("until").isNull() | (F.col("until") > F.col("landed"))) & (F.col("v.kind") != "delete"))
    enters = F.struct(F.greatest("landed", "v.from").alias("at"), F.lit(1).alias("sign"))
    leaves = F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    amounts = [F.coalesce(money(f"v.{m}"), money(m)).alias(m) for m in _AMOUNTS]
    return lines.select("order_month", "order_id", *amounts, F.inline(F.array(enters, leaves))).where("at is not null")


def sales_as_reported(landed: DataFrame, corrections: DataFrame) -> DataFrame:
    """``sales``, ``profit`` and ``orders`` of every order month as known at each
    month end ``as_of``, from the first landing to the last landing or
    restatement. Later news never changes earlier rows."""
    changes = line_changes(landed, corrections)
    per_order = changes.groupBy("order_month", "order_id", "at").agg(
        F.sum("sign").alias("lines"), *[F.sum(F.col(m) * F.col("sign")).alias(m) for m in _AMOUNTS])
    # An order counts while any of its lines does: the rows here are its months with news.
    until_now = F.sum("lines").over(Window.partitionBy("order_month", "order_id").orderBy("at"))
    now, before = (until_now > 0).cast("int"), (until_now - F.col("lines") > 0).cast("int")
    per_order = per_order.withColumn("orders", F.when(F.col("order_id").isNotNull(), now - before).otherwise(0))
    news = per_order.groupBy("order_month", "at").agg(*[F.sum(c).alias(c) for c in ("lines", "orders", *_AMOUNTS)])

    first = landed.agg(F.min("ingested_at").alias("t"), F.max("ingested_at").alias("u"))
    last = corrections.agg(F.lit(None).cast("timestamp").alias("t"), F.max("changed_at").alias("u"))
    span = first.union(last).agg(F.min("t").alias("t"), F.max("u").alias("u"))
    ends = span.select(F.explode(F.sequence(_known_from("t"), _known_from("u"))).alias("at"))
    # Months by months: a small table at any size of the input.
    grid = news.select("order_month").distinct().join(F.broadcast(ends))
    totals = grid.join(news, ["order_month", "at"], "left")
    so_far = Window.partitionBy("order_month").orderBy("at")
    totals = totals.select("order_month", "at", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "orders", *_AMOUNTS)]).where("lines > 0")
    # Month numbers count from year 0, so the next month's number gives the end.
    as_of = F.last_day(F.make_date(F.floor((F.col("at") - 1) / 12).cast("int"), ((F.col("at") - 1) % 12 + 1).cast("int"), F.lit(1)))
    return totals.select(as_of.alias("as_of"), "order_month", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in _AMOUNTS], "orders")
