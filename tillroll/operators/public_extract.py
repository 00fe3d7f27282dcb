"""Lines that can be shown outside the company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.common import broadcast_if_few, null_safe_join
from tillroll.session import ensure_checkpoint_dir

#: What a reader could know about a customer, places from the widest on.
PLACES = ["country", "region", "state", "city"]
GROUP = ["segment", *PLACES]
PUBLIC_COLUMNS = ["order_month", *GROUP, "category", "sub_category", "sales", "quantity", "discount", "profit"]


def public_extract(lines: DataFrame, least: int = 10) -> DataFrame:
    """The lines without ids and names, with places only as fine as ``least``
    customers share.

    Lines that show the same segment and place form a group. Groups of fewer
    customers lose their city, then, grouped anew, their state, region and
    country; what is still too small is left out. Lines without a customer id
    count for no group.

    The groups are worked out on a table of at most ``least`` customers for each
    place: small groups are held whole, and larger ones stay large whatever
    joins them. Lines are only read to build that table and to look up their place.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    known = lines.select(*GROUP, "customer_id").distinct()
    first = Window.partitionBy(*GROUP).orderBy(F.col("customer_id").asc_nulls_last())
    known = known.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= least)
    shown = known.select(*[F.col(c).alias(f"own_{c}") for c in GROUP], *GROUP, "customer_id").checkpoint()
    for place in reversed(PLACES):
        shown = _mark_small(shown, least).withColumn(place, F.when(~F.col("small"), F.col(place))).drop("small").checkpoint()
    shown = _mark_small(shown, least).where(~F.col("small"))
    own = [f"own_{c}" for c in GROUP]
    shown = broadcast_if_few(shown.select(*own, *GROUP).distinct().checkpoint())
    return null_safe_join(lines.withColumnsRenamed(dict(zip(GROUP, own, strict=True))), shown, own).select(*PUBLIC_COLUMNS)


def _mark_small(shown: DataFrame, least: int) -> DataFrame:
    sizes = shown.groupBy(*GROUP).agg((F.count_distinct("customer_id") < least).alias("small"))
    return null_safe_join(shown, sizes, GROUP)
