"""The history-keeping customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.common import not_null

IDENTITY = ["customer_name", "segment"]


def customer_history(lines: DataFrame) -> DataFrame:
    """Each customer's name and segment over time, one row per period.

    A customer's identity on an order date is that of the line with the greatest
    ``row_id``. A period runs from the first of consecutive order dates with one
    identity to the day before the next period; the last has no ``valid_to``. So
    any date from the first order on falls into exactly one period.

    Lines are reduced to one row per customer and date before the windows, so
    even an account with a large share of all lines has few rows there.
    """
    known = lines.where(not_null("customer_id", *IDENTITY, "order_date"))
    days = known.groupBy("customer_id", "order_date").agg(F.max(F.struct("row_id", *IDENTITY)).alias("last"))
    days = days.select("customer_id", "order_date", F.struct(*[f"last.{c}" for c in IDENTITY]).alias("identity"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = days.withColumn("before", F.lag("identity").over(by_date)).where(~F.col("identity").eqNullSafe(F.col("before")))
    return starts.select("customer_id", "identity.*", F.col("order_date").alias("valid_from"),
                         F.date_sub(F.lead("order_date").over(by_date), 1).alias("valid_to"))
