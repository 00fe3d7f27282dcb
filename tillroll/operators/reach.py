"""How many different customers ordered in a span of time, from daily sketches.

A day's summary is a HyperLogLog sketch of its customer ids. Sketches of any days
can be merged, and merging one in twice changes nothing, so any span is answered
without its lines, and late lines are added without reading the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.common import not_null

#: 2**14 buckets: a standard error of 0.8 per cent, in at most some 16 kB a day.
SKETCH_BITS = 14


def daily_reach(lines: DataFrame) -> DataFrame:
    """``order_date``, ``order_month`` and the ``sketch`` of the day's customers.
    Dates whose lines all lack a customer have an empty sketch."""
    dated = lines.where(not_null("order_date"))
    return dated.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("sketch")).select(
        "order_date", F.trunc("order_date", "month").alias("order_month"), "sketch")


def add_to_reach(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Merge lines into the daily summaries stored at ``path`` (none at first) and
    return the stored table. Only the months of these lines are written anew."""
    new = daily_reach(lines)
    spark.createDataFrame([], new.schema).write.mode("ignore").partitionBy("order_month").parquet(path)
    stored = spark.read.schema(new.schema).parquet(path)
    months = new.select("order_month").distinct()
    old = stored.join(F.broadcast(months), "order_month", "left_semi")
    merged = new.unionByName(old).groupBy("order_date", "order_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    # The summaries are read to the end before the months are replaced.
    merged.hint("rebalance", "order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def reach_between(days: DataFrame, first: str, last: str) -> int:
    """About how many customers ordered from date ``first`` to date ``last``."""
    span = days.where(F.col("order_date").between(first, last))
    return span.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")).first()["n"] or 0


def monthly_reach(days: DataFrame) -> DataFrame:
    """``customers`` for every span of whole months between the first and the last
    month of the summaries, months without lines included.

    There is one row per pair of months, whatever the number of customers.
    """
    months = days.groupBy("order_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    bounds = months.agg(F.min("order_month").alias("low"), F.max("order_month").alias("high"))
    step = F.expr("INTERVAL 1 MONTH")
    spans = bounds.select("high", F.explode(F.sequence("low", "high", step)).alias("first_month"))
    spans = spans.select("first_month", F.explode(F.sequence("first_month", "high", step)).alias("last_month"))
    spans = spans.join(months.withColumnRenamed("order_month", "last_month"), "last_month", "left")
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    customers = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return spans.select("first_month", "last_month", F.coalesce(customers, F.lit(0)).cast("bigint").alias("customers"))
