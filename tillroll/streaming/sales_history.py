"""One corrected sales history from store lines, CSV exports and restatements.

The three feeds land independently and in any order. Each has its own stream,
which only adds what landed to a table of its own; what the lines and the
restatements mean together is worked out afterwards, per order month, and written
to the history table. A restatement that lands before its line therefore waits
in its table. A month is worked out anew when a line of it or a restatement for
one of its lines has landed since, so old months cost nothing.

A batch that is replayed after a failure replaces what it had written, and months
are always written whole, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.corrections import mark_deleted
from tillroll.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS, CLEAN_SCHEMA, CORRECTIONS_SCHEMA
from tillroll.sources.csv_exports import parse_csv_exports



def _cleaned(lines: DataFrame) -> DataFrame:
    """Typed and trimmed lines with their order month. Copies stay: they are
    dropped with those from other batches and the other feed."""
    lines = cleaning.trim_text(cleaning.parse_dates(cleaning.business_columns(lines)))
    return lines.withColumn("order_month", F.trunc("order_date", "month"))


#: What each feed's rows become in its table.
FEEDS = {
    "store_lines": _cleaned,
    "export_lines": lambda landed: _cleaned(parse_csv_exports(landed)),
    "restatements": lambda landed: landed.dropDuplicates(),
}
LINE_FEEDS = ("store_lines", "export_lines")


class SalesHistory:
    """The history table and the state behind it, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        """A stored table; without rows before anything is written to it."""
        schema = {"restatements": CORRECTIONS_SCHEMA, "published": "feed string, last_batch bigint"}.get(name, CLEAN_SCHEMA)
        if name in FEEDS:
            landed = self.spark.createDataFrame([], schema).drop("order_year", "order_yearmonth", "ship_days")
            schema = landed.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        if name == "history":
            schema = self.spark.createDataFrame([], schema).withColumn("deleted", F.lit(False)).schema
        empty = self.spark.createDataFrame([], schema)
        path = f"{self.root}/{name}"
        partitions = {"published": [], "history": ["order_month"], "restatements": ["batch_id"]}.get(name, ["order_month", "batch_id"])
        empty.write.mode("ignore").partitionBy(*partitions).parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _replace(self, df: DataFrame, name: str, *partitions: str) -> None:
        """Write ``df`` over the partitions that it has rows for."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    def land(self, feed: str, landed: DataFrame, batch_id: int) -> None:
        """Add one batch of a feed to its table."""
        self._read(feed)
        rows = FEEDS[feed](landed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self._replace(rows, feed, *(["order_month"] if feed in LINE_FEEDS else []), "batch_id")

    def publish(self) -> None:
        """Bring the history table up to date with all that has landed."""
        done = {r.feed: r.last_batch for r in self._read("published").collect()}
        # Noted before the months are looked up: what lands meanwhile is for the next time.
        latest = {feed: self._read(feed).agg(F.max("batch_id")).first()[0] for feed in FEEDS}
        lines = {feed: self._read(feed) for feed in LINE_FEEDS}
        news = {feed: F.col("batch_id") > done.get(feed, -1) for feed in FEEDS}
        restated = self._read("restatements").where(news["restatements"]).select("row_id").distinct()
        months = [df.where(news[feed]).select("order_month") for feed, df in lines.items()]
        if latest["restatements"] is not None and latest["restatements"] > done.get("restatements", -1):
            months += [df.join(restated, "row_id", "left_semi").select("order_month") for df in lines.values()]
        touched = months[0]
        for m in months[1:]:
            touched = touched.union(m)
        # One value for each calendar month at most.
        touched = [r[0] for r in touched.distinct().collect()]
        if touched:
            self._rebuild(lines, _one_of("order_month", touched))
        marks = [(feed, batch) for feed, batch in latest.items() if batch is not None]
        if marks:
            self.spark.createDataFrame(marks, "feed string, last_batch bigint").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/published")

    def _rebuild(self, lines: dict[str, DataFrame], touched: Column) -> None:
        both = lines["store_lines"].unionByName(lines["export_lines"]).where(touched).select(*BUSINESS_COLUMNS)
        # Dealt by id, copies of a line meet each other and their restatements in one shuffle.
        known = both.where("row_id is not null").repartition("row_id").dropDuplicates()
        # Deleted lines stay, marked: a month whose lines are all deleted must be replaced too.
        known = mark_deleted(known, self._read("restatements").drop("batch_id"))
        rows = known.unionByName(both.where("row_id is null").dropDuplicates().withColumn("deleted", F.lit(False)))
        rows = rows.withColumn("order_month", F.trunc("order_date", "month")).hint("rebalance", "order_month")
        self._replace(cleaning.ship_days(cleaning.calendar_features(rows)), "history", "order_month")

    def run(self, **streams: DataFrame) -> DataFrame:
        """Take in all that has landed in the given feeds (see ``FEEDS``) since the
        last run, publish it and return the history."""
        unknown = set(streams) - set(FEEDS)
        if unknown:
            raise ValueError(f"unknown feeds: {sorted(unknown)}")
        running = []
        for feed, stream in streams.items():
            writer = stream.writeStream.foreachBatch(lambda df, batch_id, feed=feed: self.land(feed, df, batch_id))
            writer = writer.option("checkpointLocation", f"{self.root}/_checkpoints/{feed}")
            running.append(writer.trigger(availableNow=True).start())
        for query in running:
            query.awaitTermination()
        self.publish()
        return self.history()

    def history(self) -> DataFrame:
        """The corrected lines (25 columns) as last published."""
        return self._read("history").where("not deleted").select(*CLEAN_COLUMNS)


def _one_of(column: str, values: list) -> Column:
    """Whether the column is one of ``values``, null included."""
    given = [v for v in values if v is not None]
    found = F.col(column).isin(given) if given else F.lit(False)
    return found | F.col(column).isNull() if None in values else found
