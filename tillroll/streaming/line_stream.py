"""Incremental line loading and aggregates maintained as lines land.

Each micro-batch of landed rows is cleaned exactly as the batch loader does
and reduced to distinct lines (remembering each line's earliest arrival).
The batch is anti-joined with the stored clean table, restricted to the
order months the batch touches (the store is partitioned by month, so late
lines read only their own months), and only lines never stored before are
written; lines are compared by a 128-bit hash. From those new lines the batch writes partial aggregates (money as
exact decimals, distinct keys as pairs), and results merge the partials at
read time. Every table a batch writes is partitioned by ``batch_id`` and
written with dynamic partition overwrite, and the anti-join only looks at
earlier batches, so a batch replayed after a failure rewrites the same
partitions: no line is lost or counted twice. Progress lives in the stream's
checkpoint, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import money, month_number, utc_date, utc_micros_of_date
from tillroll.functions.numeric import MONEY_TYPE
from tillroll.operators import cleaning
from tillroll.operators.common import not_null, row_hashes, with_scalars
from tillroll.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS, LANDED_SCHEMA

AGGREGATES = ("monthly", "orders", "customers", "cohorts", "late")

RFM_KEYS = ["customer_id", "customer_name", "segment"]

#: Most tasks that get lines of the same month when nothing of it is stored yet.
TASKS_PER_MONTH = 16

_LATE_AFTER_MICROS = 720 * 3600 * 1_000_000


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """A landed table as a stream, by default the order lines. ``path`` is a folder
    of Parquet files, or one Parquet file (then its folder is watched for that name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _money(c: str):
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_TYPE))


class LineStream:
    """A continuously loaded clean line table under ``root`` and the
    aggregates chosen in ``aggregates`` (see ``AGGREGATES``). ``after_batch`` is
    called once a batch is stored; it may run again for the same batch."""

    def __init__(self, spark: SparkSession, root: str, aggregates: Iterable[str] = AGGREGATES,
                 after_batch: Callable[[LineStream], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.aggregates = tuple(aggregates)
        self.after_batch = after_batch
        unknown = set(self.aggregates) - set(AGGREGATES)
        if unknown:
            raise ValueError(f"unknown aggregates: {sorted(unknown)}")

    # --- layout ------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint_location(self) -> str:
        return self.path("_checkpoint")

    def _schema(self, name: str) -> str:
        clean = ("row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, "
                 "customer_id string, customer_name string, segment string, country string, region string, "
                 "state string, city string, postal_code string, category string, sub_category string, "
                 "product_id string, product_name string, sales double, quantity bigint, discount double, "
                 "profit double, order_year bigint, order_yearmonth string, ship_days bigint, "
                 "first_ingested_at timestamp")
        money = MONEY_TYPE
        return {
            "lines": f"{clean}, hash_1 bigint, hash_2 bigint, order_month date, batch_id bigint",
            "monthly_partials": f"sales {money}, profit {money}, order_month date, batch_id bigint",
            "month_orders": "order_month date, order_id string, batch_id bigint",
            "order_partials": f"order_id string, sales {money}, profit {money}, lines bigint, batch_id bigint",
            "customer_partials": (f"customer_id string, customer_name string, segment string, "
                                  f"first_purchase date, last_purchase date, sales {money}, profit {money}, "
                                  f"batch_id bigint"),
            "customer_orders": "customer_id string, customer_name string, segment string, order_id string, "
                               "batch_id bigint",
            "last_order_date": "last_order_date date, batch_id bigint",
            "customer_months": "customer_id string, order_month date, batch_id bigint",
            "arrivals": "hash_1 bigint, hash_2 bigint, row_id bigint, order_date date, "
                        "first_ingested_at timestamp, batch_id bigint",
        }[name]

    def _tables(self) -> list[str]:
        names = ["lines"]
        if "monthly" in self.aggregates:
            names += ["monthly_partials", "month_orders"]
        if "orders" in self.aggregates:
            names += ["order_partials"]
        if "customers" in self.aggregates:
            names += ["customer_partials", "customer_orders", "last_order_date"]
        if "cohorts" in self.aggregates:
            names += ["customer_months"]
        if "late" in self.aggregates:
            names += ["arrivals"]
        return names

    def _partitions(self, name: str) -> list[str]:
        return ["order_month", "batch_id"] if name == "lines" else ["batch_id"]

    def read(self, name: str) -> DataFrame:
        """A stored table of this stream (empty before the first batch)."""
        return self.spark.read.schema(self._schema(name)).parquet(self.path(name))

    def _init_tables(self) -> None:
        for name in self._tables():
            empty = self.spark.createDataFrame([], self._schema(name))
            empty.write.mode("ignore").partitionBy(*self._partitions(name)).parquet(self.path(name))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self._partitions(name)).parquet(self.path(name)))

    # --- one micro-batch ---------------------------------------------------

    @staticmethod
    def clean_batch(landed: DataFrame, by_month: bool = False) -> DataFrame:
        """Distinct clean lines of a batch with their earliest arrival. With
        ``by_month`` the lines of a month are brought to a few tasks, as suits the
        stored table. Copies of a line meet there too, so lines move only once."""
        if by_month:
            df = cleaning.trim_text(cleaning.parse_dates(landed.select(*BUSINESS_COLUMNS, "ingested_at")))
            df = df.withColumns({"_month": F.trunc("order_date", "month"), "_share": F.pmod(F.xxhash64("row_id"), F.lit(TASKS_PER_MONTH))})
            df = df.repartition("_month", "_share").groupBy(*BUSINESS_COLUMNS, "_month", "_share")
            df = df.agg(F.min("ingested_at").alias("first_ingested_at")).drop("_month", "_share")
        else:
            df = cleaning.arrivals(landed)
        df = df.withColumns(row_hashes(BUSINESS_COLUMNS))
        return cleaning.ship_days(cleaning.calendar_features(df))

    def _new_lines(self, landed: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines that are not stored yet, dealt by month as the table is."""
        # Looked up in the landed dates: these need not be reduced to distinct lines.
        dates = cleaning.calendar_features(cleaning.parse_dates(landed.select("order_date")))
        months = [r[0] for r in dates.select("order_month").distinct().collect()]
        dated = [m for m in months if m is not None]
        touched = F.col("order_month").isin(dated) if dated else F.lit(False)
        if None in months:
            touched = touched | F.col("order_month").isNull()
        stored = self.read("lines").where((F.col("batch_id") < batch_id) & touched).select("hash_1", "hash_2")
        if stored.isEmpty():
            return self.clean_batch(landed, by_month=True)
        # Rebalancing lets adaptive execution size the write tasks per month
        # (splitting a heavy month, merging light ones), instead of every task
        # writing a small file into every month it happens to hold.
        return self.clean_batch(landed).join(stored, ["hash_1", "hash_2"], "left_anti").hint("rebalance", "order_month")

    def process_batch(self, landed: DataFrame, batch_id: int) -> None:
        """Store the batch's new lines and their partial aggregates."""
        new = self._new_lines(landed, batch_id)
        self._write(new.select(*[c for c in CLEAN_COLUMNS if c != "order_month"], "first_ingested_at",
                               "hash_1", "hash_2", "order_month"), "lines", batch_id)
        new = self.read("lines").where(F.col("batch_id") == batch_id)
        if "monthly" in self.aggregates:
            m = new.where(not_null("order_month"))
            self._write(m.groupBy("order_month").agg(_money("sales").alias("sales"), _money("profit").alias("profit")),
                        "monthly_partials", batch_id)
            self._write(m.where(not_null("order_id")).select("order_month", "order_id").distinct(),
                        "month_orders", batch_id)
        if "orders" in self.aggregates:
            o = new.where(not_null("order_id")).groupBy("order_id").agg(
                _money("sales").alias("sales"), _money("profit").alias("profit"),
                F.count("row_id").alias("lines"))
            self._write(o, "order_partials", batch_id)
        if "customers" in self.aggregates:
            c = new.where(not_null(*RFM_KEYS))
            self._write(c.groupBy(*RFM_KEYS).agg(
                F.min("order_date").alias("first_purchase"), F.max("order_date").alias("last_purchase"),
                _money("sales").alias("sales"), _money("profit").alias("profit")), "customer_partials", batch_id)
            self._write(c.where(not_null("order_id")).select(*RFM_KEYS, "order_id").distinct(),
                        "customer_orders", batch_id)
            self._write(new.agg(F.max("order_date").alias("last_order_date")), "last_order_date", batch_id)
        if "cohorts" in self.aggregates:
            self._write(new.where(not_null("customer_id", "order_month"))
                           .select("customer_id", "order_month").distinct(), "customer_months", batch_id)
        if "late" in self.aggregates:
            # Every copy counts: a later batch may hold the earlier arrival.
            cleaned = cleaning.trim_text(cleaning.parse_dates(landed.select(*BUSINESS_COLUMNS, "ingested_at")))
            arrivals = cleaned.where(not_null("order_date")).select(
                *[h.alias(name) for name, h in row_hashes(BUSINESS_COLUMNS).items()], "row_id", "order_date", "ingested_at")
            self._write(arrivals.groupBy("hash_1", "hash_2", "row_id", "order_date").agg(
                F.min("ingested_at").alias("first_ingested_at")), "arrivals", batch_id)
        if self.after_batch:
            self.after_batch(self)

    # --- running -----------------------------------------------------------

    def run(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream over ``source`` (see ``landed_stream``). With
        ``available_now`` it processes what has landed and stops; the call
        then waits for it. Otherwise it returns the running query."""
        self._init_tables()
        writer = (source.writeStream.foreachBatch(lambda df, bid: self.process_batch(df, bid))
                  .option("checkpointLocation", self.checkpoint_location))
        if available_now:
            q = writer.trigger(availableNow=True).start()
            q.awaitTermination()
            return q
        return writer.trigger(processingTime=processing_time or "1 minute").start()

    # --- results -----------------------------------------------------------

    def clean_lines(self) -> DataFrame:
        """The stored clean line table (25 columns)."""
        return self.read("lines").select(*CLEAN_COLUMNS)

    def monthly_sales(self) -> DataFrame:
        """Monthly sales, profit, distinct orders and the 3-month average."""
        p = self.read("monthly_partials").groupBy("order_month").agg(
            F.sum("sales").cast("double").alias("sales"), F.sum("profit").cast("double").alias("profit"))
        o = self.read("month_orders").groupBy("order_month").agg(F.count_distinct("order_id").alias("orders"))
        m = p.join(o, "order_month", "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
        w = Window.orderBy("order_month").rowsBetween(-2, 0)
        return m.select("order_month", "sales", "profit", "orders", F.avg("sales").over(w).alias("sales_3m_avg"))

    def order_totals(self) -> DataFrame:
        """Per-order totals over every line stored so far."""
        return self.read("order_partials").groupBy("order_id").agg(
            F.sum("sales").cast("double").alias("order_total_sales"),
            F.sum("profit").cast("double").alias("order_total_profit"),
            F.sum("lines").cast("bigint").alias("order_line_items"))

    def rfm_metrics(self) -> DataFrame:
        """RFM metrics per customer group, recency from the latest order date
        seen so far plus one day."""
        g = self.read("customer_partials").groupBy(*RFM_KEYS).agg(
            F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
            F.sum("sales").cast("double").alias("monetary"), F.sum("profit").cast("double").alias("total_profit"))
        f = self.read("customer_orders").groupBy(*RFM_KEYS).agg(F.count_distinct("order_id").alias("frequency"))
        snap = self.read("last_order_date").agg(F.date_add(F.max("last_order_date"), 1).alias("_snapshot"))
        out = with_scalars(g.join(f, RFM_KEYS, "left"), snap)
        return out.select(*RFM_KEYS, F.datediff("_snapshot", "last_purchase").cast("bigint").alias("recency"),
                          F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"), "monetary",
                          "first_purchase", "last_purchase", "total_profit")

    def cohort_counts(self) -> DataFrame:
        """Cohort cells over every (customer, month) pair stored so far; a
        late line that is a customer's earliest moves the whole customer."""
        pairs = self.read("customer_months").select("customer_id", "order_month").distinct()
        first = pairs.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
        cells = pairs.join(first, "customer_id").withColumn(
            "cohort_index", (month_number("order_month") - month_number("cohort_month")).cast("bigint"))
        return cells.groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("active_customers"))

    def late_lines(self) -> DataFrame:
        """Lines that first landed more than 30 days after their order date."""
        first = self.read("arrivals").groupBy("hash_1", "hash_2", "row_id", "order_date").agg(
            F.min("first_ingested_at").alias("first_ingested_at"))
        due = utc_micros_of_date("order_date") + F.lit(_LATE_AFTER_MICROS)
        days = F.datediff(utc_date("first_ingested_at"), "order_date").cast("bigint")
        return first.where(F.unix_micros("first_ingested_at") > due).select(
            "row_id", "order_date", "first_ingested_at", days.alias("days_late"))
