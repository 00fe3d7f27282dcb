"""The line stream against the batch operators, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_equal
from tillroll import jobs
from tillroll.operators import cleaning
from tillroll.sources import read_order_lines
from tillroll.schema import LANDED_SCHEMA
from tillroll.streaming import LineStream, landed_stream


def _split_by_arrival(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"landed-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def streamed(spark, sf_small, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    staging, landing = base / "staging", base / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_by_arrival(os.path.join(sf_small, "order_lines.parquet"), str(staging), 4)
    root = str(base / "state")
    for f in files[:2]:
        os.link(f, landing / os.path.basename(f))
    first = LineStream(spark, root)
    first.run(landed_stream(spark, str(landing), max_files_per_trigger=1))
    for f in files[2:]:
        os.link(f, landing / os.path.basename(f))
    resumed = LineStream(spark, root)
    resumed.run(landed_stream(spark, str(landing), max_files_per_trigger=1))
    return resumed, files


def test_stream_ran_in_several_batches(spark, streamed):
    stream, _ = streamed
    batches = stream.read("lines").select("batch_id").distinct().count()
    assert batches >= 3


def test_incremental_load_equals_batch_clean_lines(spark, streamed, sf_small):
    stream, _ = streamed
    assert_frames_equal(stream.clean_lines(), jobs.clean_order_lines(spark, sf_small))


def test_late_lines_equal_batch_arrivals(spark, streamed, sf_small):
    stream, _ = streamed
    landed = read_order_lines(spark, sf_small)
    arrivals = LineStream.clean_batch(landed)
    late = arrivals.where(F.col("order_date").isNotNull() & (
        F.col("first_ingested_at") > F.to_utc_timestamp(F.col("order_date").cast("timestamp"),
                                                         spark.conf.get("spark.sql.session.timeZone"))
        + F.expr("INTERVAL 720 HOURS")))
    want = late.select("row_id", "order_date", "first_ingested_at",
                       F.datediff(F.to_date(F.from_utc_timestamp("first_ingested_at", "UTC")),
                                  "order_date").cast("bigint").alias("days_late"))
    assert_frames_equal(stream.late_lines(), want)


def test_replaying_a_batch_changes_nothing(spark, streamed):
    stream, files = streamed
    before = stream.monthly_sales().collect()
    lines_before = stream.clean_lines().count()
    last = stream.read("lines").agg(F.max("batch_id")).first()[0]
    batch = spark.read.parquet(files[-1])
    stream.process_batch(batch, last)
    assert stream.clean_lines().count() == lines_before
    assert sorted(stream.monthly_sales().collect()) == sorted(before)


def test_clean_batch_matches_clean_lines(spark, sf_small):
    landed = read_order_lines(spark, sf_small)
    got = LineStream.clean_batch(landed).drop("first_ingested_at")
    assert_frames_equal(got.select(*cleaning.clean_lines(landed).columns), cleaning.clean_lines(landed))


def _landed(spark, rows):
    """Landed lines made up for these tests: (row_id, order_date, sales, ingested_at)."""
    lines = spark.createDataFrame(rows, "row_id long, order_date string, sales double, ingested_at string")
    lines = lines.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    return lines.select(*[(F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                          for f in LANDED_SCHEMA.fields])


def test_a_batch_stopped_after_its_lines_is_made_good_by_its_replay(spark, tmp_path):
    first = _landed(spark, [(1, "1/5/2020", 10.0, "2020-01-06"), (2, "2/5/2020", 5.0, "2020-02-06")])
    second = _landed(spark, [(2, "2/5/2020", 5.0, "2020-03-06"), (3, "2/7/2020", 7.0, "2020-03-06")])
    stream = LineStream(spark, str(tmp_path / "state"))
    stream._init_tables()
    stream.process_batch(first, 0)
    write, seen = stream._write, []

    def stops(df, name, batch_id):
        if seen:
            raise RuntimeError("stopped")
        seen.append(name)
        write(df, name, batch_id)

    stream._write = stops
    with pytest.raises(RuntimeError, match="stopped"):
        stream.process_batch(second, 1)
    assert seen == ["lines"]
    stream._write = write
    stream.process_batch(second, 1)
    got = {str(r.order_month): r.sales for r in stream.monthly_sales().collect()}
    assert got == {"2020-01-01": 10.0, "2020-02-01": 12.0}
    assert stream.clean_lines().count() == 3


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_lateness_goes_by_the_earliest_copy_in_any_order(spark, tmp_path, order):
    copies = [_landed(spark, [(1, "1/5/2020", 10.0, "2020-06-01"), (2, "1/5/2020", 1.0, "2020-03-01")]),
              _landed(spark, [(1, "1/5/2020", 10.0, "2020-01-06"), (2, "1/5/2020", 1.0, "2020-02-20")])]
    stream = LineStream(spark, str(tmp_path / "state"), ("late",))
    stream._init_tables()
    for batch_id, i in enumerate(order):
        stream.process_batch(copies[i], batch_id)
    assert [(r.row_id, r.days_late) for r in stream.late_lines().collect()] == [(2, 46)]


def test_first_lines_are_shuffled_once(spark, sf_small):
    landed = read_order_lines(spark, sf_small)
    first = LineStream.clean_batch(landed, by_month=True)
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert_frames_equal(first, LineStream.clean_batch(landed))
