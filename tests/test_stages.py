"""Stages write their tables, overwrite on re-run, and fail before writing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lines import six_lines
from tillroll import jobs, plans
from tillroll.operators import rfm

TEN = ["monthly_sales", "category_summary", "region_summary", "orders_enriched", "monthly_features",
       "customer_rfm", "rfm_segment_summary", "cohort_counts", "cohort_retention", "dashboard_data"]


def test_run_all_stages_writes_ten_tables_and_reruns(spark, sf_small, tmp_path):
    lines = jobs.clean_order_lines(spark, sf_small)
    out = str(tmp_path / "out")
    first = {r.table_name: r.row_count for r in plans.run_all_stages(lines, out).collect()}
    assert sorted(first) == sorted(TEN)
    assert first["orders_enriched"] == lines.count()
    again = {r.table_name: r.row_count for r in plans.run_all_stages(lines, out).collect()}
    assert again == first
    monthly = spark.read.option("header", True).csv(f"{out}/monthly_sales")
    assert monthly.count() == first["monthly_sales"]
    wide = spark.read.option("header", True).csv(f"{out}/cohort_retention")
    assert wide.columns[0] == "cohort_month" and wide.columns[1] == "m0"
    assert os.path.isdir(f"{out}/quality_report/numeric_summary")


def test_feature_stage_fails_on_missing_month_without_writing(spark, sf_small, tmp_path):
    lines = jobs.clean_order_lines(spark, sf_small)
    months = sorted(r[0] for r in lines.select("order_month").distinct().collect() if r[0])
    gapped = lines.where(F.col("order_month") != F.lit(months[len(months) // 2]))
    out = str(tmp_path / "gap")
    with pytest.raises(ValueError, match="missing"):
        plans.feature_stage(gapped, out)
    assert not os.path.exists(f"{out}/orders_enriched") and not os.path.exists(f"{out}/monthly_features")


def test_single_stages_match_their_queries(spark, sf_small, tmp_path):
    lines = plans.materialize_lines(jobs.clean_order_lines(spark, sf_small), str(tmp_path / "lines"))
    counts = {r.table_name: r.row_count for r in plans.customer_stage(lines, str(tmp_path / "c")).collect()}
    assert counts["customer_rfm"] == rfm.customer_rfm(lines).count()
    assert counts["cohort_retention"] == lines.where("customer_id IS NOT NULL AND order_month IS NOT NULL") \
        .groupBy("customer_id").agg(F.min("order_month").alias("c")).select("c").distinct().count()


def test_pipeline_runs_chosen_stages_only(spark, sf_small, tmp_path):
    lines = jobs.clean_order_lines(spark, sf_small)
    got = {r.table_name for r in plans.run_all_stages(lines, str(tmp_path / "p"), stages=("explore",)).collect()}
    assert got == {"monthly_sales", "category_summary", "region_summary"}
    with pytest.raises(ValueError):
        plans.run_all_stages(lines, str(tmp_path / "q"), stages=("nope",))


def test_quality_report_moves_no_whole_lines(spark):
    repeats = plans.quality_report(six_lines(spark))["duplicate_row_count"]
    assert "hashpartitioning(row_id" not in repeats._jdf.queryExecution().executedPlan().toString()
