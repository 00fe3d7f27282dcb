"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs, plans
from tillroll.operators.common import left_join_keyed
from tillroll.sources import read_order_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_job_plan(spark, sf_small):
    for name in ["monthly_sales", "category_summary", "orders_enriched", "cohort_counts", "margin_density",
                 "apply_line_corrections", "customer_order_intervals", "subcategory_region_profit"]:
        p = plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = jobs.line_profit_margin(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,sales:double,profit:double>" in text


def test_month_features_are_broadcast_to_lines(spark, sf_small):
    p = plan(jobs.attach_monthly_features(spark, sf_small))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_customer_first_month_is_an_aggregate_not_a_window(spark, sf_small):
    p = plan(jobs.cohort_fields(spark, sf_small))
    assert "Window" not in p


def test_top_customers_is_a_distributed_top_k(spark, sf_small):
    p = jobs.top_customers_by_sales(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in p


def test_enriched_lines_are_cleaned_once(spark, sf_small):
    # Finding copies means a shuffle by all columns, the first being row_id.
    assert plan(jobs.orders_enriched(spark, sf_small)).count("hashpartitioning(row_id") <= 1


def test_keyed_join_carries_only_needed_columns(spark, sf_small):
    lines = read_order_lines(spark, sf_small)
    orders = lines.groupBy("order_id").agg(F.count("*").alias("lines"))
    assert "product_name" not in plan(left_join_keyed(lines, orders, "order_id").select("row_id", "lines"))


def test_stages_find_copies_of_lines_without_a_shuffle(spark, sf_small, monkeypatch):
    stored = []
    monkeypatch.setattr(plans, "store_by_order", lambda lines, path: stored.append(plan(lines)) or lines)
    jobs._stage_input(spark, sf_small, "explore_stage")
    assert len(stored) == 1 and "Exchange" not in stored[0]
