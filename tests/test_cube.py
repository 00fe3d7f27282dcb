"""The sales cube: subtotals, missing keys, and what its plan moves."""

from __future__ import annotations

from lines import clean_rows
from tillroll import jobs
from tillroll.operators import cube


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ids_count_once_per_subtotal_and_missing_keys_are_no_subtotal(spark):
    first = {"row_id": 1, "order_id": "A", "customer_id": "C", "order_date": "2024-01-05", "sales": 1.5, "profit": 0.0}
    lines = clean_rows(spark, [
        first,
        {**first, "row_id": 2, "category": "Y", "sales": 2.0},
        {**first, "row_id": 3, "order_id": "B", "region": None, "sales": 4.0},
        {**first, "row_id": 4, "order_id": None, "region": "", "sales": None},
    ])
    by_region = cube.sales_cube(lines).where("all_months AND all_categories AND all_segments").collect()
    got = {(r.all_regions, r.region): (r.sales, r.orders, r.customers) for r in by_region}
    assert got == {
        (True, None): (7.5, 2, 1),
        (False, None): (4.0, 1, 1),
        (False, ""): (0.0, 0, 1),
        (False, "Coastal"): (3.5, 1, 1),
    }


def test_neither_whole_lines_nor_ids_per_subtotal_are_shuffled(spark, sf_small):
    p = plan(jobs.sales_cube(spark, sf_small))
    assert "hashpartitioning(row_id" not in p
    assert not [step for step in p.splitlines() if "Expand" in step and ("order_id" in step or "customer_id" in step)]
