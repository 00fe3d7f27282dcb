"""Property tests: quantile bins against exact fractions, and independence from
partitioning and bucket counts."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from lines import clean_rows
from tillroll.operators import ranking, summaries
from tillroll.operators.ranking import DuplicateEdgesError

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def quintile_bins(values):
    """Right-closed bins between interpolated quintile edges, worked out in
    exact fractions, or None when two edges are equal."""
    ordered = sorted(values)
    edges = []
    for k in range(6):
        place = Fraction((len(values) - 1) * k, 5)
        low = int(place)
        high = min(low + 1, len(values) - 1)
        edges.append(ordered[low] + (place - low) * (ordered[high] - ordered[low]))
    if len(set(edges)) < 6:
        return None
    return [max(1, sum(v > e for e in edges)) for v in values]


@SETTINGS
@example([0, 0, 0, 2, 3, 6, 4, 4, 4, 4, 3, 4, 3, 3, 1, 1], 1)
@given(st.lists(st.integers(min_value=0, max_value=12), min_size=2, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_quantile_bins_match_exact_edges(spark, values, buckets):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    want = quintile_bins(values)
    if want is None:
        with pytest.raises(DuplicateEdgesError):
            ranking.quantile_bins(df, "v", "bin", n_buckets=buckets)
        return
    got = ranking.quantile_bins(df, "v", "bin", n_buckets=buckets).orderBy("id").collect()
    assert [r.bin for r in got] == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_grouped_positions_are_a_row_number(spark, rows, buckets):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    got = ranking.positions(df, ["v", "id"], ["g"], n_buckets=buckets).collect()
    pdf = pd.DataFrame(rows, columns=["g", "v"]).reset_index().rename(columns={"index": "id"})
    pdf["want"] = pdf.sort_values(["v", "id"]).groupby("g").cumcount() + 1
    want = dict(zip(pdf["id"], pdf["want"]))
    assert {r.id: r.position for r in got} == want


@SETTINGS
@given(st.lists(st.floats(min_value=-100, max_value=100, allow_nan=False), min_size=1, max_size=30))
def test_exact_quantiles_match_pandas(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    q = ranking.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"], n_buckets=3).first()
    s = pd.Series(values, dtype="float64")
    for got, p in zip((q.a, q.b, q.c), (0.25, 0.5, 0.75)):
        assert got == pytest.approx(s.quantile(p), rel=1e-12, abs=1e-12)


def test_summaries_do_not_depend_on_partitioning(spark):
    rows = [dict(row_id=i, order_id=f"O{i % 7}", customer_id=f"C{i % 5}", order_date=f"2020-0{1 + i % 3}-1{i % 9}",
                 category=["X", "Y", None][i % 3], region=["N", "S", ""][i % 3], sales=round(i * 1.37, 2),
                 profit=round((i % 11 - 5) * 0.91, 2)) for i in range(60)]
    lines = clean_rows(spark, rows)
    one = summaries.category_summary(lines.coalesce(1)).orderBy("category").collect()
    many = summaries.category_summary(lines.repartition(7)).orderBy("category").collect()
    assert one == many
    total = sum(r["sales"] for r in rows)
    by_month = summaries.monthly_sales(lines.repartition(5)).collect()
    assert sum(r.sales for r in by_month) == pytest.approx(total, abs=1e-6)
