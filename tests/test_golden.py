"""Hand-worked cases on small tables the tests build, including odd rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from lines import clean_rows, six_lines
from tillroll.functions import parse_us_date, round_half_even, strip_white_space
from tillroll.operators import cleaning, distributions, ranking, rfm, summaries
from tillroll.operators.ranking import DuplicateEdgesError


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_margin_flag_and_clip(spark):
    df = six_lines(spark)
    df = cleaning.with_clipped_margin(cleaning.with_discount_flag(cleaning.with_profit_margin(df)))
    rows = {r.row_id: r for r in df.collect()}
    assert [rows[i].profit_margin for i in range(1, 7)] == [0.2, -0.2, None, 0.1, -2.0, 0.5]
    assert [rows[i].discounted for i in range(1, 7)] == [False, True, False, True, False, False]
    assert [rows[i].clipped_margin for i in range(1, 7)] == [0.2, -0.2, None, 0.1, -1.0, 0.5]


def test_monthly_sales_rolling_mean(spark):
    m = summaries.monthly_sales(six_lines(spark)).orderBy("order_month").collect()
    assert [r.sales for r in m] == [150.0, 330.0, 120.0]
    assert [r.orders for r in m] == [2, 2, 1]
    assert [r.sales_3m_avg for r in m] == [150.0, 240.0, 200.0]


def test_category_summary(spark):
    c = by_key(summaries.category_summary(six_lines(spark)), "category")
    assert (c["X"]["sales"], c["X"]["profit"], c["X"]["orders"]) == (400.0, 45.0, 3)
    assert (c["X"]["avg_margin"], c["X"]["margin_pct"]) == (0.15, 0.1125)
    assert (c["Y"]["sales"], c["Y"]["profit"], c["Y"]["orders"]) == (200.0, -10.0, 3)
    assert (c["Y"]["avg_margin"], c["Y"]["margin_pct"]) == (-0.5667, -0.05)


def test_order_totals(spark):
    o = by_key(summaries.order_totals(six_lines(spark)), "order_id")
    assert (o["O1"]["order_total_sales"], o["O1"]["order_total_profit"], o["O1"]["order_line_items"]) == (150, 10, 2)


def test_rfm_metrics_scores_and_labels(spark):
    scored = rfm.customer_rfm(six_lines(spark), on_duplicate_edges="keep")
    r = by_key(scored, "customer_id")
    assert (r["A"]["recency"], r["A"]["frequency"], r["A"]["monetary"]) == (39, 2, 450.0)
    assert (r["B"]["recency"], r["B"]["frequency"], r["B"]["monetary"]) == (1, 2, 120.0)
    assert (r["C"]["recency"], r["C"]["frequency"], r["C"]["monetary"]) == (11, 1, 30.0)
    assert (r["A"]["rfm_score"], r["A"]["segment_rfm"]) == ("135", "Cant Lose Them")
    assert (r["B"]["rfm_score"], r["B"]["segment_rfm"]) == ("553", "Loyal Customers")
    assert (r["C"]["rfm_score"], r["C"]["segment_rfm"]) == ("311", "Promising")
    assert r["A"]["rfm_sum"] == 9


@pytest.mark.parametrize("text,expected", [
    ("1/3/2014", dt.date(2014, 1, 3)), ("01/03/2014", dt.date(2014, 1, 3)), ("2/30/2014", None),
    ("1/3/14", None), ("2014-01-03", None), (" 1/3/2014", None), ("1/3/2014 ", None), ("", None),
    (None, None), ("2/29/2020", dt.date(2020, 2, 29)), ("not a date", None),
])
def test_strict_us_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse_us_date("d").alias("p")).first().p
    assert got == expected


def test_trim_white_space(spark):
    vals = ["\ta ", "   ", "　x\u001c", None, "a  b", "  é\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(strip_white_space("s").alias("t"))
    assert [r.t for r in df.collect()] == ["a", "", "x", None, "a  b", "é"]


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
    ([1, 2, 3, 3, 3, 6, 7, 8, 9, 10], [1, 1, 2, 2, 2, 3, 4, 4, 5, 5]),
])
def test_quantile_bins(spark, values, expected):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    got = ranking.quantile_bins(df, "v", "bin", on_duplicate_edges="keep").orderBy("id").collect()
    assert [r.bin for r in got] == expected


def test_repeated_edges_raise(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(10)], "id long, v double")
    with pytest.raises(DuplicateEdgesError):
        ranking.quantile_bins(df, "v", "bin")
    one = spark.createDataFrame([(1, 5.0)], "id long, v double")
    with pytest.raises(DuplicateEdgesError):
        ranking.quantile_bins(one, "v", "bin")


def test_null_values_get_null_bins(spark):
    df = spark.createDataFrame([(i, float(i) if i % 3 else None) for i in range(20)], "id long, v double")
    got = {r.id: r.bin for r in ranking.quantile_bins(df, "v", "bin").collect()}
    assert all(got[i] is None for i in range(0, 20, 3))
    assert all(1 <= got[i] <= 5 for i in range(20) if i % 3)


def test_frequency_ties_break_by_id(spark):
    m = spark.createDataFrame([(c, "n", "s", 1) for c in ["E", "B", "D", "A", "C"]],
                              "customer_id string, customer_name string, segment string, frequency long")
    ranked = rfm.frequency_rank(m)
    assert [r.customer_id for r in ranked.orderBy("frequency_rank").collect()] == ["A", "B", "C", "D", "E"]


def test_segment_rules_cover_all_125_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score long, f_score long, m_score long").withColumn(
        "label", rfm.segment_label())
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    expected = [8, 22, 20, 9, 20, 12, 8, 4, 22]
    labels = [lab for lab, *_ in rfm.SEGMENT_RULES] + [rfm.DEFAULT_SEGMENT]
    assert [counts[lab] for lab in labels] == expected
    assert {r.r_score for r in df.where("label = 'Promising'").collect()} == {3}


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.001,)], "x double")
    assert [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()] == [0.12, 1.01, 2.68, 0.0]


def test_histogram_bins(spark):
    lines = clean_rows(spark, [dict(row_id=i, order_id="O", customer_id="A", order_date="2020-01-01",
                                    sales=1.0, profit=p) for i, p in enumerate([0.0, 0.1, 0.5, 1.0])])
    h = distributions.margin_histogram(lines, bins=4).orderBy("bin").collect()
    assert [r.lines for r in h] == [2, 0, 1, 1]
    assert (h[0].bin_start, h[-1].bin_end) == (0.0, 1.0)


def test_box_stats_and_exact_quantiles(spark):
    lines = clean_rows(spark, [dict(row_id=i, order_id="O", customer_id="A", order_date="2020-01-01",
                                    category="X", sales=1.0, profit=float(p)) for i, p in enumerate([1, 2, 3, 4, 100])])
    b = distributions.margin_box_stats(lines).first()
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.n) == (2.0, 3.0, 4.0, 1.0, 4.0, 5)
    four = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    q = ranking.exact_quantiles(four, "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (q.a, q.b, q.c) == (1.75, 2.5, 3.25)


def test_sorted_positions_put_undated_last(spark):
    lines = clean_rows(spark, [
        dict(row_id=5, order_id="O", customer_id="A", order_date=None, sales=1.0, profit=1.0),
        dict(row_id=2, order_id="O", customer_id="A", order_date="2020-01-05", sales=1.0, profit=1.0),
        dict(row_id=1, order_id="O", customer_id="A", order_date="2020-01-05", sales=1.0, profit=1.0),
        dict(row_id=3, order_id="O", customer_id="A", order_date="2019-12-31", sales=1.0, profit=1.0),
    ])
    got = [r.row_id for r in ranking.sorted_positions(lines, n_buckets=3).orderBy("position").collect()]
    assert got == [3, 1, 2, 5]


def test_subcategory_region_matrix_fills_every_pair(spark):
    lines = clean_rows(spark, [
        dict(row_id=1, order_id="O", customer_id="A", order_date="2020-01-05", sub_category="S1", region="",
             sales=1.0, profit=5.0),
        dict(row_id=2, order_id="O", customer_id="A", order_date="2020-01-05", sub_category="S2", region="R, 1",
             sales=1.0, profit=-1.0),
        dict(row_id=3, order_id="O", customer_id="A", order_date="2020-01-05", sub_category="S3", region=None,
             sales=1.0, profit=9.0),
    ])
    got = {(r.sub_category, r.region): (r.profit, r.row_position)
           for r in summaries.subcategory_region_profit(lines).collect()}
    assert got == {("S1", ""): (5.0, 1), ("S1", "R, 1"): (0.0, 1), ("S2", ""): (0.0, 3),
                   ("S2", "R, 1"): (-1.0, 3), ("S3", ""): (0.0, 2), ("S3", "R, 1"): (0.0, 2)}


def test_sort_rows_puts_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "id long, v double")
    assert [r.id for r in ranking.sort_rows(df, ["v"]).collect()] == [1, 3, 2]
    assert [r.id for r in ranking.sort_rows(df, ["v"], ascending=False).collect()] == [3, 1, 2]


def test_segment_labels_of_ten_scores(spark):
    scores = "r_score bigint, f_score bigint, m_score bigint"
    df = spark.createDataFrame([(10, 9, 7), (2, 4, 1), (5, 8, 1), (5, 3, 5), (None, 1, 1)], scores)
    labels = [r.segment_rfm for r in rfm.rfm_segments(df, q=10).collect()]
    assert labels == ["Champions", "Lost", "Loyal Customers", "Needs Attention", None]


def test_density_far_from_all_values_is_zero(spark):
    df = spark.range(500_001).selectExpr("1.0D as sales", "if(id = 0, 1.0D, 0.0D) as profit")
    rows = distributions.margin_density(df).orderBy("point").collect()
    assert len(rows) == 200 and rows[100].density == 0.0
    n, s = 500_001, 500_001 ** -0.5
    assert rows[0].density == pytest.approx(0.3989422804 / (s * n ** -0.2) * (n - 1) / n, rel=1e-6)
