"""Product and customer analyses against brute force, on small lines made up for
the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_equal
from lines import clean_rows
from tillroll import jobs
from tillroll.operators import (
    customer_dimension,
    forecasts,
    level_shifts,
    profit_drivers,
    public_extract,
    reach,
    return_scores,
    star_schema,
)
from tillroll.schema import BUSINESS_COLUMNS


def months(n, start=dt.date(2020, 11, 1)):
    k = start.year * 12 + start.month - 1
    return [dt.date((k + i) // 12, (k + i) % 12 + 1, 1) for i in range(n)]


@pytest.mark.parametrize("n", [12, 13, 20, 40])
def test_forecast_equals_a_solved_fit(spark, n):
    rnd, when = random.Random(n), months(n)
    sales = {p: [rnd.choice([0.0, 50.0 + t * s + rnd.random() * 9]) for t in range(n)] for p, s in (("up", 3), ("down", -4))}
    rows = [dict(row_id=1, order_id="O", product_id=p, order_date=when[t], sales=y) for p, ys in sales.items() for t, y in enumerate(ys) if y]
    rows += [dict(row_id=2, order_id="O", product_id=None, order_date=d, sales=9.0) for d in (when[0], when[-1])]
    rows += [dict(row_id=3, order_id="O", product_id="up", order_date=None, sales=9.0), dict(row_id=4, order_id="O", product_id="nothing", order_date=when[3], sales=None)]
    got = {(r.product_id, r.forecast_month): r.forecast_sales for r in forecasts.product_sales_forecast(clean_rows(spark, rows)).collect()}
    later = months(n + 12)
    design = np.array([[t, *(d.month == m for m in range(1, 13))] for t, d in enumerate(later)], float)
    want = {}
    for p, ys in {**sales, "nothing": [0.0] * n}.items():
        fit = np.linalg.lstsq(design[:n], np.array(ys), rcond=None)[0]
        want |= {(p, later[t]): max(0.0, float(design[t] @ fit)) for t in range(n, n + 12)}
    assert got == ({k: pytest.approx(v, abs=1e-6) for k, v in want.items()} if n >= 13 else {})


def test_periods_of_an_identity_follow_each_other(spark):
    days = [("2020-01-01", 5, "Ann", "S"), ("2020-01-01", 4, "Bob", "S"), ("2020-02-01", 1, "Ann", "S"), ("2020-03-01", 1, "Ann", "T"),
            ("2020-04-01", 1, "Ann", "S"), ("2020-05-01", 1, None, "S"), (None, 1, "Zoe", "S"), ("2020-04-01", 1, "Ana", "S")]
    lines = clean_rows(spark, [dict(row_id=r, order_id="O", customer_id="C", order_date=d, customer_name=n, segment=s) for d, r, n, s in days])
    day = dt.date.fromisoformat
    assert sorted(tuple(r) for r in customer_dimension.customer_history(lines).collect()) == [
        ("C", "Ann", "S", day("2020-01-01"), day("2020-02-29")), ("C", "Ann", "S", day("2020-04-01"), None), ("C", "Ann", "T", day("2020-03-01"), day("2020-03-31"))]


def test_return_scores_beat_the_average_on_unseen_orders(spark, sf_mid):
    lines = jobs.clean_order_lines(spark, sf_mid)
    scores = return_scores.customer_return_scores(lines).collect()
    latest = lines.agg(F.max("order_date")).first()[0]
    as_of = latest - dt.timedelta(days=90)
    days = defaultdict(set)
    for r in lines.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct().collect():
        days[r.customer_id].add(r.order_date)
    assert {r.customer_id: r.returned for r in scores if r.as_of == latest} == dict.fromkeys(days)
    want = {c: any(d > as_of for d in ds) for c, ds in days.items() if min(ds) <= as_of}
    past = {r.customer_id: r for r in scores if r.as_of == as_of}
    assert {c: r.returned for c, r in past.items()} == want and len(scores) == len(days) + len(want)
    assert all(0 <= r.return_probability <= 1 for r in scores)
    share = sum(want.values()) / len(want)
    assert np.mean([(r.return_probability - r.returned) ** 2 for r in past.values()]) <= 0.9 * share * (1 - share)
    # What came after the earlier date has no influence on its scores.
    few = lines.where((F.col("order_date") <= F.lit(as_of)) | (F.col("order_date") == F.lit(latest)))
    again = {r.customer_id: r.return_probability for r in return_scores.customer_return_scores(few).collect() if r.as_of == as_of}
    assert again == {c: pytest.approx(r.return_probability, abs=1e-9) for c, r in past.items()}


def test_return_scores_without_history(spark):
    lines = clean_rows(spark, [dict(row_id=1, order_id="O", customer_id="A", order_date="2020-01-05")])
    assert [tuple(r)[1:] for r in return_scores.customer_return_scores(lines).collect()] == [("A", 0.5, None)]
    assert return_scores.customer_return_scores(lines.limit(0)).count() == 0


def slow_runs(x):
    n = len(x)
    fee = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) * math.log(n)
    found = []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cuts, n]
            runs = [x[a:b] for a, b in zip(ends, ends[1:])]
            if min(map(len, runs)) >= 3:
                found.append((sum((v - sum(r) / len(r)) ** 2 for r in runs for v in r) + fee * len(runs), len(runs), cuts))
    least = min(found)[0]
    return min((k, cuts) for total, k, cuts in found if total <= least + 1e-9 * abs(least))[1]


def test_level_shifts_equal_trying_every_cut():
    rnd = random.Random(2)
    for n in (6, 9, 13):
        rows = [[float(rnd.choice((0, 0, 1)) + (t >= rnd.randint(2, n)) * rnd.choice((0, 5))) for t in range(n)] for _ in range(60)]
        rows += [[0.0] * n, [7.0] * n, [0.0] * 3 + [9.0] * (n - 3)]
        got = [tuple(np.flatnonzero(r)[1:].tolist()) for r in level_shifts.best_runs(np.array(rows))]
        assert got == [slow_runs(r) for r in rows]


def test_level_shifts_of_lines(spark):
    when = months(12)
    rows = [dict(row_id=1, order_id="O", product_id=p, order_date=when[t], sales=s) for p, t, s in
            [*(("up", t, 2.0 if t < 5 else 12.0) for t in range(12)), ("late", 11, 1.0), (None, 0, 5.0)]]
    got = [tuple(r) for r in level_shifts.sales_level_shifts(clean_rows(spark, rows)).collect()]
    assert sorted(got) == [("late", when[9], 0.0, pytest.approx(1 / 3)), ("up", when[5], 2.0, 12.0)]
    assert level_shifts.sales_level_shifts(clean_rows(spark, [r for r in rows if r["order_date"] < when[5]])).count() == 0


def test_reach_of_any_span_from_stored_summaries(spark, sf_mid, tmp_path):
    lines = jobs.clean_order_lines(spark, sf_mid).select("customer_id", "order_date").where("order_date is not null")
    late, path = F.dayofmonth("order_date") % 3 == 0, str(tmp_path / "reach")
    reach.add_to_reach(spark, path, lines.where(~late))
    reach.add_to_reach(spark, path, lines.where(late))
    days = reach.add_to_reach(spark, path, lines.where("year(order_date) = 2021"))
    seen = defaultdict(set)
    for r in lines.distinct().collect():
        seen[r.order_date].add(r.customer_id)
    exact = lambda a, b: len(set().union(*(c for d, c in seen.items() if a <= d <= b)) - {None})
    got = reach.monthly_reach(days).collect()
    assert len(got) == 72 * 73 // 2
    errors = []
    for r in got:
        end = (r.last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        errors.append(abs(r.customers / exact(r.first_month, end) - 1))
    assert max(errors) <= 0.1 and np.mean(np.array(errors) <= 0.05) >= 0.95
    assert reach.reach_between(days, "2021-02-03", "2021-06-09") == pytest.approx(exact(dt.date(2021, 2, 3), dt.date(2021, 6, 9)), rel=0.05)
    assert reach.reach_between(days, "1999-01-01", "1999-02-01") == 0


def test_effects_add_up_to_the_change_in_profit(spark):
    sold = [("p", 2020, 10, 100.0, 0.0, 20.0), ("p", 2021, 20, 180.0, 0.1, 30.0), ("gone", 2020, 1, 5.0, 0.0, 2.0), ("p", 2023, 1, 9.0, 0.0, 4.0),
            ("free", 2021, 1, 0.0, 1.0, -3.0), ("p", 2021, 0, 5.0, 0.0, 5.0), ("p", 2021, 1, 5.0, None, 5.0), (None, 2021, 1, 5.0, 0.0, 5.0)]
    lines = clean_rows(spark, [dict(row_id=1, order_id="O", product_id=p, order_date=f"{y}-05-05", quantity=q, sales=s, discount=d, profit=g) for p, y, q, s, d, g in sold])
    got = sorted(tuple(r) for r in profit_drivers.profit_change_drivers(lines).collect())
    near = lambda *values: tuple(pytest.approx(v, abs=1e-6) for v in values)
    assert got == [
        ("gone", 2021, *near(2, 0, -2, 0, 0, 0)), ("p", 2021, *near(20, 30, 20, 0, -20, 10)),
        ("p", 2022, *near(30, 0, -30, 0, 0, 0)), ("p", 2023, *near(0, 4, 4, 0, 0, 0))]
    assert profit_drivers.profit_change_drivers(lines.limit(0)).count() == 0


def test_public_places_are_shared_by_enough_customers(spark):
    def slow(rows, least):
        rows = [dict(r) for r in rows]
        for place in ("city", "state", "region", "country", None):
            seen = defaultdict(set)
            key = lambda r: tuple(r[c] for c in public_extract.GROUP)
            for r in rows:
                seen[key(r)] |= {r["customer_id"]} - {None}
            small = [len(seen[key(r)]) < least for r in rows]
            if place is None:
                return [r for r, s in zip(rows, small) if not s]
            for r, s in zip(rows, small):
                r[place] = None if s else r[place]

    rnd = random.Random(4)
    rows = [dict(row_id=i, order_id="O", order_date="2020-01-05", sales=float(i), customer_id=rnd.choice([None, *"abcdefgh"]), segment=rnd.choice("ST"),
                 country=rnd.choice("AAB"), region=rnd.choice("NNNS"), state=rnd.choice(["1", "1", "2", None]), city=rnd.choice(["u", "v", "w", None])) for i in range(150)]
    rows.append({**rows[0], "segment": "alone"})
    got = public_extract.public_extract(clean_rows(spark, rows), least=4)
    assert got.columns == public_extract.PUBLIC_COLUMNS
    pick = ("sales", *public_extract.GROUP)
    assert sorted(map(repr, (tuple(r[c] for c in pick) for r in got.collect()))) == sorted(repr(tuple(r[c] for c in pick)) for r in slow(rows, 4))
    assert public_extract.public_extract(clean_rows(spark, rows[:1])).count() == 0


def test_star_schema_gives_the_lines_back_and_keeps_its_keys(spark, sf_small, tmp_path):
    lines, path = jobs.clean_order_lines(spark, sf_small).checkpoint(), str(tmp_path / "warehouse")
    tables = lambda: {n: {tuple(r) for r in spark.read.parquet(f"{path}/{n}").collect()} for n in star_schema.DIMENSIONS}
    star_schema.load_star_schema(path, lines.where("row_id % 3 = 0"))
    early = tables()
    star_schema.load_star_schema(path, lines)
    late = tables()
    assert all(early[n] < late[n] for n in early)
    joined = star_schema.load_star_schema(path, lines)
    assert tables() == late and joined.count() == lines.count()
    for name in star_schema.DIMENSIONS:
        dimension = spark.read.parquet(f"{path}/{name}")
        assert dimension.count() == dimension.select(f"{name}_key").distinct().count() == dimension.drop(f"{name}_key").distinct().count()
        joined = joined.join(dimension, f"{name}_key")
    assert_frames_equal(joined.select(*BUSINESS_COLUMNS), lines.select(*BUSINESS_COLUMNS))


def test_lines_meet_dimensions_without_their_texts(spark):
    lines = clean_rows(spark, [dict(row_id=i, order_id="O", customer_id=c, city=None, order_date=None) for i, c in enumerate(["a", None, "a"])])
    dimensions = {name: lines.select(*columns).distinct().select(F.monotonically_increasing_id().alias(f"{name}_key"), *columns)
                  for name, columns in star_schema.DIMENSIONS.items()}
    facts = star_schema.fact_rows(lines, dimensions)
    keys = {r.row_id: r.customer_key for r in facts.collect()}
    assert len(keys) == 3 and keys[0] == keys[2] != keys[1]
    assert not re.search(r"Join \[[^\]]*(city|customer_id)#", facts._jdf.queryExecution().executedPlan().toString())
