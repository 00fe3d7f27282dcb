"""Builders for small clean-line and landed-line tables used by the tests."""

from __future__ import annotations

import datetime as dt

from tillroll.schema import CLEAN_SCHEMA, LANDED_SCHEMA

_DEFAULTS = {
    "ship_mode": "Ground", "customer_name": "Name", "segment": "Household", "country": "Arvenia",
    "region": "Coastal", "state": "State", "city": "City", "postal_code": "01234", "category": "X",
    "sub_category": "Sub", "product_id": "P1", "product_name": "Product", "quantity": 1, "discount": 0.0,
}


def clean_rows(spark, rows):
    """A clean line table from dicts; order_date may be a date or 'YYYY-MM-DD'."""
    out = []
    for r in rows:
        r = {**_DEFAULTS, **r}
        d = r.get("order_date")
        if isinstance(d, str):
            d = dt.date.fromisoformat(d)
        s = r.get("ship_date", d)
        if isinstance(s, str):
            s = dt.date.fromisoformat(s)
        rec = dict(r, order_date=d, ship_date=s)
        rec["order_year"] = d.year if d else None
        rec["order_month"] = d.replace(day=1) if d else None
        rec["order_yearmonth"] = d.strftime("%Y-%m") if d else None
        rec["ship_days"] = (s - d).days if (d and s) else None
        out.append(tuple(rec.get(f.name) for f in CLEAN_SCHEMA.fields))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def landed_rows(spark, rows):
    """A landed order-line table from dicts (dates as text)."""
    base = {**_DEFAULTS, "ingested_at": dt.datetime(2024, 1, 1, 12, 0, 0), "source_file": "f1.csv"}
    out = []
    for r in rows:
        rec = {**base, **r}
        out.append(tuple(rec.get(f.name) for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def six_lines(spark):
    """Six lines over three customers, five orders and three months."""
    return clean_rows(spark, [
        dict(row_id=1, order_id="O1", customer_id="A", order_date="2020-01-05", category="X",
             sales=100.0, discount=0.0, profit=20.0),
        dict(row_id=2, order_id="O1", customer_id="A", order_date="2020-01-05", category="Y",
             sales=50.0, discount=0.2, profit=-10.0),
        dict(row_id=3, order_id="O2", customer_id="B", order_date="2020-01-31", category="X",
             sales=0.0, discount=0.0, profit=-5.0),
        dict(row_id=4, order_id="O3", customer_id="A", order_date="2020-02-01", category="X",
             sales=300.0, discount=0.1, profit=30.0),
        dict(row_id=5, order_id="O4", customer_id="C", order_date="2020-02-29", category="Y",
             sales=30.0, discount=None, profit=-60.0),
        dict(row_id=6, order_id="O5", customer_id="B", order_date="2020-03-10", category="Y",
             sales=120.0, discount=0.0, profit=60.0),
    ])
