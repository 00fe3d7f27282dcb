"""The unified sales history: every landing order, replays and restarts, on small
feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from lines import landed_rows
from tillroll.schema import CORRECTIONS_SCHEMA, CSV_EXPORTS_SCHEMA
from tillroll.sources.csv_exports import parse_csv_exports
from tillroll.streaming import SalesHistory, sales_history

HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,Region,State,City,Postal Code,Category,Sub-Category,Product ID,Product Name,Sales,Quantity,Discount,Profit"
#: Also in the store lines below, but for the row id and sales.
RECORD = "{},O1,1/5/2020,1/5/2020,Ground,A,Name,Household,Arvenia,Coastal,State,City,01234,X,Sub,P1,Product,{},1,0,1"


def store_lines(spark):
    base = dict(order_id="O1", order_date="1/5/2020", ship_date="1/5/2020", customer_id="A", profit=1.0)
    return landed_rows(spark, [dict(base, row_id=1, sales=10.0), dict(base, row_id=2, sales=20.0), dict(base, row_id=2, sales=20.0),
                               dict(base, row_id=3, sales=30.0, order_date="2/5/2020"), dict(base, row_id=None, sales=40.0, order_date="x")])


def export_files(spark):
    text = "\n".join([HEADER, RECORD.format(1, 10), RECORD.format(7, 70), RECORD.format("NA", 80), RECORD.format(8, 70)])
    return spark.createDataFrame([("a.csv", None, bytearray(text.encode()))], CSV_EXPORTS_SCHEMA)


def restatements(spark):
    at = dt.datetime(2021, 1, 1)
    rows = [(1, 1, at, "update", 11.0, None, None, None, None), (2, 3, at, "delete", None, None, None, None, None),
            (3, 7, at, "update", 77.0, None, None, None, None), (3, 7, at, "update", 77.0, None, None, None, None),
            (4, 8, at, "update", 77.0, None, None, None, None), (5, 99, at, "delete", None, None, None, None, None)]
    return spark.createDataFrame(rows, CORRECTIONS_SCHEMA)


FEEDS = {"store_lines": store_lines, "export_lines": export_files, "restatements": restatements}
#: Row id and sales once all have landed; the only line of February is deleted.
WANT = [(-1, 40.0), (-1, 80.0), (1, 11.0), (2, 20.0), (7, 77.0), (8, 77.0)]


def found(history):
    return sorted((-1 if r.row_id is None else r.row_id, r.sales) for r in history.history().collect())


@pytest.mark.parametrize("order", itertools.permutations(FEEDS))
def test_every_landing_order_gives_one_history(spark, tmp_path, order):
    history = SalesHistory(spark, str(tmp_path))
    for feed in order:
        history.land(feed, FEEDS[feed](spark), 0)
        history.publish()
    assert found(history) == WANT


def test_rows_that_land_again_change_nothing(spark, tmp_path):
    history, order = SalesHistory(spark, str(tmp_path)), list(FEEDS)
    for feed in order:
        history.land(feed, FEEDS[feed](spark), 0)
    history.publish()
    # A new delivery of the first feed and a replay of the last.
    history.land(order[0], FEEDS[order[0]](spark), 1)
    history.land(order[-1], FEEDS[order[-1]](spark), 0)
    history.publish()
    assert found(history) == WANT


def test_a_stop_while_publishing_is_made_good(spark, tmp_path):
    history = SalesHistory(spark, str(tmp_path))
    history.land("store_lines", store_lines(spark), 0)
    rebuild = history._rebuild

    def stops(lines, touched):
        rebuild(lines, touched)
        raise RuntimeError("stopped")

    history._rebuild = stops
    history.land("export_lines", export_files(spark), 0)
    with pytest.raises(RuntimeError, match="stopped"):
        history.publish()
    resumed = SalesHistory(spark, str(tmp_path))
    resumed.land("restatements", restatements(spark), 0)
    resumed.publish()
    assert found(resumed) == WANT
    with pytest.raises(ValueError, match="unknown feeds"):
        resumed.run(other=None)


def test_landing_lines_shuffles_none(spark):
    landed = sales_history.FEEDS["store_lines"](store_lines(spark))
    assert landed.count() == 5
    assert "Exchange" not in landed._jdf.queryExecution().executedPlan().toString()
