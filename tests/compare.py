"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "csv_exports", "line_corrections")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            # pandas turns integer columns holding nulls into floats
            return int(v)
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key=None, rel=1e-9, abs_=1e-6):
    """Row count, column names and values (order-insensitive) must agree."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = _rows(got, cols)
    w = _rows(want, cols)
    if key is not None:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        w.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    bad = 0
    first = None
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad += 1
            if first is None:
                first = (a, b)
    assert bad == 0, f"{bad} rows differ; first: spark={first[0]} duckdb={first[1]}"


def assert_frames_equal(got_df, want_df, rel=1e-9, abs_=1e-6):
    """Two Spark DataFrames hold the same rows (order-insensitive)."""
    got, want = got_df.toPandas(), want_df.toPandas()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g, w = sorted(_rows(got, cols), key=_key), sorted(_rows(want, cols), key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
