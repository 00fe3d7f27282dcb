"""Legacy CSV exports against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import re

import duckdb

from tillroll import jobs
from tillroll.operators import cleaning
from tillroll.sources import csv_exports as ce
from tillroll.sources import load_sales, read_csv_exports, read_sales_csv

HEADERS = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name",
           "Segment", "Country", "Region", "State", "City", "Postal Code", "Category", "Sub-Category",
           "Product ID", "Product Name", "Sales", "Quantity", "Discount", "Profit"]


def brute_force_records(files):
    out = []
    for name, content in files:
        records = [r for r in csv.reader(io.StringIO(content.decode("latin-1"), newline="")) if r]
        header = [h.strip() for h in records[0]]
        for i, rec in enumerate(records[1:], 1):
            out.append((name, i, header, rec))
    return out


def brute_force_lines(files):
    ints, decs = re.compile("[+-]?[0-9]+"), re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
    rows = []
    for _, _, header, rec in brute_force_records(files):
        d = {}
        for h, col in zip(HEADERS, [c for c in ce.BUSINESS_COLUMNS]):
            v = rec[header.index(h)] if h in header and header.index(h) < len(rec) else None
            if v in ce.NULL_TOKENS:
                v = None
            if col in ("row_id", "quantity"):
                v = int(v) if v is not None and ints.fullmatch(v) else None
            elif col in ("sales", "discount", "profit"):
                v = float(v) if v is not None and decs.fullmatch(v) else None
            d[col] = v
        rows.append(d)
    return rows


def key(d):
    return tuple(str(d[c]) for c in ce.BUSINESS_COLUMNS)


def _exports(spark, files):
    return spark.createDataFrame([(n, None, bytearray(c)) for n, c in files],
                                 "file_name string, exported_at timestamp, content binary")


# Made-up export files for the test: reordered columns, an unknown column, a
# missing column, CRLF endings, quoted commas, quotes and line breaks,
# missing-value tokens, Latin-1 bytes and a short record.
FILE_A = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,Region,"
          "State,City,Postal Code,Category,Sub-Category,Product ID,Product Name,Sales,Quantity,Discount,Profit\r\n"
          "1,SO-1,1/4/2019,1/10/2019,Ground,C1, Ann ,Business,Arvenia,Coastal,S,Cit\xe9,00123,Tools,Pens,P1,"
          "\"Pen, \"\"blue\"\"\nsecond line\",5.77,1,0.2,1.6281\r\n"
          "2,SO-1,01/04/2019,1/10/2019,Ground,C1,Ann,Business,Arvenia,Coastal,S,City,00123,Tools,Pens,P2,Pad,"
          "NA,N/A,#N/A,-1.#IND\r\n"
          "3,SO-2,2/30/2019,1/10/2019,Ground,C2,Bo,Business,Arvenia,Coastal,S,City,00124,Tools,Pens,P2,Pad,1e2,2\r\n"
          "1,SO-1,1/4/2019,1/10/2019,Ground,C1,Ann,Business,Arvenia,Coastal,S,Cit\xe9,00123,Tools,Pens,P1,"
          "\"Pen, \"\"blue\"\"\nsecond line\",5.77,1,0.2,1.6281\r\n").encode("latin-1")
FILE_B = ("Customer ID,Store Note,Order ID,Row ID,Order Date,Sales,Profit,Quantity,Discount,Product Name,Segment,"
          "Customer Name,Region,Ship Date,Ship Mode,Country,State,City,Category,Sub-Category,Product ID\n"
          "C3,\"note, with comma\",SO-3,10,3/5/2020,12.5,-1.25,3,0,\"Tray\",Household,Cy,Islands,3/9/2020,"
          "Express,Arvenia,T,Town,Tools,Trays,P3\n"
          "C3,x,SO-3,11,3/5/2020,abc,None,nan,,Tray,Household,Cy,Islands,3/9/2020,Express,Arvenia,T,Town,"
          "Tools,Trays,P3\n").encode("latin-1")


def test_records_and_field_counts(spark):
    files = [("a.csv", FILE_A), ("b.csv", FILE_B)]
    recs = ce.csv_records(_exports(spark, files))
    got = sorted((r.file_name, r.record_number, r["values"]) for r in recs.collect())
    want = sorted((n, i, rec) for n, i, _, rec in brute_force_records(files))
    assert got == want
    mism = ce.csv_field_count_mismatches(_exports(spark, files)).collect()
    assert [(r.file_name, r.record_number, r.fields, r.expected) for r in mism] == [("a.csv", 3, 19, 21)]


def test_fields_bind_by_header_name(spark):
    files = [("a.csv", FILE_A), ("b.csv", FILE_B)]
    got = ce.parse_csv_exports(_exports(spark, files)).collect()
    want = brute_force_lines(files)
    assert sorted((r.asDict() for r in got), key=key) == sorted(want, key=key)
    names = {r.product_name for r in got}
    assert 'Pen, "blue"\nsecond line' in names
    assert {r.city for r in got if r.row_id == 1} == {"Cité"}


def test_stray_quotes_and_line_breaks_cost_no_record(spark):
    # A made-up export: inch marks inside plain fields, text after a quoted field,
    # a number with a line break, blank lines, and a quote that nothing closes.
    text = ('Row ID,Product Name,Sales,City\r\n1,Pipe 5" wide,1.5,a\r\n\r\n2,"Pipe, ""6""" wide,2,\n3,Pipe 7",3,"x\ny"\n'
            '4,"p","12\n",b\n\n"5",,5,\n6,"open,6,c\n').encode("latin-1")
    exports = _exports(spark, [("a.csv", text), ("empty.csv", b""), ("header.csv", b"Row ID,Sales")])
    got = {r.row_id: (r.product_name, r.sales, r.city) for r in ce.parse_csv_exports(exports).collect()}
    assert got == {1: ('Pipe 5" wide', 1.5, "a"), 2: ('Pipe, "6" wide', 2.0, None), 3: ('Pipe 7"', 3.0, "x\ny"),
                   4: ("p", None, "b"), 5: (None, 5.0, None), 6: ('"open', 6.0, "c")}
    assert ce.csv_field_count_mismatches(exports).count() == 0


def test_a_long_field_and_a_broken_record_are_read_whole(spark):
    long = '"' + 'word ""x"", ' * 50_000 + '"'
    broken = FILE_A + b"9,SO-9" + b"," * 5000 + b"\r\n8," + long.encode() + b"\r\n"
    exports = _exports(spark, [("a.csv", broken), ("b.csv", FILE_B)])
    got = ce.parse_csv_exports(exports)
    rows = {r.row_id: r for r in got.collect()}
    assert rows[8].order_id == 'word "x", ' * 50_000
    assert rows[9].order_id == "SO-9" and rows[9].profit is None
    assert rows[10].profit == -1.25


def test_clean_lines_from_exports_deduplicate_across_files(spark):
    files = [("a.csv", FILE_A), ("b.csv", FILE_B)]
    clean = cleaning.clean_lines(ce.parse_csv_exports(_exports(spark, files)))
    rows = {r.row_id: r for r in clean.collect()}
    assert clean.count() == 5
    assert rows[1].customer_name == "Ann" and rows[3].order_date is None
    assert rows[10].postal_code is None and rows[11].sales is None and rows[11].quantity is None


def test_landed_exports_match_brute_force(spark, sf_small):
    path = os.path.join(sf_small, "csv_exports.parquet")
    files = [(n, bytes(c)) for n, c in duckdb.execute(
        f"SELECT file_name, content FROM read_parquet('{path}')").fetchall()]
    got = ce.parse_csv_exports(read_csv_exports(spark, sf_small)).collect()
    want = brute_force_lines(files)
    assert sorted((r.asDict() for r in got), key=key) == sorted(want, key=key)
    mism = {(r.file_name, r.record_number) for r in jobs.csv_field_count_mismatches(spark, sf_small).collect()}
    assert mism == {(n, i) for n, i, h, rec in brute_force_records(files) if len(rec) != len(h)}


def test_sales_csv_files_read_by_header_name(spark, tmp_path):
    # A made-up CSV file for the test, columns out of order, an unknown
    # column, null tokens and a Latin-1 accented city.
    text = ("Order ID,Row ID,Extra,Customer ID,Customer Name,Segment,Order Date,Ship Date,Sales,Quantity,"
            "Discount,Profit,City\n"
            "SO-1,1,x,C1, Ann ,Business,1/4/2019,1/6/2019,10.5,2,0,1.25,Cit\xe9\n"
            "SO-1,2,y,C1,Ann,Business,2/30/2019,1/6/2019,NA,n/a,,None,City\n"
            "SO-1,2,y,C1,Ann,Business,2/30/2019,1/6/2019,NA,n/a,,None,City\n")
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_bytes(text.encode("latin-1"))
    raw = {r.row_id: r for r in read_sales_csv(spark, str(folder)).collect()}
    assert raw[1].city == "Cité" and raw[1].sales == 10.5 and raw[1].quantity == 2
    assert raw[2].sales is None and raw[2].quantity is None and raw[2].discount is None
    assert raw[1].postal_code is None
    clean = load_sales(spark, str(folder))
    assert clean.count() == 2 and len(clean.columns) == 25
    assert {r.customer_name for r in clean.collect()} == {"Ann"}


def test_clean_export_lines_match_brute_force_cleaning(spark, sf_small, tmp_path):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from compare import assert_same
    from tillroll.operators.cleaning_sql import CLEAN_LINES_SQL

    path = os.path.join(sf_small, "csv_exports.parquet")
    files = [(n, bytes(c)) for n, c in duckdb.execute(
        f"SELECT file_name, content FROM read_parquet('{path}')").fetchall()]
    text = pa.string()
    schema = pa.schema([("row_id", pa.int64())] + [(c, text) for c in ce.BUSINESS_COLUMNS[1:17]]
                       + [("sales", pa.float64()), ("quantity", pa.int64()), ("discount", pa.float64()),
                          ("profit", pa.float64())])
    table = pa.Table.from_pandas(pd.DataFrame(brute_force_lines(files)), schema=schema, preserve_index=False)
    pq.write_table(table, str(tmp_path / "order_lines.parquet"))
    assert_same(jobs.csv_export_lines(spark, sf_small), CLEAN_LINES_SQL, str(tmp_path))


def test_csv_export_quarantine_matches_brute_force(spark, sf_small):
    path = os.path.join(sf_small, "csv_exports.parquet")
    files = [(n, bytes(c)) for n, c in duckdb.execute(
        f"SELECT file_name, content FROM read_parquet('{path}')").fetchall()]
    date = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    ws = "".join(chr(c) for c in list(range(0x09, 0x0E)) + [0x20, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
                 + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000] + list(range(0x1C, 0x20)))

    def parses(t):
        if t is None or not date.match(t):
            return False
        m, d, y = (int(x) for x in t.split("/"))
        try:
            import datetime as dt
            dt.date(y, m, d)
            return True
        except ValueError:
            return False

    want = []
    for (name, number, header, rec), line in zip(brute_force_records(files), brute_force_lines(files)):
        if not parses(line["order_date"]):
            reason = "bad_order_date"
        elif (line["order_id"] or "").strip(ws) == "":
            reason = "missing_order_id"
        elif (line["customer_id"] or "").strip(ws) == "":
            reason = "missing_customer_id"
        else:
            continue
        want.append((name, number, line["row_id"], reason))
    got = [(r.file_name, r.record_number, r.row_id, r.reason)
           for r in jobs.csv_export_quarantine(spark, sf_small).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert want
