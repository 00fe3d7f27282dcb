"""Column names, orders and types of the order-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns of a landed order line, in table order.
BUSINESS_COLUMNS: list[str] = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "region", "state",
    "city", "postal_code", "category", "sub_category", "product_id",
    "product_name", "sales", "quantity", "discount", "profit",
]

# Landing metadata carried by order_lines next to the business columns.
LANDING_COLUMNS: list[str] = ["ingested_at", "source_file"]

DATE_COLUMNS: list[str] = ["order_date", "ship_date"]

# Text columns of a line once its two dates are parsed.
TEXT_COLUMNS: list[str] = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "region", "state", "city", "postal_code", "category",
    "sub_category", "product_id", "product_name",
]

MEASURE_COLUMNS: list[str] = ["sales", "quantity", "discount", "profit"]
MONEY_COLUMNS: list[str] = ["sales", "discount", "profit"]

CALENDAR_COLUMNS: list[str] = ["order_year", "order_month", "order_yearmonth", "ship_days"]

# The 25 columns of the clean line table.
CLEAN_COLUMNS: list[str] = BUSINESS_COLUMNS + CALENDAR_COLUMNS

# Beside order_id, the column by which stored lines are dealt: 0 for lines of an
# order; lines without an order id, which belong to no group, have many values.
ORDER_SHARE = "_order_share"

# CSV header names of the legacy exports, with the column each one binds to.
CSV_HEADER_NAMES: dict[str, str] = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "Region": "region",
    "State": "state",
    "City": "city",
    "Postal Code": "postal_code",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product ID": "product_id",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

_TEXT = T.StringType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_DATE = T.DateType()


def _fields(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# Landed order lines: dates still text, money as double.
LANDED_SCHEMA = _fields(
    [("row_id", _LONG)]
    + [(c, _TEXT) for c in BUSINESS_COLUMNS[1:17]]
    + [("sales", _DOUBLE), ("quantity", _LONG), ("discount", _DOUBLE), ("profit", _DOUBLE)]
    + [("ingested_at", T.TimestampType()), ("source_file", _TEXT)]
)

CLEAN_SCHEMA = _fields(
    [("row_id", _LONG), ("order_id", _TEXT), ("order_date", _DATE), ("ship_date", _DATE)]
    + [(c, _TEXT) for c in BUSINESS_COLUMNS[4:17]]
    + [("sales", _DOUBLE), ("quantity", _LONG), ("discount", _DOUBLE), ("profit", _DOUBLE)]
    + [("order_year", _LONG), ("order_month", _DATE), ("order_yearmonth", _TEXT), ("ship_days", _LONG)]
)

CSV_EXPORTS_SCHEMA = _fields([("file_name", _TEXT), ("exported_at", T.TimestampType()), ("content", T.BinaryType())])

CORRECTIONS_SCHEMA = _fields([
    ("correction_id", _LONG), ("row_id", _LONG), ("changed_at", T.TimestampType()),
    ("change_type", _TEXT), ("sales", _DOUBLE), ("quantity", _LONG), ("discount", _DOUBLE),
    ("profit", _DOUBLE), ("reason", _TEXT),
])
