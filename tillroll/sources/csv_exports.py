"""Legacy CSV exports stored whole, one file per row, parsed with Spark.

A file's bytes are decoded as Latin-1 and cut into records and fields by regular
expressions, inside the row that holds the file. A double quote opens a quoted
field only where a field starts, so a stray quote inside a field (``Pipe 5"``) is
plain text. Fields are bound to columns by the file's own header: column order
may differ between files, unknown columns are ignored and missing ones are null.
Nothing is shuffled; a file is one bounded export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import strip_white_space
from tillroll.operators.quality import bad_line_reason
from tillroll.schema import BUSINESS_COLUMNS, CSV_HEADER_NAMES

# Field texts read as missing values: the tokens pandas treats as NA by default.
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The quantifiers never give back what they matched, so long fields need no
# deep recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"\n({_FIELD}(?:,{_FIELD})*+)"
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"(.*+)\z'

_INTEGER_COLUMNS = {"row_id", "quantity"}
_DECIMAL_COLUMNS = {"sales", "discount", "profit"}


def _unquoted(field: Column) -> Column:
    """A field's value: the quoted part with doubled quotes made single, and any
    text after it as it stands."""
    inner, after = (F.regexp_extract(field, _QUOTED_FIELD, i) for i in (1, 2))
    value = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)
    return F.when(field.rlike(_QUOTED_FIELD), value).otherwise(field)


def _field_values(record: Column) -> Column:
    """The values of a record's fields. Each field is matched with the comma
    before it, so that empty ones count."""
    record = F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", ""))
    return F.transform(F.regexp_extract_all(record, F.lit(f",({_FIELD})"), F.lit(1)), _unquoted)


def csv_records(exports: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """Every data record of the files: ``file_name``, ``record_number`` (from 1),
    its field ``values`` and the ``header`` names of its file.

    Records end at LF or CRLF outside quoted fields; blank lines between them are
    skipped. A quote that no other closes is plain text.
    """
    text = F.concat(F.lit("\n"), F.decode(F.col("content"), charset))
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: ~r.isin("", "\r"))
    files = exports.select("file_name", records.alias("records"))
    header = F.transform(_field_values(F.get("records", F.lit(0))), lambda h: strip_white_space(h))
    rows = files.select("file_name", header.alias("header"), F.posexplode("records").alias("record_number", "record"))
    return rows.where("record_number > 0").select(
        "file_name", F.col("record_number").cast("bigint").alias("record_number"), _field_values(F.col("record")).alias("values"), "header")


def csv_field_count_mismatches(exports: DataFrame) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    fields, expected = F.size("values").cast("bigint"), F.size("header").cast("bigint")
    return csv_records(exports).where(fields != expected).select(
        "file_name", "record_number", fields.alias("fields"), expected.alias("expected"))


def typed_field(text: Column, column: str) -> Column:
    """A field's text as a value of the business column ``column``: missing-value
    tokens are null; ``row_id`` and ``quantity`` must be integers, ``sales``,
    ``discount`` and ``profit`` decimals, and other text there gives null."""
    text = F.when(~text.isin(*NULL_TOKENS), text)
    if column in _INTEGER_COLUMNS:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if column in _DECIMAL_COLUMNS:
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return text.cast("string")


def parse_csv_exports(exports: DataFrame, keep_source: bool = False) -> DataFrame:
    """The 21 business columns of every data record, bound by header name.

    Values are typed by ``typed_field``; dates stay text. A short record has null
    trailing fields, and fields beyond the header have no name to go by.
    ``keep_source`` adds each record's ``file_name`` and ``record_number`` in front.
    """
    by_name = {col: header for header, col in CSV_HEADER_NAMES.items()}
    source = ["file_name", "record_number"] if keep_source else []
    cols = []
    for col in BUSINESS_COLUMNS:
        at = F.array_position("header", F.lit(by_name[col])).cast("int")
        cols.append(typed_field(F.when(at > 0, F.get("values", at - 1)), col).alias(col))
    return csv_records(exports).select(*source, *cols)


def csv_export_quarantine(exports: DataFrame) -> DataFrame:
    """Data records of the exports that cannot feed the monthly, order or
    customer tables, with the first failing reason ('bad_order_date',
    'missing_order_id', 'missing_customer_id'), as for landed lines."""
    parsed = parse_csv_exports(exports, keep_source=True)
    return (parsed.select("file_name", "record_number", "row_id", bad_line_reason().alias("reason"))
                  .where(F.col("reason").isNotNull()))
