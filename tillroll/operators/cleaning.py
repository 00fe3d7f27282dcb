"""Cleaning: from landed order lines to the typed, de-duplicated clean table.

The order follows the loading job: parse the two dates, trim every text
column, drop repeated rows, then add calendar fields and shipping days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import clip, parse_us_date, round_half_even, safe_ratio, strip_white_space
from tillroll.operators.common import row_hashes
from tillroll.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS, ORDER_SHARE


def business_columns(landed: DataFrame) -> DataFrame:
    """Keep the business columns a landed table has, dropping landing metadata."""
    present = set(landed.columns)
    return landed.select(*[c for c in BUSINESS_COLUMNS if c in present])


def parse_dates(df: DataFrame, cols: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse US ``M/d/yyyy`` date text; values that do not parse become null
    and their rows stay."""
    return df.withColumns({c: parse_us_date(c) for c in cols if c in df.columns})


def trim_text(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip outer white space from the given columns, or from every string
    column when ``cols`` is None. Inner text, case and accents are kept."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: strip_white_space(c) for c in cols if c in df.columns})


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null).

    This is one hash aggregate over all columns; exact copies collapse in the
    map-side partial aggregate before the shuffle, so a heavily repeated line
    never lands in one task in full.
    """
    return df.dropDuplicates()


def calendar_features(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``order_year``, ``order_month`` (first of the month) and
    ``order_yearmonth`` ('yyyy-MM'); all null when the date is null."""
    d = F.col(date_col)
    return df.withColumns({
        "order_year": F.year(d).cast("bigint"),
        "order_month": F.trunc(d, "month"),
        "order_yearmonth": F.date_format(d, "yyyy-MM"),
    })


def ship_days(df: DataFrame) -> DataFrame:
    """Whole days from order to shipment; negative values are kept, null when
    either date is null."""
    return df.withColumn("ship_days", F.datediff("ship_date", "order_date").cast("bigint"))


def arrivals(landed: DataFrame) -> DataFrame:
    """Distinct cleaned lines, as in ``clean_lines``, with the earliest time at
    which one of their copies landed (``first_ingested_at``)."""
    df = trim_text(parse_dates(landed.select(*BUSINESS_COLUMNS, "ingested_at")))
    return df.groupBy(*BUSINESS_COLUMNS).agg(F.min("ingested_at").alias("first_ingested_at"))


def typed_lines(landed: DataFrame) -> DataFrame:
    """Landed lines with parsed dates and trimmed text, copies still in."""
    return trim_text(parse_dates(business_columns(landed)))


def distinct_lines(typed: DataFrame) -> DataFrame:
    """The clean line table from typed lines that may hold copies; keeps the
    column by which lines are stored, if there is one."""
    df = ship_days(calendar_features(drop_duplicate_lines(typed)))
    return df.select(*[c for c in [*CLEAN_COLUMNS, ORDER_SHARE] if c in df.columns])


def clean_lines(landed: DataFrame) -> DataFrame:
    """The clean line table (25 columns) from landed order lines.

    One row per distinct cleaned line; no row is dropped for bad values.
    """
    return distinct_lines(typed_lines(landed))


def clean_line_columns(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the clean line table, one row per clean line. Copies are
    found by hashes of whole lines, so that only these columns are shuffled."""
    df = trim_text(parse_dates(business_columns(landed)))
    df = ship_days(calendar_features(df.withColumns(row_hashes(df.columns))))
    return df.select(*columns, "hash_1", "hash_2").distinct().select(*columns)


def with_profit_margin(df: DataFrame, out: str = "profit_margin") -> DataFrame:
    """Profit over sales per line, a fraction; null when sales is zero or
    either value is null. It may fall outside -1..1."""
    return df.withColumn(out, safe_ratio("profit", "sales"))


def with_discount_flag(df: DataFrame, out: str = "discounted") -> DataFrame:
    """True when the line had a discount above zero; never null."""
    return df.withColumn(out, F.coalesce(F.col("discount") > 0, F.lit(False)))


def with_clipped_margin(df: DataFrame, lo: float = -1.0, hi: float = 1.0,
                        out: str = "clipped_margin") -> DataFrame:
    """The profit margin clamped to ``[lo, hi]``; a missing margin stays null."""
    return df.withColumn(out, clip(safe_ratio("profit", "sales"), lo, hi))


def round_measures(df: DataFrame, digits: int = 2, cols: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Round the money columns half-to-even to ``digits`` places."""
    return df.withColumns({c: round_half_even(c, digits) for c in cols if c in df.columns})


def select_known(df: DataFrame, ordered: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Rename, then project the listed columns in order, skipping absent ones
    and dropping columns that are not listed."""
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    present = set(df.columns)
    return df.select(*[c for c in ordered if c in present])
