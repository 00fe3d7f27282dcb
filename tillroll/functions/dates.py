"""Date expressions. None depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed dates are US month/day/year: one or two digit month and day, a
# four-digit year and nothing else.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_us_date(col: Column | str) -> Column:
    """Parse ``M/d/yyyy`` text into a date.

    Text with any other shape (white space, two-digit years, ISO dates) or an
    impossible calendar date such as ``2/30/2021`` gives null instead of an
    error, so the row survives.
    """
    c = _c(col)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, US_DATE_FORMAT))


def month_number(col: Column | str) -> Column:
    """Months since year 0 of a date: ``12 * year + month``; differences of
    two month numbers count calendar months."""
    c = _c(col)
    return F.year(c).cast("bigint") * 12 + F.month(c).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_micros_of_date(d: Column | str) -> Column:
    """Microseconds since the epoch of UTC midnight starting a date."""
    return F.unix_date(_c(d)).cast("bigint") * F.lit(86_400_000_000)
