"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tillroll.functions.dates import month_number, parse_us_date, utc_date, utc_micros_of_date
from tillroll.functions.numeric import (
    clip,
    money,
    money_sum,
    round_half_even,
    safe_ratio,
)
from tillroll.functions.text import strip_white_space

__all__ = [
    "clip",
    "money",
    "money_sum",
    "month_number",
    "parse_us_date",
    "round_half_even",
    "safe_ratio",
    "strip_white_space",
    "utc_date",
    "utc_micros_of_date",
]
