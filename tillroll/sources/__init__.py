"""Readers for the landed tables and writers for result tables."""

from tillroll.sources.landed import (
    read_csv_exports,
    read_line_corrections,
    read_order_lines,
    table_path,
)
from tillroll.sources.csv_files import load_sales, read_sales_csv

__all__ = [
    "load_sales",
    "read_sales_csv",
    "read_csv_exports",
    "read_line_corrections",
    "read_order_lines",
    "table_path",
]
