"""Readers for the landed Parquet tables.

Only columns a query selects are read: Parquet column pruning and filter
pushdown happen in the scan because every operator is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines as delivered: 21 business columns plus
    ``ingested_at`` and ``source_file``."""
    return spark.read.parquet(table_path(data_dir, "order_lines"))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy CSV exports, one row per file: ``file_name``, ``exported_at``
    and the whole file as Latin-1 bytes in ``content``."""
    return spark.read.parquet(table_path(data_dir, "csv_exports"))


def read_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restatements of landed lines."""
    return spark.read.parquet(table_path(data_dir, "line_corrections"))
