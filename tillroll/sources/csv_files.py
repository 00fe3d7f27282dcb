"""Order lines from CSV files on storage (a file or a folder of files).

Every field is read as text and bound to its column by the header name, never
by position, then missing-value tokens become null and numbers are checked
before they are cast, exactly as for the legacy exports. Files are read with
Spark's CSV source, so large folders are split across tasks; ``multi_line``
allows quoted line breaks at the cost of reading each file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schema import BUSINESS_COLUMNS, CSV_HEADER_NAMES
from tillroll.sources.csv_exports import typed_field


def read_sales_csv(spark: SparkSession, path: str, charset: str = "ISO-8859-1",
                   multi_line: bool = False) -> DataFrame:
    """The 21 business columns of CSV order-line files with a header row.

    All files under ``path`` must share one header (Spark checks each file's
    header against the first and fails otherwise); columns may be in any
    order and unknown columns are ignored.
    """
    raw = (spark.read.option("header", True).option("encoding", charset).option("escape", '"')
                .option("enforceSchema", False).option("multiLine", multi_line)
                .option("inferSchema", False).csv(path))
    present = {c.strip(): c for c in raw.columns}
    cols = []
    for header, col in CSV_HEADER_NAMES.items():
        if header not in present:
            text = F.lit(None).cast("string")
        else:
            text = F.col(f"`{present[header]}`")
        cols.append(typed_field(text, col).alias(col))
    return raw.select(*cols).select(*BUSINESS_COLUMNS)


def load_sales(spark: SparkSession, path: str, charset: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """Read CSV order-line files and clean them into the 25-column line table."""
    return cleaning.clean_lines(read_sales_csv(spark, path, charset, multi_line))
