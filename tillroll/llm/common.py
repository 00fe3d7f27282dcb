"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir, new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that
    later steps neither recompute it nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_columns(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a compressed Parquet table: smaller on disk, and
    later steps read only the columns they need."""
    path = new_run_dir(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` stored, with a broadcast hint if it has at most ``max_rows`` rows;
    larger tables are left to a shuffled join."""
    df = stored(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_outputs(docs: DataFrame, row: str, new: dict[str, Column]) -> list[Column]:
    """Select list that unpacks the struct column ``row`` (the input row) and
    sets the columns ``new``, replacing input columns of the same name."""
    taken = {c.lower() for c in new}
    kept = [F.col(f"{row}.`{c}`").alias(c) for c in docs.columns if c.lower() not in taken]
    at = {c.lower(): i for i, c in enumerate(docs.columns)}
    out = kept + [v.alias(k) for k, v in new.items()]
    names = [c for c in docs.columns if c.lower() not in taken] + list(new)
    order = sorted(range(len(names)), key=lambda i: at.get(names[i].lower(), len(at) + i))
    return [out[i] for i in order]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
