"""From raw documents to a training mix, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``: the documents that the stage
before kept, and the folder with the tables it needs beside them. ``run``
writes each stage's result and reads it again, so a lost executor costs a
stage's tasks and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table
from tillroll.llm.decontamination import mark_leaks
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.line_quality import fit_quality, quality_score
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import near_duplicates
from tillroll.session import new_run_dir

MIN_QUALITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines read as good text."""
    model = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= MIN_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars`` follows."""
    columns = docs.columns
    docs = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return docs.select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that copy no benchmark item."""
    columns = docs.columns
    return mark_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select(*columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to balance their sources, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
