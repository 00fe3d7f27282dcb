"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table
from tillroll.llm.decontamination import mark_leaks
from tillroll.llm.host_rules import judge_by_host
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.line_quality import fit_quality, quality_score
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.page_text import main_text
from tillroll.llm.periodic_runs import periodic_runs
from tillroll.llm.repeated_passages import drop_repeated_passages
from tillroll.llm.url_rules import judge_urls
from tillroll.llm.vector_search import nearest_vectors

#: Hosts and paths that are let through or kept out: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines repeated elsewhere were dropped, and the
    SHA-256 digest of the text that stays."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that sources share the text by the square
    root of their length, in random order."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that copies a benchmark item."""
    docs = mark_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline("leaks"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A quarter of the documents, by a
    checksum of their id, is held out from training to measure the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their runs of four
    words, and the one document of each group that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=80, shingle_words=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes and runs removed because they recur anywhere, and
    the digest of what stays."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, the one that holds its period
    most often (the first of equals), and digests of all runs and of the text
    without their repeats."""
    docs = periodic_runs(docs.select("doc_id", "text"))

    def more(best, run):
        longer = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(longer, run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    docs = docs.withColumn("top", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return docs.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it
    stays. A document's source stands for its host."""
    docs = judge_by_host(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                       "host_blocked", "failed")
