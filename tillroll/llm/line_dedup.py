"""Line de-duplication: lines that recur in many documents stay in one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ASCII_SPACE, ascii_lower, stored_columns, with_outputs

#: A line that makes up this share of all repeated ones, or more, is dealt over
#: ``SPREAD`` groups. There can't be more such lines than one by this share.
HOT_SHARE, SPREAD = 1 / 10_000, 32


def text_lines(text: Column) -> Column:
    """The text split at line feeds; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the
    document with the largest ``doc_id`` that holds them.

    Lines are compared without outer ASCII white space and with A-Z
    lower-cased; keys shorter than ``min_chars`` code points are left alone.
    The other lines stay in order, joined by line feeds. Adds ``n_lines``
    (before dropping) and ``n_dropped``; ``text`` is never null afterwards.
    Input columns with these two names are replaced.

    Rows that share a ``doc_id`` count as one document. Rows without one do not
    count towards ``min_docs`` and lose every line that other documents repeat.

    Only 128-bit hashes of lines are shuffled, and a document's text once. The
    commonest lines are dealt over several tasks.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("text"))
    keyed = keyed.withColumn("version", F.xxhash64("text"))
    lines = keyed.select("id", "version", F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
    # A first look at the length keeps short lines out of the costlier steps.
    lines = lines.where(F.length("line") >= min_chars)
    lines = lines.withColumn("key", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))).where(F.length("key") >= min_chars)
    lines = lines.select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))

    repeated = lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n_docs"), F.count("*").alias("n"), F.max("id").alias("keeper"))
    repeated = stored_columns(repeated.where(F.col("n_docs") >= min_docs).drop("n_docs"))
    hot = F.col("n") >= HOT_SHARE * (repeated.agg(F.sum("n")).first()[0] or 0)
    groups = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    repeated_hot = F.broadcast(repeated.where(hot).select("h1", "h2", F.lit(SPREAD).alias("spread")))
    lines = lines.join(repeated_hot, ["h1", "h2"], "left")
    lines = lines.withColumn("group", F.pmod(F.hash("id", "version", "pos"), F.coalesce("spread", F.lit(1))))
    keepers = repeated.select("h1", "h2", "keeper", F.explode(groups).alias("group"))
    dropped = lines.join(keepers, ["h1", "h2", "group"]).where(F.col("id").isNull() | (F.col("id") < F.col("keeper")))
    dropped = dropped.groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
    dropped = dropped.agg(F.sort_array(F.collect_set("pos")).alias("gone"))

    joined = keyed.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    joined = joined.select("row", "gone", text_lines(F.col("text")).alias("lines"))
    # The runs of lines between dropped positions, put together again.
    ends = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("gone")),
        lambda i: F.slice("lines", F.get(F.col("ends"), i) + 2, F.get(F.col("ends"), i + 1) - F.get(F.col("ends"), i) - 1),
    )
    joined = joined.withColumn("ends", ends)
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.flatten(runs))
    new = {
        "text": F.array_join(kept, "\n"),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint"),
    }
    return joined.select(*with_outputs(docs, "row", new))
