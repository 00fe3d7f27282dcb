"""Mixing sources to target weights by Poisson replication of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, with_outputs


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target ``weight`` of each ``source``: its text length to the power
    ``exponent``. 1 keeps the sources' own shares, 0 makes them equal."""
    size = F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).cast("double")
    return docs.groupBy("source").agg(F.pow(size, F.lit(exponent)).alias("weight"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """Invert a Poisson distribution of mean ``rate`` at ``uniform`` in (0, 1):
    the smallest count whose cumulative probability reaches it. The summation
    runs far past the mean, where the rest is below a double's precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("n"))

    def step(acc: Column, i: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(i.cast("double"))
        return F.struct(log_p.alias("log_p"), (acc["below"] + F.exp(log_p)).alias("below"), (acc["n"] + (uniform > acc["below"]).cast("int")).alias("n"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["n"])).otherwise(0)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source's share of the text meets its weight.

    ``weights`` has ``source`` and ``weight`` (default: :func:`tempered_weights`);
    a source missing there, or of weight 0, is left out. The mix is about
    ``size`` times as long as the input. Each document appears as often as a
    Poisson count with the mean ``repeats`` of its source, drawn from a hash of
    ``seed``, its id and its text, so a re-run gives the same mix. Equal rows
    draw equal counts. A null source is a source of its own; null and empty
    texts count as one character.

    Adds ``repeats`` and ``copy`` (from 1), replacing input columns of these
    names, and returns the copies in an order that is random over all sources.
    """
    weights = tempered_weights(docs) if weights is None else weights
    length = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(length).cast("double").alias("chars"))
    wanted = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").cast("double").alias("weight"))
    rates = sizes.join(wanted, F.col("source").eqNullSafe(F.col("of"))).where(F.col("weight") > 0)
    totals = rates.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("chars").alias("all_chars")))
    rates = rates.crossJoin(F.broadcast(totals))
    rates = rates.select("of", (size * F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")).alias("repeats"))

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    rows = rows.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("of")))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) * F.lit(2.0**-53)
    rows = rows.withColumn("n", poisson_count(F.col("repeats"), uniform)).where(F.col("n") > 0)
    rows = rows.select("row", "repeats", "draw", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "copy"))
    rows = rows.repartition("place").sortWithinPartitions("place")
    return rows.select(*with_outputs(docs, "row", {"repeats": F.col("repeats"), "copy": F.col("copy")}))
