"""Quality rules judged per document and per host."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import broadcast_if_small, stored, with_outputs

#: Characters that prose seldom has: markup, code and spam.
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a run of ``size`` words which the list holds twice or more."""
    if len(words) <= size:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    names = ids
    for i in range(1, size):
        # Numbers for runs of one word more: equal runs get equal numbers.
        names = pd.factorize(names[:-1] * len(words) + ids[i:])[0]
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[starts + i] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a text. Words are parted by ASCII white space."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
    chars = sum(len(w) for w in words) if data.isascii() else sum(len(w.decode()) for w in words)
    symbols = sum(data.count(s) for s in SYMBOLS.encode())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


def rule_failures() -> dict[str, Column]:
    """Each rule by name: true where the counts of a document break it."""
    words = F.col("n_words")
    return {
        "short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "word_length": ~F.col("word_chars").between(3 * words, 10 * words),
        "repeated_lines": F.col("n_dup_lines") * 10 > words,
    }


def host_rates(failed: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Per host its number of documents ``n`` and, for each of ``rules`` (0 or 1
    per document), the failure rate shrunk towards all hosts' rate.

    The prior is a beta distribution fitted to the hosts by moments: its mean
    is the overall rate, and it counts as many documents as the spread between
    hosts allows for, beyond what chance alone would give, but ten at least. Hosts
    with few documents therefore stay near the overall rate.
    """
    hosts = stored(failed.groupBy(host).agg(F.count("*").alias("n"), *[F.sum(r).alias(r) for r in rules]))
    total = hosts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
                      F.count("*").alias("hosts"), *[F.sum(r).alias(r) for r in rules]).first()
    if not total["n"]:
        return hosts
    means = {r: total[r] / total["n"] for r in rules}
    spread = hosts.agg(*[F.sum(F.col("n") * (F.col(r) / F.col("n") - means[r]) ** 2).alias(r) for r in rules]).first()
    free = total["hosts"] - 1
    room = total["n"] - total["squares"] / total["n"] - free
    shrunk = {}
    for r in rules:
        noise = means[r] * (1 - means[r])
        alike = (spread[r] / noise - free) / room if noise and room > 0 else 0.0
        weight = max(1 / max(alike, 1e-4) - 1, 10)
        shrunk[r] = (F.col(r) + means[r] * weight) / (F.col("n") + weight)
    return hosts.withColumns(shrunk)


def judge_by_host(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``docs`` with the ``COUNTS`` of each text and the verdict on it.

    ``failed`` lists the rules that the document breaks itself. A host is
    blocked (``host_blocked``) if its shrunk failure rate is above ``max_rate``
    for any rule. ``kept`` is true for documents that break no rule and whose
    host isn't blocked. ``base_failed`` marks texts that are too short or mostly
    repetition.

    Null and empty texts have no words and fail as short. Rows without a host
    form no host and are judged by their own text. Repeated rows count each
    time. Input columns of the same names are replaced.
    """
    rules = rule_failures()
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), _counts("text").alias("c"))
    rows = rows.select("row", "host", "c.*")
    broken = rows.where("host is not null").select("host", *[F.when(c, 1).otherwise(0).alias(r) for r, c in rules.items()])
    rates = host_rates(broken, "host", list(rules))
    blocked = rates.where(F.greatest(*rules) > max_rate).select("host", F.lit(True).alias("blocked"))
    rows = rows.join(broadcast_if_small(blocked), "host", "left")
    rows = rows.withColumn("failed", F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in rules.items()])))
    new = {c: F.col(c) for c in COUNTS} | {
        "failed": F.col("failed"),
        "base_failed": rules["short"] | rules["repetitive"],
        "host_blocked": F.coalesce("blocked", F.lit(False)),
        "kept": (F.size("failed") == 0) & F.col("blocked").isNull(),
    }
    return rows.select(*with_outputs(docs, "row", new))
