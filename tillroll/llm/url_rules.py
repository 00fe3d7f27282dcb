"""URL filtering by host and path rules, matched through hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ascii_lower


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; empty for null and for text without ``://``."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    # A host holds no slash and a path starts with one, so the pair is unambiguous.
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains when the URL's path is the rule's path or
    starts with it at a slash, so ``/en/`` covers ``/en/7``. The longest fitting
    rule wins, block before allow among equals; without one, ``rule`` is null
    and ``verdict`` is ``default``. Input columns with these names are replaced.

    Every distinct host and path is expanded into its host suffixes and path
    prefixes, only as deep as any rule reaches. An equi-join on the first 32
    bits of their SHA-256 digests finds candidates; full digests confirm them.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("h"), F.max(F.size(F.split("path", "/"))).alias("p")).first()
    most_labels, most_parts = depth["h"] or 1, depth["p"] or 1

    taken = {"host", "path", "rule", "verdict"}
    pages = pages.select(*[c for c in pages.columns if c.lower() not in taken])
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})

    places = pages.select("host", "path").where(F.col("host") != "").distinct()
    labels, parts = F.split("host", r"\."), F.split("path", "/", -1)
    n, m = F.size(labels), F.size(parts)
    suffixes = F.transform(F.sequence(F.greatest(n - most_labels + 1, F.lit(1)), n), lambda i: F.array_join(F.slice(labels, i, n), "."))
    folders = F.when(m > 1, F.transform(F.sequence(F.lit(1), F.least(m - 1, F.lit(max(most_parts - 1, 1)))), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))
    prefixes = F.array_distinct(F.concat(F.coalesce(folders, F.array().cast("array<string>")), F.array("path")))
    tried = places.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    tried = tried.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
    tried = tried.select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
    tried = tried.withColumn("short", F.substring("digest", 1, 8))

    known = rules.select(F.concat("host", "path").alias("rule"), "verdict", _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    known = known.withColumn("short", F.substring("rule_digest", 1, 8))
    fits = tried.join(known, "short").where(F.col("digest") == F.col("rule_digest"))
    order = F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = fits.groupBy("host", "path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict")

    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
