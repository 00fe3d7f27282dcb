"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import LOWER, UPPER, stored_columns
from tillroll.llm.components import connected_components

_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)
#: A sketch has 40 bands of 5 buckets. Sets of similarity 0.8 share a band but
#: for once in ten million times; sets of similarity 0.1 do once in 2,500.
BANDS, ROWS = 40, 5
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
_WIDTH = 2**64 // BUCKETS
_FLOORS = np.arange(BUCKETS, dtype=np.uint64) * np.uint64(_WIDTH)
#: For every bucket, the turn at which it looks into each other one for a value
#: if it is empty, the same for all sets.
_TURNS = np.random.default_rng(0).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1)), axis=1)
_BAND_MIX = np.array([int(xxhash.xxh3_64_intdigest(bytes([i]))) | 1 for i in range(ROWS)], np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, computed once each; emptied when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX[1]
    h = (h ^ (h >> np.uint64(27))) * _MIX[2]
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, size: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words. Words are
    parted by ASCII white space and A-Z lower-cased. A text of fewer words is
    one shingle; one without words has none."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = len(h) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = _mixed(total + h[i : i + n] * _MIX[0])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: of the smallest hash in each bucket, the number of
    leading zeros and the first bits after them, in 16 bits; 0 if it is empty."""
    at = np.searchsorted(shingles, _FLOORS)
    full = at < np.append(at[1:], len(shingles))
    part, exponent = np.frexp((shingles[at[full]] - _FLOORS[full]).astype(float) / _WIDTH + 2.0**-60)
    out = np.zeros(BUCKETS, np.uint16)
    zeros, bits = np.maximum(-exponent, 0), ((part - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(int)
    out[full] = zeros * 2**MANTISSA_BITS + bits + 1
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> tuple[float, float]:
    """Jaccard similarity estimated from two sketches of sets of ``n_a`` and
    ``n_b`` shingles, less the share of registers that agree by chance, and the
    number of buckets it rests on."""
    used = (a > 0) | (b > 0)
    n = int(used.sum())
    zeros = np.arange(64)
    load = lambda size: np.exp(-size / BUCKETS * 2.0 ** -(zeros + 1)) - np.exp(-size / BUCKETS * 2.0**-zeros)
    chance = float((load(n_a) * load(n_b)).sum()) / 2**MANTISSA_BITS
    return (float((a == b)[used].mean()) - chance) / (1 - chance) if n else 0.0, n


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A 64-bit key for every band. Empty buckets first borrow the value of a
    full one: else small sets would agree in bands that are all but empty. Each
    takes the first full one in an order of its own, so that a single shingle
    that differs can't change most buckets of a small set."""
    filled, full, empty = sketch.copy(), np.flatnonzero(sketch), np.flatnonzero(sketch == 0)
    if len(full):
        filled[empty] = sketch[full[_TURNS[np.ix_(empty, full)].argmin(axis=1)]]
    rows = filled.reshape(BANDS, ROWS).astype(np.uint64)
    return _mixed((rows * _BAND_MIX).sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * _MIX[3]).view(np.int64)


def _sketcher(size: int):
    @F.pandas_udf("n bigint, set_1 bigint, set_2 bigint, sketch binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, size)
            digest = np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64)
            rows.append((len(s), digest[0], digest[1], registers(s).tobytes()))
        return pd.DataFrame(rows, columns=["n", "set_1", "set_2", "sketch"])

    return sketch


def _bands(sketch: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def bands(sketches: pd.Series) -> pd.Series:
        return pd.Series([band_keys(np.frombuffer(s, np.uint16)) for s in sketches])

    return bands(sketch)


def _likely(similarity: float):
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        out = []
        for x, y, i, j in zip(a, b, n_a, n_b, strict=True):
            guess, used = estimated_similarity(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), i, j)
            # Six standard errors below the threshold: no true link is lost.
            out.append(guess >= similarity - 6 * (similarity * (1 - similarity) / max(used, 1)) ** 0.5)
        return pd.Series(out, dtype=bool)

    return likely


def _confirmed(percent: int, size: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by one side, so the same text often recurs at once.
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, size))
        for batch in batches:
            keep = []
            for x, y in zip(batch["text_a"], batch["text_b"], strict=True):
                s, t = shingles(x), shingles(y)
                both = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    return confirm


def _pairs_with_leaders(members: DataFrame, turn: int) -> DataFrame:
    """Each set with the leader that it shares most buckets with, if they are not
    in one component yet. A bucket has one leader, so there are never more rows
    than members. At first that is the set that meets most others in all of its
    buckets: in a group of edited copies it is the one closest to their source,
    and so to all of them. Later turns take any other by hash."""
    first = F.col("meets") if turn == 0 else F.xxhash64(F.lit(turn), "id")
    leading = members.groupBy("bucket").agg(F.max(F.struct(first, "id", "component")).alias("leader"))
    leading = leading.select("bucket", F.col("leader.id").alias("b"), F.col("leader.component").alias("other"))
    led = members.join(leading, "bucket").where("component != other").groupBy("id", "b").count()
    return led.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("count", "b"))["b"].alias("b"))


def _pairs_with_rare_shingles(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs of different components that can reach ``percent`` per cent.

    Such sets share one of their rarest shingles: of ``n`` shingles, a set may
    miss a fifth (at 80 per cent), so one of the rarest fifth and one more is in
    common. The first that two sets share, from the rarest on, also bounds what
    they can have in common: no more than what is left of either. A set whose
    rarest are in no other set takes part in no pair, which settles large groups
    of loosely edited copies without pairing them all.

    Sets that share a run of shingles meet at its start only, as those that
    come ``before`` differ there.
    """

    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).view(np.int64) for t in texts])

    # Kept as one array a set: a row for each shingle would take several times the room.
    rows = stored_columns(texts.select("id", "component", shingles("text").alias("all")))
    rows = rows.select("id", "component", F.size("all").alias("n"), F.explode("all").alias("shingle"))
    held = rows.groupBy("shingle").count().where("count > 1")
    rows = rows.join(held, "shingle")
    rarest = Window.partitionBy("id").orderBy("count", "shingle")
    total = Window.partitionBy("id")
    may_miss = F.col("n") - F.ceil(F.col("n") * percent / 100)
    rows = rows.withColumn("place", F.row_number().over(rarest) + F.col("n") - F.count("*").over(total))
    rows = rows.withColumn("before", F.lag("shingle").over(rarest)).where(F.col("place") <= may_miss + 1)
    rows = rows.select("shingle", "before", "id", "component", "n", (F.col("n") - F.col("place") + 1).alias("rest"))
    others = rows.toDF("shingle", "before_b", "b", "other", "n_b", "rest_b")
    starts = F.coalesce(F.col("before") != F.col("before_b"), F.lit(True))
    can_reach = F.least("rest", "rest_b") * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent
    pairs = rows.join(others, "shingle").where((F.col("component") < F.col("other")) & starts & can_reach)
    return pairs.select(F.col("id").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, turns: int = 6) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of word
    shingles is at least ``percent`` per cent. ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the document that bears it. Texts
    without words (or null) are linked with nothing. Rows with a null id are
    linked with nothing either and have no ``component_id``; they are kept.
    Rows that share an id are one document, linked through each of its texts.

    Documents with equal sets are first drawn together, so only distinct sets
    are compared. Each set has a number of its own, as one document can have
    several; links then join the smallest documents of two sets. In each bucket
    of equal bands, a set is checked against the bucket's leader, not against
    every other set. Up to ``turns`` such turns, each with new leaders, join most
    copies; they end once a turn finds few links more. Sets that then still share a bucket with another component are paired
    through their rarest shingles, which misses no link. Each pair must pass the
    sketches' estimate before its full sets are compared.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    sets = docs.select("doc_id", "version", _sketcher(shingle_words)("text").alias("s"))
    sets = stored_columns(sets.select("doc_id", "version", "s.*"))
    linked = sets.where("n > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "version")).alias("first")
    classes = linked.groupBy("set_1", "set_2").agg(first, F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    classes = stored_columns(classes.select("set_1", "set_2", F.monotonically_increasing_id().alias("id"), "first.doc_id", "first.version", "n", "sketch"))
    several = linked.groupBy("doc_id").agg(F.min("set_1").alias("low"), F.max("set_1").alias("high")).where("low != high")
    same_id = linked.join(several, "doc_id").select("set_1", "set_2", F.col("doc_id").alias("a"))
    same_id = same_id.join(classes, ["set_1", "set_2"]).select("a", F.col("doc_id").alias("b"))

    members = classes.select("id", "doc_id", F.explode(_bands(F.col("sketch"))).alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    meets = F.sum("count").over(Window.partitionBy("id")).alias("meets")
    members = members.join(shared, "bucket").select("id", "doc_id", "bucket", meets, F.col("doc_id").alias("component"))
    members = stored_columns(members)

    sketches = classes.join(members.select("id").distinct(), "id", "left_semi").select("id", "doc_id", "version", "n", "sketch")
    texts = docs.join(sketches.select("id", "doc_id", "version"), ["doc_id", "version"])
    texts = stored_columns(texts.select("id", "text").dropDuplicates(["id"]))
    sketches = sketches.drop("version")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sketches.toDF(side, f"doc_{side}", f"n_{side}", f"sketch_{side}"), side)
        pairs = pairs.where(_likely(percent / 100)("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b", "doc_a", "doc_b")
        for side in "ab":
            pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
        pairs = pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "text_a", "text_b")
        return stored_columns(pairs.mapInPandas(_confirmed(percent, shingle_words), "a bigint, b bigint"))

    links = members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    most = 0
    for turn in range(turns):
        more = confirmed(_pairs_with_leaders(members, turn))
        found, links = more.count(), links.union(more)
        if found * 10 <= most:
            break
        most = max(most, found)
        # Each document's link to its component stands for all links so far.
        links = connected_components(links).toDF("a", "b")
        members = members.select("id", "doc_id", "bucket", "meets").join(links.toDF("doc_id", "component"), "doc_id", "left")
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = stored_columns(members.join(mixed.where("low != high").select("bucket"), "bucket"))
    left = members.groupBy("id").agg(F.first("component").alias("component"))
    pairs = _pairs_with_rare_shingles(texts.join(left, "id"), percent, shingle_words)
    links = links.union(confirmed(pairs)).union(same_id)

    found = classes.select("set_1", "set_2", "doc_id").join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    found = found.select("set_1", "set_2", F.coalesce("component", "doc_id").alias("component"))
    out = sets.select("doc_id", "n", "set_1", "set_2").join(found, ["set_1", "set_2"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    out = out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
