"""Spelling variants: words one edit away from a much more frequent word."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import ascii_lower, stored

#: A word is an unbroken run of Latin letters.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: One edit changes at most this many of two disjoint pairs of letters.
_EDITS = 1
_PREFIX = 2 * _EDITS + 1


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of the words with at
    least ``min_chars`` letters that occur ``min_count`` times. Only A-Z are
    lower-cased. Null texts have no words."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), F.lit(0))
    words = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def cheapest_disjoint(grams: list[tuple[int, int]], k: int = _EDITS + 1) -> list[int]:
    """Which ``k`` of the letter pairs ``(position, cost)``, sorted by position,
    share no letter and cost least in total; indexes into ``grams``.

    ``best[j]`` is the cheapest choice of j pairs among those looked at so far;
    ``earlier`` keeps it for each prefix, so a pair can follow the last choice
    that ends before it.
    """
    best: list[tuple[int, list[int]] | None] = [(0, []), *[None] * k]
    earlier = [best]
    clear = 0
    for i, (at, cost) in enumerate(grams):
        while grams[clear][0] + 2 <= at:
            clear += 1
        before, best = earlier[clear], list(best)
        for j in range(k):
            if before[j] is not None:
                total = before[j][0] + cost
                if best[j + 1] is None or total < best[j + 1][0]:
                    best[j + 1] = (total, [*before[j][1], i])
        earlier.append(best)
    return best[k][1] if best[k] else []


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def _pivots(positions: pd.Series, costs: pd.Series) -> pd.Series:
    out = []
    for at, cost in zip(positions, costs, strict=True):
        order = sorted(range(len(at)), key=lambda i: at[i])
        chosen = {order[i] for i in cheapest_disjoint([(int(at[i]), int(cost[i])) for i in order])}
        out.append([i in chosen for i in range(len(at))])
    return pd.Series(out)


#: What an edit after or before a pair of letters does to a word's length and to
#: the pair's place.
_MOVES = [("after", 0, 0), ("after", 1, 0), ("after", -1, 0), ("before", 0, 0), ("before", 1, 1), ("before", -1, -1)]


def _unedited(side: Column) -> Column:
    """Two hashes of ``word`` with one edit to come, after or before the pair of
    letters at place ``at`` of a word of ``size`` letters.

    The other side of the pair stays whole, and so does one half of the edited
    side. Each hash leaves out one of the halves.
    """
    before, after = F.col("at") - 1, F.col("size") - F.col("at") - 1
    half_before, half_after = F.floor(before / 2).cast("int"), F.floor(after / 2).cast("int")
    none = F.lit(0)

    def whole(kind: int, start: Column, end: Column) -> Column:
        return F.xxhash64(F.lit(kind), "at", "size", F.left("word", start), F.right("word", end))

    edited_after = F.array(whole(0, F.col("at") + 1 + half_after, none), whole(1, F.col("at") + 1, after - half_after))
    edited_before = F.array(whole(2, none, F.col("size") - half_before), whole(3, half_before, F.col("size") - before))
    return F.when(side == "after", edited_after).otherwise(edited_before)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``word`` values, both ways round, that
    differ by one inserted, deleted or replaced code point.

    Words must have at least five code points. Each word's pairs of letters are
    ordered from the rarest on. Its prefix is the first three of them, with all
    equal to the third; two disjoint ones of the prefix, the rarest together, are
    its pivots. One edit leaves one of two disjoint pairs whole and moves it by at
    most one place. So of two near words, the pivots of the one whose prefix ends
    at the rarer pair meet the other's prefix. They are joined on the pair's place,
    the length and the letters that the edit must leave alone, at least half of
    the word, and only words that meet are compared.
    """
    words = words.select("word", F.length("word").alias("size")).distinct()
    at = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("at")
    grams = words.select("word", "size", at).withColumn("gram", F.substr("word", "at", F.lit(2)))
    # The letters of WORD_PATTERN make some thousands of pairs at most.
    rarity = grams.groupBy("gram").agg(F.count("*").alias("held"))
    # One number orders the pairs: how many words hold it, then a hash.
    rank = F.col("held") * 2**32 + F.pmod(F.xxhash64("gram"), F.lit(2**32))
    grams = grams.join(rarity, "gram").select("word", "size", rank.alias("rank"), "at")
    grams = grams.groupBy("word", "size").agg(F.sort_array(F.collect_list(F.struct("rank", "at"))).alias("grams"))
    grams = grams.withColumn("last", F.get("grams", F.lit(_PREFIX - 1))["rank"])
    grams = grams.withColumn("grams", F.filter("grams", lambda g: g["rank"] <= F.col("last")))
    grams = grams.withColumn("pivots", _pivots(F.col("grams.at"), F.col("grams.rank")))
    grams = grams.select("word", "size", "last", F.explode(F.arrays_zip("grams", "pivots")).alias("g"))
    grams = stored(grams.select("word", "size", "last", F.col("g.grams.at").alias("at"), F.col("g.pivots").alias("pivot")))

    sides = F.explode(F.array(F.lit("after"), F.lit("before"))).alias("side")
    prefixes = grams.select("word", "size", "last", "at", sides).select("word", "last", F.explode(_unedited(F.col("side"))).alias("key"))
    moves = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(n).alias("longer"), F.lit(m).alias("later")) for s, n, m in _MOVES])
    pivots = grams.where("pivot").select("*", F.inline(moves))
    pivots = pivots.withColumns({"at": F.col("at") + F.col("later"), "size": F.col("size") + F.col("longer")})
    pivots = pivots.select("word", "last", F.explode(_unedited(F.col("side"))).alias("key"))
    met = pivots.join(prefixes.toDF("b", "last_b", "key"), "key").where((F.col("last") <= F.col("last_b")) & (F.col("word") != F.col("b")))
    met = met.where(F.levenshtein("word", "b", 1) == 1)
    both = F.array(F.struct(F.col("word").alias("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("word").alias("b")))
    return met.select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The likely intended form of every word.

    ``words`` holds distinct ``word`` values of at least five letters, with their
    number of occurrences ``n``. A word's ``form`` is its most frequent near word
    (see ``near_words``; of equally frequent ones the first in code-point order),
    if that is at least ``times`` as frequent; else null. ``form_n`` is its
    number. ``root`` is where the forms of forms end, the word itself if it has
    none. ``n_near`` counts the near words. An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"))
    pairs = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    # The smallest of (-n, word) is the most frequent word, the first of equals.
    near = pairs.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("top"))
    near = near.select("word", "n_near", F.col("top.b").alias("form"), (-F.col("top.col1")).alias("form_n"))
    out = words.join(near, "word", "left").withColumn("frequent", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    form, form_n = (F.when(F.col("frequent"), F.col(c)).alias(c) for c in ("form", "form_n"))
    out = stored(out.select("word", "n", form, F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n))

    # Every step doubles the length of the way that a word has gone towards its root.
    hops = stored(out.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if hops.join(further, "root", "left_semi").isEmpty():
            break
        hops = stored(hops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    out = out.join(hops, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return out.select("word", "form", "root", "n", "n_near", "form_n")
