"""Benchmark decontamination: find test items copied into training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored

WORD = re.compile(r"[^\W_]+")
#: Words in a seed, at most. An edit breaks as many seeds as they have words, so a copy
#: with up to a fifth of its words edited keeps one of the rarest three fifths (and one more).
SEED = 3
LEAKS = "array<struct<item_id:bigint,similarity:double,start_word:int,end_word:int>>"


def edits_in(n_words: int, min_similarity: float) -> int:
    """Number of edits that an item of ``n_words`` words may have undergone."""
    return int((1 - min_similarity) * n_words + 1e-9)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return WORD.findall((text or "").lower())


@dataclass
class Items:
    """Benchmark items as arrays of word numbers (0: a word in no item), with the
    sorted keys of their seeds of ``seed`` words. ``rare`` maps a seed to the items
    and offsets where it is one of the item's rarest."""

    seed: int
    ids: list[int]
    vocabulary: dict[str, int]
    words: list[np.ndarray]
    keys: np.ndarray
    rare: dict[int, list[tuple[int, int]]]

    def number(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def seeds(self, numbers: np.ndarray) -> np.ndarray:
        """Key of the seed that starts at each word; -1 if it has a foreign word."""
        base, key = len(self.vocabulary) + 1, np.zeros(max(0, len(numbers) - self.seed + 1), np.int64)
        foreign = np.zeros(len(key), bool)
        for i in range(self.seed):
            part = numbers[i : i + len(key)]
            key, foreign = key * base + part, foreign | (part == 0)
        return np.where(foreign, -1, key)

    def found(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each seed of a text in ``keys``, or -1."""
        seeds = self.seeds(numbers)
        at = np.minimum(np.searchsorted(self.keys, seeds), len(self.keys) - 1)
        return np.where(self.keys[at] == seeds, at, -1)


def index_items(items: list[tuple[int, str]], min_words: int, min_similarity: float) -> list[Items]:
    """Number the words of the items and list their seeds. Items so short that
    edits could break all their seeds have shorter ones and come apart."""
    groups = defaultdict(list)
    for i, text in items:
        if len(words := words_of(text)) >= max(min_words, 1):
            unbroken = len(words) // (edits_in(len(words), min_similarity) + 1)
            groups[max(1, min(SEED, unbroken))].append((i, words))
    found = []
    for seed, split in sorted(groups.items()):
        vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        out = Items(seed, [i for i, _ in split], vocabulary, [], np.zeros(0, np.int64), {})
        out.words = [out.number(w) for _, w in split]
        out.keys = np.unique(np.concatenate([out.seeds(w) for w in out.words]))
        found.append(out)
    return found


def choose_rare(items: Items, frequency: np.ndarray, min_similarity: float) -> None:
    """Keep, for each item, as many of its rarest seeds as edits could break, and one."""
    rare = defaultdict(list)
    for k, words in enumerate(items.words):
        at = items.found(words)
        edits = edits_in(len(words), min_similarity)
        for offset in np.argsort(frequency[at], kind="stable")[: items.seed * edits + 1]:
            rare[int(at[offset])].append((k, int(offset)))
    items.rare = dict(rare)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman alignment of word numbers (match 2, mismatch and gap -1),
    with free ends in ``text`` only: the share of the item's words that the best
    alignment matches, and where these start and end in ``text``.

    The item is aligned as a whole. Else a matched word at its end would be left
    out, and not count, where the edits beside it cost more than it earns.
    """
    n, m = len(item), len(text)
    table, steps = np.zeros((n + 1, m + 1), np.int64), np.arange(m + 1)
    for i in range(1, n + 1):
        row = table[i - 1] - 1
        row[1:] = np.maximum(row[1:], table[i - 1, :-1] + np.where(text == item[i - 1], 2, -1))
        # A gap along the text costs 1 a word: a running maximum of value plus place.
        table[i] = np.maximum.accumulate(row + steps) - steps
    i, j, places = n, int(np.argmax(table[n])), []
    while i > 0:
        same = j > 0 and item[i - 1] == text[j - 1]
        if j > 0 and table[i, j] == table[i - 1, j - 1] + (2 if same else -1):
            i, j = i - 1, j - 1
            if same:
                places.append(j)
        elif table[i, j] == table[i - 1, j] - 1:
            i -= 1
        else:
            j -= 1
    return len(places) / n, places[-1] if places else j, places[0] + 1 if places else j


def find_leaks(items: Items, text: str | None, min_similarity: float) -> list[dict]:
    """Passages of ``text`` that copy at least ``min_similarity`` of an item."""
    numbers = items.number(words_of(text))
    if len(numbers) < items.seed:
        return []
    seeds = items.found(numbers)
    starts = defaultdict(list)
    for at in np.flatnonzero(seeds >= 0):
        for k, offset in items.rare.get(int(seeds[at]), ()):
            starts[k].append(int(at) - offset)
    leaks = []
    for k, places in starts.items():
        item = items.words[k]
        edits = edits_in(len(item), min_similarity)
        own = np.unique(items.found(item))
        covered = -1
        for start in sorted(places):
            if start <= covered:
                continue
            covered = start + edits
            low, high = max(0, start - edits), start + len(item) + 2 * edits
            # So many seeds survive that many edits; counting them is cheaper than aligning.
            if np.isin(own, seeds[low:high]).sum() < len(own) - items.seed * edits:
                continue
            similarity, first, end = align(item, numbers[low:high])
            if similarity >= min_similarity:
                leaks.append({"item_id": items.ids[k], "similarity": similarity, "start_word": low + first, "end_word": low + end})
    best = {}
    for x in leaks:  # windows that overlap find the same passage
        best.setdefault((x["item_id"], x["end_word"]), x)
    return sorted(best.values(), key=lambda x: (x["start_word"], x["item_id"]))


def seed_frequency(docs: DataFrame, items: Items) -> np.ndarray:
    """Number of documents that hold each seed, over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(items.keys), np.int64)
        for batch in batches:
            for text in batch["text"]:
                at = items.found(items.number(words_of(text)))
                total[np.unique(at[at >= 0])] += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"seed": held, "docs": total[held]})

    out = np.zeros(len(items.keys), np.int64)
    counts = docs.select("text").mapInPandas(count, "seed bigint, docs bigint").groupBy("seed").agg(F.sum("docs").alias("docs"))
    found = counts.toPandas()
    out[found["seed"].to_numpy(np.int64)] = found["docs"]
    return out


def _leaks_in(text: Column, items: Items, min_similarity: float) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([find_leaks(items, t, min_similarity) for t in texts])

    return leaks(text)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, min_words: int = 5, block: int = 5000) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document's text copies, with
    the share of the item's words found in order, and the words' places.

    ``benchmark`` has ``item_id`` and ``text``. The items' three-word seeds that
    are rarest in ``docs`` propose passages; Smith-Waterman alignment over words
    scores them, so copies with up to a fifth of their words changed, added or
    left out are found. Case, punctuation and spacing don't matter. Items with
    fewer than ``min_words`` words or a null id are ignored: they can't be told
    from chance. A null text has no leaks. An input column ``leaks`` is replaced.

    Items are handled in blocks of about ``block``, so that what a task holds
    doesn't grow with the benchmark; each block is a pass over the documents.
    """
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-benchmark.count() // block))
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    for b in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        for items in index_items(sorted((r["item_id"], r["text"]) for r in rows), min_words, min_similarity):
            choose_rare(items, seed_frequency(docs, items), min_similarity)
            docs = docs.withColumn("leaks", F.concat("leaks", _leaks_in(F.col("text"), items, min_similarity)))
        docs = stored(docs) if b + 1 < blocks else docs
    return docs
