"""Passages that repeat themselves: runs of words with a period.

Runs are found by string synchronising sets. For every scale (a power of two)
a text's positions are sampled by a rule that looks only at the words that
follow, so a passage is sampled alike wherever it recurs. Two neighbouring
samples with equal context lie one period apart. All names of passages are exact
numbers, not fingerprints, so no run is missed or made up by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import with_outputs

#: A run holds its period this many times, and this many words, at least.
MIN_EXPONENT, MIN_LENGTH = 4, 6
#: Periods up to this are found by comparing the words with themselves.
SMALL_PERIOD = 3
_NEVER = np.uint64(2**64 - 1)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False]))))
    return edges[::2], edges[1::2]


def _small_runs(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with a period of at most ``SMALL_PERIOD`` words."""
    for p in range(1, SMALL_PERIOD + 1):
        starts, ends = _stretches(ids[p:] == ids[:-p])
        long = ends - starts >= (MIN_EXPONENT - 1) * p
        for s, e in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            # Two and three are prime: only one equal word has a smaller period.
            if p == 1 or len(set(ids[s : s + p].tolist())) > 1:
                yield s, e - s + p, p


def _agreeing(ids: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word one
    ``period`` later."""
    done, size = 0, 64
    limit = len(ids) - period - at if step > 0 else at + 1
    while done < limit:
        size = min(size * 2, limit - done)
        k = at + done * step + np.arange(size) * step
        differs = np.flatnonzero(ids[k] != ids[k + period])
        if len(differs):
            return done + int(differs[0])
        done += size
    return done


def _sampled(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: positions from which, within ``scale`` steps, the
    smallest hash of a passage of ``scale`` words stands at the first or the
    last step. Passages within ``periodic`` regions don't take part."""
    h = (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h[periodic[: len(h)]] = _NEVER
    low, width = h, 1
    while width < scale:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:-1], low[1:])
    return np.flatnonzero((low != _NEVER) & ((low == h[: len(low)]) | (low == h[scale : scale + len(low)])))


def find_runs(ids: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in the word numbers ``ids``.

    ``ids`` holds one text after the other, each followed by a number of its own,
    so no run leaves its text; ``lengths`` holds the words of each text.
    """
    runs = set(_small_runs(ids)) if len(ids) > SMALL_PERIOD else set()
    where, names, scale = np.arange(len(ids)), ids, 1
    texts = np.repeat(lengths, lengths + 1)
    while True:
        # Texts that are too short for runs of this scale drop out whole.
        room = texts[where] >= MIN_EXPONENT * scale
        where, names = where[room], names[room]
        if len(where) <= 2 * scale:
            return sorted(runs)
        # The number of a passage that crosses two texts is never equal to another.
        longer = pd.factorize(names[: len(names) - scale] * (int(names.max()) + 1) + names[scale:])[0]
        if scale > SMALL_PERIOD:
            mark = np.zeros(len(ids) + 1, np.int64)
            for s, n, p in runs:
                if p * MIN_EXPONENT <= scale <= n:
                    mark[s] += 1
                    mark[s + n - scale + 1] -= 1
            at = _sampled(names, scale, np.cumsum(mark)[where] > 0)
            at = at[at < len(longer)]
            at = at[np.argsort(longer[at], kind="stable")]
            gap = at[1:] - at[:-1]
            pairs = (longer[at[1:]] == longer[at[:-1]]) & (gap >= scale) & (gap < 2 * scale)
            until: dict[int, int] = {}
            order = np.argsort(at[:-1][pairs])
            for i, p in zip(where[at[:-1][pairs][order]].tolist(), gap[pairs][order].tolist(), strict=True):
                if i < until.get(p, 0):
                    continue
                start = i - _agreeing(ids, i - 1, p, -1) if i else 0
                end = i + _agreeing(ids, i, p, 1) + p
                until[p] = end - p
                if end - start >= MIN_EXPONENT * p:
                    runs.add((start, end - start, p))
        # Passages of twice the words: the two halves' numbers, taken together.
        where, names, scale = where[: len(longer)], longer, scale * 2


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words, by start, then period."""
    seen: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts], np.int64)
    ids = np.full(int(lengths.sum()) + len(texts), -1, np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    for words, s in zip(texts, starts.tolist()[:-1], strict=True):
        ids[s : s + len(words)] = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    ids[starts[1:] - 1] = len(seen) + np.arange(len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for s, n, p in find_runs(ids, lengths):
        if n >= MIN_LENGTH:
            i = int(np.searchsorted(starts, s, "right")) - 1
            found[i].append((s - int(starts[i]), n, p))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    drop = np.zeros(len(words), bool)
    for s, n, p in runs:
        drop[s + p : s + n] = True
    return b" ".join([words[i] for i in np.flatnonzero(~drop).tolist()])


_RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _finder(words_at_once: int):
    @F.pandas_udf(_RESULT)
    def runs(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            out, batch, size = [], [], 0
            for i, text in enumerate(series, 1):
                batch.append((text or "").encode("utf-8", "replace").split())
                size += len(batch[-1])
                if size >= words_at_once or i == len(series):
                    found = runs_of_texts(batch)
                    out += [([dict(zip(("start", "length", "period"), r, strict=True)) for r in rs], collapsed(w, rs).decode())
                            for w, rs in zip(batch, found, strict=True)]
                    batch, size = [], 0
            yield pd.DataFrame(out, columns=["runs", "collapsed"])

    return runs


def periodic_runs(docs: DataFrame, words_at_once: int = 300_000) -> DataFrame:
    """``docs`` with ``runs``, every periodic passage of ``text``, and
    ``collapsed``, the words without the repeats, joined by one space.

    A run is a stretch of words in which each equals the word ``period`` places
    before, for the smallest such period, and which can't be extended. It has at
    least ``MIN_LENGTH`` words and holds its period ``MIN_EXPONENT`` times. Runs
    may overlap; they come by ``start``, then ``period``. Words are parted by
    ASCII white space, numbered from 0 and compared exactly. Null texts and texts
    without words have no runs and collapse to an empty text. Repeated rows each
    get the same result; input columns of the same names are replaced.

    Each row is worked on alone, ``words_at_once`` words or one longer text at a
    time, so nothing is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), _finder(words_at_once)("text").alias("found"))
    return rows.select(*with_outputs(docs, "row", {"runs": F.col("found.runs"), "collapsed": F.col("found.collapsed")}))
