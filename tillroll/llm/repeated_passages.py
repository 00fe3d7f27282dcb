"""Remove byte passages that occur more than once, within or across documents.

Documents are packed into batches. Each batch sorts the fingerprints of its
passages (a suffix array cut off at the passage length), and a family of sorted
levels takes the batches in: levels of equal size merge, so each key is merged
only a logarithmic number of times, and passages meet their copies where two
levels merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored_columns

#: A passage of ``SPAN`` bytes is filed under the smallest fingerprint of 8 bytes
#: that starts within its first ``REACH`` bytes, its anchor.
REACH, GRAM = 128, 8
_BASE = 0x9E3779B97F4A7C15
#: What each byte adds to a fingerprint, for two independent ones.
_BYTES, _BYTES_AGAIN = np.random.default_rng(7).integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BATCHES = "batch bigint, ids array<string>, lengths array<bigint>, packed binary"
KEYS = "batch bigint, part int, keys binary, contexts binary, counts binary"
CODES = "batch bigint, keys binary, contexts binary, codes binary"
#: What is known of a context: it occurs twice; its passages must be compared.
TWICE, COMPARE = 1, 2
#: Keys, contexts and counts (at most 2), sorted and without equal pairs.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    out, have = np.ones(n, np.uint64), 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 2**64))
        have += more
    return out


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Fingerprints:
    """Fingerprints of any stretch of ``data``, from running sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTES) -> None:
        # Sizes are rounded up, so that few tables of powers are made.
        size = 1 << max(16, len(data).bit_length())
        self.inverse = _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Batch:
    """The documents of a batch in a row, their passages grouped by anchor.

    Group ``i`` holds the passages that start from ``first[i]`` to ``last[i]``.
    ``keys`` fingerprints what they all share, ``contexts`` all their bytes."""

    def __init__(self, row: pd.Series, span: int) -> None:
        self.span, self.ids = span, row["ids"]
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["packed"]), np.uint8)
        lengths = np.asarray(row["lengths"], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.prints = Fingerprints(self.data)
        n = len(self.data)
        fits = np.zeros(n + 1, np.int64)
        long = lengths >= span
        np.add.at(fits, self.starts[long], 1)
        np.add.at(fits, self.ends[long] - span + 1, -1)
        at = np.flatnonzero(np.cumsum(fits)[:n])
        if not len(at):
            self.first = self.last = at
            self.keys = self.contexts = np.zeros(0, np.uint64)
            return
        # The upper half of a fingerprint, and the place in the lower half.
        place = np.arange(n - GRAM + 1)
        low = self.prints.of(place, place + GRAM) & ~np.uint64(2**32 - 1) | place.astype(np.uint64)
        reach = 1
        while reach < REACH:
            low[:-reach] = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        anchor = (low[at] & np.uint64(2**32 - 1)).astype(np.int64)
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
        self.first, self.last, anchor = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new]
        self.keys = self.prints.of(anchor, anchor + span - REACH)
        self.contexts = self.prints.of(self.first, self.last + span)

    def passages(self, groups: np.ndarray) -> np.ndarray:
        """Where the passages of some groups start."""
        n = self.last[groups] - self.first[groups] + 1
        return np.repeat(self.first[groups] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def pairs(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent fingerprints of each passage."""
        return self.prints.of(start, start + self.span), Fingerprints(self.data, _BYTES_AGAIN).of(start, start + self.span)


def _level(keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> Level:
    """Pairs in order, equal ones as one. Sorted stretches are merged as they are."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    ties = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(keys) else order
    order[ties] = order[ties][np.lexsort((contexts[order[ties]], keys[order[ties]]))]
    keys, contexts, counts = keys[order], contexts[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (contexts[1:] != contexts[:-1])
    again = np.append(~new[1:], False)[: len(new)]
    return keys[new], contexts[new], np.where(again, 2, counts).astype(np.uint8)[new]


def _merged(a: Level, b: Level) -> Level:
    return _level(*(np.concatenate(both) for both in zip(a, b, strict=True)))


def merge_levels(arrays: list[Level]) -> Level:
    """All pairs of several levels, by a family of levels that merge when they
    are of equal size."""
    levels: list[Level] = []
    for new in arrays:
        while levels and len(levels[-1][0]) <= len(new[0]):
            new = _merged(levels.pop(), new)
        levels.append(new)
    while len(levels) > 1:
        levels.append(_merged(levels.pop(), levels.pop()))
    return levels[0]


def _places(keys: np.ndarray, contexts: np.ndarray, of: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where the pairs ``of`` stand among sorted ones, and whether they do."""
    low, high = np.searchsorted(keys, of[0]), np.searchsorted(keys, of[0], "right")
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) // 2
        after = (low < high) & (contexts[np.minimum(middle, len(keys) - 1)] < of[1])
        low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
    low = np.minimum(low, len(keys) - 1)
    return low, (keys[low] == of[0]) & (contexts[low] == of[1])


def _joined(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _codes(known: pd.DataFrame, of: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What the index told a batch of each of its pairs."""
    if not len(known) or not len(of[0]):
        return np.zeros(len(of[0]), np.uint8)
    keys, contexts = _joined(known["keys"], np.uint64), _joined(known["contexts"], np.uint64)
    order = np.lexsort((contexts, keys))
    at, found = _places(keys[order], contexts[order], of)
    return np.where(found, _joined(known["codes"], np.uint8)[order][at], 0)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, whose high bytes are mostly
    zero, with bytes of equal rank side by side so that they compress."""
    steps = np.diff(keys, prepend=np.zeros(1, np.uint64))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked_keys(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _sent(batch: int, pairs: tuple[np.ndarray, np.ndarray], parts: int) -> pd.DataFrame:
    """The level of a batch, cut into parts by key so that each part meets those
    of other batches."""
    keys, contexts, counts = _level(*pairs, np.ones(len(pairs[0]), np.uint8))
    edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
    cut = zip(*(np.split(a, edges) for a in (keys, contexts, counts)), strict=True)
    rows = [(batch, i, _packed_keys(k), c.tobytes(), n.tobytes()) for i, (k, c, n) in enumerate(cut) if len(k)]
    return pd.DataFrame(rows, columns=["batch", "part", "keys", "contexts", "counts"])


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell each batch what is known of its contexts in one part of the keys."""
    sent = [(_unpacked_keys(k), np.frombuffer(c, np.uint64), np.frombuffer(n, np.uint8))
            for k, c, n in zip(rows["keys"], rows["contexts"], rows["counts"], strict=True)]
    keys, contexts, counts = merge_levels(sent)
    same = np.diff(keys) == 0
    codes = np.where(counts > 1, TWICE, 0) | np.where(np.append(same, False) | np.append(False, same), COMPARE, 0)
    out = []
    for batch, (k, c, _) in zip(rows["batch"], sent, strict=True):
        at, _ = _places(keys, contexts, (k, c))
        told = codes[at].astype(np.uint8)
        # One batch compares each distinct context.
        codes[at] &= ~COMPARE
        held = told > 0
        if held.any():
            out.append((batch, k[held].tobytes(), c[held].tobytes(), told[held].tobytes()))
    return pd.DataFrame(out, columns=["batch", "keys", "contexts", "codes"])


def _batches(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """Documents packed together as they are read, up to ``batch_bytes`` a row; a
    longer document has a row of its own."""

    def pack(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
            values = [number, ids, [len(t) for t in texts], packed]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["batch", "ids", "lengths", "packed"])

        for frame in frames:
            for doc_id, text in zip(*(c.to_pylist() for c in frame.columns), strict=True):
                text = text or b""
                if texts and size + len(text) > batch_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield row()

    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary")).mapInArrow(pack, BATCHES)


def drop_repeated_passages(docs: DataFrame, span: int = 200, batch_bytes: int = 1_900_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), and the
    ``kept`` bytes of every document with their ``kept_sha256``.

    A byte goes if any string of ``span`` bytes over it also starts anywhere else
    in ``docs``, in the same document or another; strings are judged on the texts
    as given (UTF-8; null is empty) and never run over a document's end. Every
    copy goes, so repeated rows of ``span`` bytes or more lose all their text.

    In a first round batches send, for each anchor, what its passages share and
    their whole context. Contexts that occur twice are settled. Only passages
    whose anchor has several contexts, at the edges of repeated text, are
    fingerprinted one by one in the second round. ``span`` must exceed 136.
    Strings are equal if two fingerprints of 64 bits are.
    """
    if span < REACH + GRAM:
        raise ValueError(f"span must be at least {REACH + GRAM}")
    kind = docs.schema["doc_id"].dataType
    docs = stored_columns(_batches(docs, batch_bytes))
    parts = max(1, docs.count() // 16)

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                b = Batch(row, span)
                yield _sent(row["batch"], (b.keys, b.contexts), parts)

    def edges(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        b = Batch(rows.iloc[0], span)
        start = b.passages(np.flatnonzero(_codes(known, (b.keys, b.contexts)) & COMPARE))
        return _sent(rows["batch"].iloc[0], b.pairs(start), parts)

    def cut(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        b, out = Batch(rows.iloc[0], span), []
        codes = _codes(known[known["round"] == 1], (b.keys, b.contexts))
        start = b.passages(np.flatnonzero(codes & COMPARE))
        start = start[_codes(known[known["round"] == 2], b.pairs(start)) & TWICE > 0]
        sure = np.flatnonzero(codes & TWICE)
        change = np.zeros(len(b.data) + 1, np.int64)
        np.add.at(change, np.concatenate([start, b.first[sure]]), 1)
        np.add.at(change, np.concatenate([start, b.last[sure]]) + span, -1)
        gone = np.cumsum(change)[:-1] > 0
        for doc_id, low, high in zip(b.ids, b.starts, b.ends, strict=True):
            g = gone[low:high]
            kept = b.data[low:high][~g].tobytes()
            runs = int(np.count_nonzero(np.diff(g.astype(np.int8), prepend=0) == 1))
            out.append((doc_id, high - low, int(g.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    grouped = docs.groupBy("batch")
    known = stored_columns(docs.mapInPandas(contexts, KEYS).groupBy("part").applyInPandas(_index, CODES))
    again = grouped.cogroup(known.groupBy("batch")).applyInPandas(edges, KEYS).groupBy("part").applyInPandas(_index, CODES)
    known = known.withColumn("round", F.lit(1)).union(stored_columns(again).withColumn("round", F.lit(2)))
    result = "doc_id string, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return grouped.cogroup(known.groupBy("batch")).applyInPandas(cut, result).withColumn("doc_id", F.col("doc_id").cast(kind))
