"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad from its own shape, that of the
lines beside it, and the label of its neighbours. A document's quality is the
mean probability of *good* over its lines, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_PROSE_MARKS = b".,;:?'\"()-"
_PLAIN = _LETTERS + _DIGITS + _PROSE_MARKS + b" \t\r\x0b\f"
N_SHAPE = 8


def line_shape(line: bytes) -> tuple[float, ...]:
    """Upper-case share, odd symbols per word, immediately repeated words,
    distinct words, digits, word length, line length, and whether it is blank."""
    words = line.split()
    n, count = len(line), len(words)
    if not count:
        return (0.0,) * (N_SHAPE - 1) + (1.0,)
    letters = n - len(line.translate(None, _LETTERS))
    return (
        (n - len(line.translate(None, _UPPER))) / (letters + 1),
        min(1.0, len(line.translate(None, _PLAIN)) / count),
        sum(map(eq, words, words[1:])) / count,
        len(set(words)) / count,
        (n - len(line.translate(None, _DIGITS))) / n,
        min(1.0, n / count / 20),
        min(1.0, count / 50),
        0.0,
    )


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of ``texts``, the number of lines of each text, and
    the lines' lengths in bytes. A line's features are a constant, its shape and
    the shapes of the lines before and after it (zeros beyond the text)."""
    lines = [(t or "").encode("utf-8", "replace").split(b"\n") for t in texts]
    counts = np.array([len(x) for x in lines], dtype=np.int64)
    flat = [x for text in lines for x in text]
    shape = np.array([line_shape(x) for x in flat], dtype=np.float32).reshape(-1, N_SHAPE)
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    one = np.ones((len(shape), 1), np.float32)
    return np.hstack([one, shape, before, after]), counts, np.array([len(x) for x in flat])


@dataclass(frozen=True)
class LineModel:
    """``weights`` score a line as good; ``links`` score a pair of neighbouring
    labels, indexed [earlier][later] with 0 for bad and 1 for good."""

    weights: np.ndarray
    links: np.ndarray


def forward_backward(scores: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair
    of neighbouring labels. ``scores`` holds the lines of all texts in a row and
    ``counts`` their number in each text; texts advance together line by line."""
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    local = np.stack([np.zeros_like(scores, dtype=float), np.clip(scores, -50, 50)], axis=1)
    local = np.exp(local - local.max(axis=1, keepdims=True))
    step = np.exp(links - links.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t, k in enumerate(active):
        at = starts[:k] + t
        now = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = local[at] * back[at]
        both = ahead[at - 1][:, :, None] * step * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        earlier = after @ step.T
        back[at - 1] = earlier / earlier.sum(axis=1, keepdims=True)
    good = ahead * back
    return good[:, 1] / good.sum(axis=1), pairs


def _climb(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, model: LineModel, chained: bool, steps: int) -> LineModel:
    """Maximise the penalised likelihood of the line labels by Adam steps."""
    theta = np.concatenate([model.weights, model.links.ravel()])
    inside = np.ones(len(x), bool)
    inside[np.cumsum(counts) - counts] = False
    later = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        weights, links = theta[:-4], theta[-4:].reshape(2, 2)
        good, pairs = forward_backward(x @ weights, counts, links)
        slope = np.concatenate([(labels - good) @ x, chained * (seen - pairs).ravel()]) / len(x) - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def fit_lines(x: np.ndarray, counts: np.ndarray, quality: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the model from texts labelled as a whole (1 good, 0 bad).

    Lines first take their text's label. A model without links then finds the
    lines of bad texts that look good, which are relabelled before the whole
    chain is fitted.
    """
    labels = np.repeat(quality, counts).astype(np.int64)
    start = LineModel(np.zeros(x.shape[1]), np.zeros((2, 2)))
    alone = _climb(x, counts, labels, start, chained=False, steps=steps)
    labels = np.where(x @ alone.weights > 0, 1, labels)
    return _climb(x, counts, labels, alone, chained=True, steps=steps)


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 5000, max_lines: int = 200) -> LineModel:
    """Fit the model on at most ``max_texts`` labelled documents of at most
    ``max_lines`` lines, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null labels are ignored
    and a document with several labels takes the lowest. Only line features of
    the sample reach the driver. Without usable labels every text scores 0.5.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    @F.pandas_udf("binary")
    def shapes(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features([t])[0].tobytes() for t in texts])

    few_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)) <= max_lines
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(few_lines)
    rows = sorted(rows.select("doc_id", "quality", shapes("text").alias("x")).collect())
    width = 1 + 3 * N_SHAPE
    if not rows:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    parts = [np.frombuffer(r["x"], np.float32).reshape(-1, width) for r in rows]
    counts = np.array([len(p) for p in parts])
    return fit_lines(np.vstack(parts).astype(float), counts, np.array([int(r["quality"] > 0) for r in rows]))


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality of each text from 0 to 1: the length-weighted mean probability
    that its lines are good. Null and empty texts are one blank line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        x, counts, lengths = text_features(list(texts))
        good, _ = forward_backward(x @ model.weights, counts, model.links)
        starts, weight = np.cumsum(counts) - counts, np.maximum(lengths, 1)
        return pd.Series(np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0, 1))

    return score(text)
