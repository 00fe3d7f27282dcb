"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens are grouped into segments. A sum tree over the segments
holds their characters and tokens. An edit re-encodes the segments it touches,
with enough context before them for the splitting pattern, and updates the sums
above them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the rank files' vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a new segment.
SEGMENT = 64
TREE = "binary"


class PieceCounts(dict):
    """Number of tokens in a pre-token, encoded once; emptied when it grows large."""

    def __init__(self, ranks_file: bytes) -> None:
        lines = map(bytes.split, ranks_file.splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n


class CountTree:
    """Sum tree over segments. Row 0 counts characters, row 1 tokens; the leaves
    fill the second half of ``sums`` and node 1 holds the totals."""

    def __init__(self, leaves: np.ndarray) -> None:
        self.size = 1 << max(0, leaves.shape[1] - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.size), np.int64)
        self.sums[:, self.size : self.size + leaves.shape[1]] = leaves
        for node in range(self.size - 1, 0, -1):
            self.sums[:, node] = self.sums[:, 2 * node] + self.sums[:, 2 * node + 1]

    @classmethod
    def of(cls, text: str, counts: PieceCounts, split: regex.Pattern) -> CountTree:
        pieces = split.findall(text)
        return cls(_segments(pieces, counts, max(1, -(-len(pieces) // SEGMENT))))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.size, start

    def put(self, first: int, leaves: np.ndarray) -> None:
        """Replace segments from ``first`` on and update the sums above them."""
        low, high = first + self.size, first + self.size + leaves.shape[1] - 1
        self.sums[:, low : high + 1] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            below = self.sums[:, 2 * low : 2 * high + 2]
            self.sums[:, low : high + 1] = below[:, ::2] + below[:, 1::2]


def _segments(pieces: list[str], counts: PieceCounts, n: int) -> np.ndarray:
    """Characters and tokens of ``pieces``, dealt evenly to ``n`` segments."""
    totals = np.zeros((2, len(pieces) + 1), np.int64)
    totals[0, 1:] = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    totals[1, 1:] = np.cumsum(np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces)))
    return np.diff(totals[:, np.arange(n + 1) * len(pieces) // n], axis=1)


def edit_text(text: str, tree: CountTree, edits: Sequence[tuple[int, int, str]], counts: PieceCounts, split: regex.Pattern) -> tuple[str, int]:
    """Apply ``(start, length, replacement)`` edits in order, each to the text
    that the ones before it left, and keep ``tree`` in step. Places beyond the
    text are moved to its end. Returns the text and the characters re-encoded."""
    encoded = 0
    for start, length, new in edits:
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        segment, begin = tree.find(start)
        # The piece before a boundary may have looked past white space and two
        # characters more. Step back until the edit is out of its sight.
        while begin and not text[begin : max(begin, start - 3)].strip():
            segment, begin = tree.find(begin - 1)
        text, shift = text[:start] + new + text[end:], len(new) - (end - start)
        last, edge = segment, begin + int(tree.sums[0, tree.size + segment])
        pieces, at = [], begin
        for match in split.finditer(text, begin):
            pieces.append(match[0])
            at = match.end()
            while edge < max(end, at - shift) and last + 1 < tree.size:
                last += 1
                edge += int(tree.sums[0, tree.size + last])
            if at >= start + len(new) and at - shift == edge >= end:
                break
        else:
            last = tree.size - 1
        encoded += at - begin
        tree.put(segment, _segments(pieces, counts, last - segment + 1))
    return text, encoded


def _worker(ranks_file: bytes) -> Callable[[], tuple[PieceCounts, regex.Pattern]]:
    """Build the encoder once in each task, not on the driver."""
    made: list = []

    def tools() -> tuple[PieceCounts, regex.Pattern]:
        if not made:
            made.append((PieceCounts(ranks_file), regex.compile(PATTERN)))
        return made[0]

    return tools


def token_tree(text: Column, ranks_file: bytes) -> Column:
    """The sum tree of each text, to be stored with it. ``ranks_file`` is the
    content of a vocabulary of byte pieces and ranks. A null text is empty."""
    tools = _worker(ranks_file)

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.Series:
        counts, split = tools()
        return pd.Series([CountTree.of(t or "", counts, split).sums.tobytes() for t in texts])

    return trees(text)


def tree_tokens(tree: Column) -> Column:
    """Number of tokens that a stored tree counts."""

    @F.pandas_udf("bigint")
    def total(trees: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(t, np.int64).reshape(2, -1)[1, 1]) for t in trees], dtype="int64")

    return total(tree)


def apply_edits(text: Column, tree: Column, edits: Column, ranks_file: bytes) -> Column:
    """A struct of the edited ``text``, its ``tree``, its number of ``tokens``
    and the characters ``encoded`` for them. ``edits`` is an array of structs
    ``start``, ``length``, ``text``, see :func:`edit_text`; null means none, and
    a null replacement is empty."""
    tools = _worker(ranks_file)

    @F.pandas_udf("text string, tree binary, tokens bigint, encoded bigint")
    def edited(texts: pd.Series, trees: pd.Series, changes: pd.Series) -> pd.DataFrame:
        counts, split = tools()
        rows = []
        for t, stored, change in zip(texts, trees, changes, strict=True):
            sums = np.frombuffer(stored, np.int64).reshape(2, -1)
            tree = CountTree(sums[:, sums.shape[1] // 2 :])
            each = [(e["start"], e["length"], e["text"] or "") for e in (change if change is not None else ())]
            new, encoded = edit_text(t or "", tree, each, counts, split)
            rows.append((new, tree.sums.tobytes(), tree.tokens, encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "tokens", "encoded"])

    return edited(text, tree, edits)
