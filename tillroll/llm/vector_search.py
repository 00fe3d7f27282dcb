"""Approximate nearest neighbours on robustly pruned graphs, one for each shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Neighbours kept when a node is pruned, and room for those that link back to it.
DEGREE, ROOM = 32, 64
#: Rows from which every search sets out.
STARTS = 32


def _scaled(x: np.ndarray) -> np.ndarray:
    """``x`` with its largest part at 1: squares then fit into single precision."""
    return x / max(np.abs(x).max(initial=0.0), np.finfo(float).tiny)


def _flat(x: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that
    the smallest distance to a query is its largest inner product."""
    x = _scaled(x).astype(np.float32)
    square = (x * x).sum(axis=1)
    return np.hstack([x, np.sqrt(np.maximum(square.max(initial=0) - square, 0))[:, None]]).astype(np.float32)


def prune(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, slack: float) -> np.ndarray:
    """At most ``DEGREE`` neighbours of each node out of the candidates ``near``
    (-1: none): the nearest is taken, and those that are ``slack`` times nearer
    to it than to the node are passed over, so that long edges stay."""
    gap = np.where(near < 0, np.inf, ((x[near] - x[nodes][:, None]) ** 2).sum(axis=2))
    gap[near == nodes[:, None]] = np.inf
    out, rows = np.full((len(nodes), DEGREE), -1, np.int32), np.arange(len(nodes))
    own = gap.copy()
    for k in range(DEGREE):
        best = np.argmin(gap, axis=1)
        found = np.isfinite(gap[rows, best])
        if not found.any():
            break
        chosen = near[rows, best]
        out[:, k] = np.where(found, chosen, -1)
        between = ((x[near] - x[chosen][:, None]) ** 2).sum(axis=2)
        gap[slack * between <= own] = np.inf
        gap[rows, best] = np.inf
    return out


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nodes nearest to each query that a greedy walk from the first
    rows of ``x`` finds, nearest first (-1: fewer). All queries step together."""
    n = len(queries)
    ids, gaps = np.full((n, beam), -1, np.int64), np.full((n, beam), np.inf, np.float32)
    s = min(STARTS, beam, len(x))
    ids[:, :s], gaps[:, :s] = np.arange(s), ((queries[:, None] - x[:s]) ** 2).sum(axis=2)
    done = ids < 0
    active = np.arange(n)
    while len(active):
        i, g, d = ids[active], gaps[active], done[active]
        at = np.argmax(~d, axis=1)
        rows = np.arange(len(active))
        d[rows, at] = True
        more = graph[i[rows, at]].astype(np.int64)
        more[(more[:, :, None] == i[:, None, :]).any(axis=2)] = -1
        far = ((x[more] - queries[active][:, None]) ** 2).sum(axis=2)
        far[more < 0] = np.inf
        i, g, d = np.hstack([i, more]), np.hstack([g, far]), np.hstack([d, more < 0])
        order = np.argsort(g, axis=1, kind="stable")[:, :beam]
        i, g, d = (np.take_along_axis(a, order, axis=1) for a in (i, g, d))
        d[~np.isfinite(g)] = True
        ids[active], gaps[active], done[active] = np.where(np.isfinite(g), i, -1), g, d
        active = active[~d.all(axis=1)]
    return ids


def build_graph(x: np.ndarray, beam: int = 48, slack: float = 1.2) -> np.ndarray:
    """The neighbours of every row of ``x`` (-1: none).

    Rows are added in batches that grow with the graph. A search for each row
    proposes its neighbours, which are pruned and linked back."""
    graph, degree = np.full((len(x), ROOM), -1, np.int32), np.zeros(len(x), np.int64)
    at = 0
    while at < len(x):
        nodes = np.arange(at, min(at + min(max(at // 8, STARTS), 512), len(x)))
        near = np.tile(nodes[:DEGREE], (len(nodes), 1))
        near = np.hstack([beam_search(x, graph, x[nodes], beam), near]) if at else near
        at += len(nodes)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        links = prune(x, nodes, near, slack)
        graph[nodes, :DEGREE], degree[nodes] = links, (links >= 0).sum(axis=1)
        source, target = np.repeat(nodes, DEGREE), links.ravel()
        new = (target >= 0) & ~(graph[target] == source[:, None]).any(axis=1)
        source, target = source[new], target[new]
        while len(target):
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            fits = degree[target] + place < ROOM
            graph[target[fits], (degree[target] + place)[fits]] = source[fits]
            np.add.at(degree, target[fits], 1)
            source, target = source[~fits], target[~fits]
            if len(target):
                full = np.unique(target)
                graph[full] = np.hstack([prune(x, full, graph[full], slack), np.full((len(full), ROOM - DEGREE), -1, np.int32)])
                degree[full] = (graph[full] >= 0).sum(axis=1)
    return graph


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 10_000, beam: int = 128, block: int = 4096) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding`` (an array of one length). A
    query doesn't find rows with its own id; ties go to the smaller id, and
    scores are computed in double precision. Rows with a null id, and vectors
    that are null, all zero or hold nulls or values that aren't finite, take no
    part. Rows equal in both columns count once.

    Equal vectors become one node that lists its ``k`` + 1 smallest ids, which is
    all that any answer can name. Nodes are dealt to shards of about
    ``shard_rows``. Each shard gets a pruned graph, and queries search each shard
    in blocks of about ``block``. A wider ``beam`` finds more and takes longer.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        some = F.exists(x, lambda v: v != 0)
        return df.select("vec_id", x.alias("x")).where(F.col("vec_id").isNotNull() & ~odd & some).distinct()

    order = Window.partitionBy("x").orderBy("vec_id")
    nodes = usable(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    nodes = stored(nodes.groupBy("x").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, -(-nodes.count() // shard_rows))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("x"), F.lit(shards)))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(_flat(np.stack(rows["x"])))
        return rows.assign(node=np.arange(len(rows)), near=list(graph))[["shard", "node", "ids", "x", "near"]]

    graphs = nodes.groupBy("shard").applyInPandas(index, "shard bigint, node bigint, ids array<bigint>, x array<double>, near array<int>")
    graphs = stored(graphs)

    queries = stored(usable(queries))
    blocks = max(1, -(-queries.count() // block))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(asked):
            shard = shard.sort_values("node", ignore_index=True)
            x, graph, ids = np.stack(shard["x"]), np.stack(shard["near"]), shard["ids"]
            flat = _flat(x)
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                q = np.stack(part["x"])
                near = beam_search(flat, graph, np.hstack([_scaled(q), np.zeros((len(q), 1))]).astype(np.float32), max(beam, k + 1))
                for own, vector, hits in zip(part["vec_id"], q, near, strict=True):
                    hits = hits[hits >= 0]
                    scores = (x[hits] * vector).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[: k + 1]
                    # A tie at the end may hide a smaller id: take all of that score.
                    best = np.flatnonzero(scores >= scores[best[-1]])
                    rows = sorted((-scores[b], i) for b in best for i in ids[hits[b]] if i != own)[:k]
                    found += [(own, i, -s) for s, i in rows]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
