"""Approximate nearest neighbours by cosine, with a pruned neighbour graph for each shard.

Vectors are dealt into shards, and each shard gets a directed graph. Points are added in growing
batches: a greedy search from the shard's centre proposes neighbours, and relaxed pruning keeps
a few in different directions (a candidate goes if a kept neighbour is nearer to it, by a factor,
than the point is). Vectors of almost one direction would hide each other that way, so they share one
point of the graph. Queries go to every shard in blocks and follow the graph with a beam. All
vectors at the nearest points are then scored on the original values in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.session import materialize

DEGREE, RELAX = 24, 1.2
LINKS = 8  # more edges that a point may get, to points that no search would meet otherwise
ALIKE = 1 - 1e-4  # the least cosine of vectors that share a point; 32-bit distances are exact enough for others
SHARD = "dims int, shard long, ids array<array<bigint>>, vectors binary, points binary, graph binary"


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int, stride: int = 4) -> np.ndarray:
    """For each query, the ``width`` nearest points that a beam from ``start`` meets, nearest first; -1 fills up.

    Vectors have length one. Each step follows the edges of the ``stride`` nearest points not yet
    followed, for all queries together, until every beam is followed up.
    """
    count = len(queries)
    found = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    followed = np.ones((count, width), bool)
    found[:, 0], near[:, 0], followed[:, 0] = start, queries @ points[start], False
    active = np.arange(count)
    while len(active):
        ids, scores, done = found[active], near[active], followed[active]
        pick = np.argsort(done, axis=1, kind="stable")[:, :stride]
        fresh = ~np.take_along_axis(done, pick, 1)
        np.put_along_axis(done, pick, True, 1)
        edges = np.where(fresh[:, :, None], graph[np.take_along_axis(ids, pick, 1)], -1).reshape(len(active), -1)
        edges.sort(axis=1)
        edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = -1
        edges[(edges[:, :, None] == ids[:, None, :]).any(axis=2)] = -1
        new = np.einsum("qed,qd->qe", points[edges], queries[active])
        new[edges < 0] = -np.inf
        ids, scores = np.concatenate([ids, edges], 1), np.concatenate([scores, new], 1)
        done = np.concatenate([done, edges < 0], 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        found[active], near[active] = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
        followed[active] = np.take_along_axis(done, best, 1)
        active = active[~followed[active].all(axis=1)]
    return found


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of each owner's candidates (-1: none), near ones first and spread out."""
    own = points[owners]
    far = 1 - np.einsum("ocd,od->oc", points[candidates], own)  # half the squared distance
    far[(candidates < 0) | (candidates == owners[:, None])] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    there = points[candidates]
    between = 1 - there @ there.transpose(0, 2, 1)
    kept, rows = np.full((len(owners), DEGREE), -1), np.arange(len(owners))
    for slot in range(DEGREE):
        first = far.argmin(axis=1)
        left = np.isfinite(far[rows, first])
        if not left.any():
            break
        kept[left, slot] = candidates[left, first[left]]
        far[RELAX * RELAX * between[rows, first] <= far] = np.inf
        far[rows, first] = np.inf
    return kept


def build_graph(points: np.ndarray, width: int = 40, batch: int = 256) -> tuple[np.ndarray, int]:
    """Edges (point, up to ``DEGREE`` others, -1 for none) and the point where searches start."""
    start = int((points @ points.mean(axis=0)).argmax())
    graph = np.full((len(points), DEGREE), -1)
    order = np.random.default_rng(3).permutation(len(points))
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < len(order):
        new = order[at:at + min(at, batch)]
        at += len(new)
        found = beam_search(points, graph, start, points[new], width)
        # Points of one batch are candidates for each other too, as the graph does not lead to them yet.
        graph[new] = prune(points, new, np.concatenate([found, _nearest_of(points, new)], 1))
        ends, starts = graph[new].ravel(), np.repeat(new, DEGREE)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        starts, ends = starts[by_end], ends[by_end]
        own, first, counts = np.unique(ends, return_index=True, return_counts=True)
        for low in range(0, int(counts.max(initial=0)), DEGREE):  # edges back, at most as many more at once as a point keeps
            some = counts > low
            take = first[some, None] + low + np.arange(DEGREE)
            back = np.where(np.arange(low, low + DEGREE) < counts[some, None], starts[np.minimum(take, len(starts) - 1)], -1)
            joined = np.concatenate([graph[own[some]], back], 1)
            joined[:, DEGREE:][(joined[:, DEGREE:, None] == joined[:, None, :DEGREE]).any(axis=2)] = -1
            for part in range(0, len(joined), 512):
                graph[own[some][part:part + 512]] = prune(points, own[some][part:part + 512], joined[part:part + 512])
    return graph, start


def link_all(points: np.ndarray, graph: np.ndarray, start: int) -> np.ndarray:
    """``graph`` with up to ``LINKS`` more edges for each point, so that edges lead from ``start`` to every point."""
    graph = np.concatenate([graph, np.full((len(graph), LINKS), -1)], 1)
    met, new, near = np.zeros(len(points), bool), np.array([start]), None
    while True:
        while len(new):
            met[new] = True
            ends = np.unique(graph[new])
            new = ends[(ends >= 0) & ~met[ends]]
        if met.all():
            return graph
        near = points @ points.T if near is None else near
        free, lost = np.flatnonzero(met & (graph[:, -1] < 0)), np.flatnonzero(~met)
        at, to = np.divmod(near[np.ix_(free, lost)].argmax(), len(lost))
        slots = graph[free[at], DEGREE:]
        slots[np.flatnonzero(slots < 0)[0]] = lost[to]
        new = lost[to:to + 1]


def share_points(vectors: np.ndarray) -> np.ndarray:
    """The number of each vector's point. A point's first vector has a cosine of at least ``ALIKE`` with all others there."""
    point, count = np.full(len(vectors), -1), 0
    for i in range(len(vectors)):
        if point[i] < 0:
            point[(point < 0) & (vectors @ vectors[i] >= ALIKE)] = count
            point[i] = count
            count += 1
    return point


def _nearest_of(points: np.ndarray, new: np.ndarray, count: int = 8) -> np.ndarray:
    """For each of ``new``, the nearest others among them."""
    scores = points[new] @ points[new].T
    np.fill_diagonal(scores, -np.inf)
    return new[np.argsort(-scores, axis=1)[:, :min(count, len(new))]]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """``vectors``, each times a power of two, so that squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of vectors that have a direction, one for each id."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", v.alias("v")).where(~bad & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull())
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def build_index(vectors: DataFrame, same: int = 6, shard_rows: int = 4096) -> DataFrame:
    """One row for each shard of about ``shard_rows`` distinct vectors: their ids, values and graph.

    Equal vectors are one point that stands for the ``same`` smallest of their ids, which is all
    that a search for fewer neighbours can return of them.
    """
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    points = vectors.withColumn("place", place).where(F.col("place") <= same).groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    points = materialize(points, "points")
    shards = max(1, math.ceil(points.count() / shard_rows))

    def build(table: pa.Table) -> pa.Table:
        values = _scaled(np.array(table["v"].to_pylist(), np.float64))
        point = share_points(_unit(values))
        firsts = _unit(values)[np.unique(point, return_index=True)[1]]
        graph, start = build_graph(firsts)
        graph = link_all(firsts, graph, start)
        head = np.full((1, DEGREE + LINKS), start)
        return pa.table({"dims": pa.array([values.shape[1]], pa.int32()), "shard": table["shard"][:1], "ids": [table["ids"].to_pylist()],
                         "vectors": [values.tobytes()], "points": [point.astype(np.int32).tobytes()], "graph": [np.concatenate([head, graph]).astype(np.int32).tobytes()]}).cast(
            pa.schema([("dims", pa.int32()), ("shard", pa.int64()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.binary()), ("points", pa.binary()), ("graph", pa.binary())]))

    dealt = points.withColumns({"dims": F.size("v"), "shard": F.pmod(F.xxhash64("v"), F.lit(shards))})
    return materialize(dealt.groupBy("dims", "shard").applyInArrow(build, SHARD), "graph-index")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, width: int = 64, block: int = 512, shard_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers). Every vector but those of
    the query's own id is a candidate; ties go to the smaller id. Vectors that are NULL, zero, or
    hold NULL or non-finite components take no part, nor do rows without an id; of several vectors
    with one id the smallest counts. Only vectors with as many components are compared. Fewer
    than ``k`` candidates are all returned. Other columns are ignored.
    """
    index = build_index(_usable(vectors), k + 1, shard_rows)
    asked = materialize(_usable(queries), "queries")
    blocks = max(1, math.ceil(asked.count() / block))
    asked = asked.groupBy(F.size("v").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "v")).alias("asked"))
    work = asked.join(index.select("dims", "shard"), "dims").join(index, ["dims", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                values = np.frombuffer(row["vectors"].as_py()).reshape(-1, row["dims"].as_py())
                graph = np.frombuffer(row["graph"].as_py(), np.int32).reshape(-1, DEGREE + LINKS)
                point = np.frombuffer(row["points"].as_py(), np.int32)
                by_point = np.argsort(point, kind="stable")
                ends = np.cumsum(np.bincount(point))
                members = np.split(by_point, ends[:-1])
                ids, lengths = row["ids"].values, np.linalg.norm(values, axis=1)
                smallest = np.array([same[0] for same in ids.to_pylist()])
                own = np.array([q["vec_id"] for q in row["asked"].as_py()])
                wanted = _scaled(np.array([q["v"] for q in row["asked"].as_py()]))
                met = beam_search(_unit(values)[by_point[np.concatenate([[0], ends[:-1]])]], graph[1:], int(graph[0, 0]), _unit(wanted), width)
                query_ids, found, scores = [], [], []
                for query, vector, points in zip(own, wanted, met[:, :2 * k + 2]):
                    there = np.concatenate([members[p] for p in points if p >= 0])
                    score = np.einsum("vd,d->v", values[there], vector) / (np.linalg.norm(vector) * lengths[there])
                    best = np.lexsort((smallest[there], -score))[:k + 1]
                    query_ids.append(np.full(len(best), query))
                    found.append(there[best])
                    scores.append(score[best])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(query_ids)), ids.take(pa.array(np.concatenate(found))),
                                                  pa.array(np.concatenate(scores))], names=["query_id", "ids", "score"])

    found = work.repartition(F.col("shard"), F.col("block")).mapInArrow(search, "query_id long, ids array<bigint>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
