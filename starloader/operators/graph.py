"""Graph algorithms as iterated DataFrame joins and aggregations.

They iterate until nothing changes, materializing the state in shared
storage every round so lineage stays one round deep and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.session import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every linked node.

    Alternates two steps until the edges stop changing: every node links its larger
    neighbours to the smallest node it sees, then its smaller neighbours and itself. Each
    round shortens chains by a constant factor at least, so rounds grow with the logarithm
    of the longest chain, and the number of edges never grows. Links holding NULL are ignored;
    a node linked only to itself is its own component.
    """
    links = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    links = materialize(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "cc-links")
    loops = links.where("u = v")
    state, mark = links.where("u > v"), None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        seen = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(seen, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        state = materialize(small.select("e.u", "e.v").where("u > v").distinct(), "cc-links")
        now = state.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = state.select(F.col("v").alias("u"), "v").unionByName(loops).distinct()
    alone = roots.join(state.select("u"), "u", "left_anti")
    return state.unionByName(alone).select(F.col("u").alias("node"), F.col("v").alias("component"))


def bipartite_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) links.

    Returns one row per left node with ``component``, the smallest left id connected to it
    through any chain of shared right nodes. Each left node links to the smallest one that
    shares a right node with it, so a hub adds one link per neighbour, never one per pair.
    """
    rows = links.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    first = rows.groupBy(right).agg(F.min(left).alias("_first"))
    return connected_components(rows.join(first, right), left, "_first").withColumnRenamed("node", left)


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_rounds: int = 200) -> DataFrame:
    """PageRank over ``nodes(node)`` and weighted ``edges(src, dst, weight)``.

    p(v) = (1-d)/N + d * (Σ_{u→v} p(u)·w(u,v)/out(u) + Σ_{dangling u} p(u)/N); ranks sum to 1.
    Iterates until the L1 change is below ``tol``, and raises if ``max_rounds`` do not reach it.
    """
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = materialize(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_w")),
                        "pr-edges")
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = materialize(nodes.select("node").join(has_out, "node", "left").select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), F.lit(1.0 / n).alias("rank")), "pr-ranks")
    for _ in range(max_rounds):
        dangling = ranks.where(~F.col("_has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("_w")).alias("_in"))
        nxt = ranks.join(flow, "node", "left").select(
            "node", "_has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))).alias("rank"),
            F.col("rank").alias("_old"))
        nxt = materialize(nxt, "pr-ranks")
        delta = nxt.select(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = nxt.drop("_old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still changed by {delta} after {max_rounds} rounds")
