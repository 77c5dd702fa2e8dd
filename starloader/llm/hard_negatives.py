"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products. A cell of the score table is the product of two matrices
of whole numbers: each is reduced modulo a few small primes, so that 32-bit floating-point products
are exact, and the score is put together again from its remainders (Chinese remaindering).

Anchors are few and rows are many, yet both grow. So anchors are dealt into teams and rows into
parts, and each task takes one of each. It returns only the best rows of its part for each anchor,
and a window picks the first of all parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.session import materialize

LIMIT = 1 << 54  # inner products are smaller
EXACT = 1 << 24  # 32-bit floating-point numbers hold every whole number up to this one
WIDTH = 1024  # components multiplied at once
LARGEST = 2 * math.isqrt(EXACT // WIDTH) - 1  # the remainders of greater primes could add up to more than EXACT
PRIMES = [p for p in range(LARGEST, 100, -1) if all(p % d for d in range(2, 17))]


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, from about ``-prime / 2`` to ``prime / 2``."""
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for matrices of whole numbers whose inner products are below ``LIMIT``."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if modulus > 2 * bound:
            break
        sums = np.zeros_like(total)
        for start in range(0, a.shape[1], WIDTH):
            stop = start + WIDTH
            sums += (_remainders(a[:, start:stop], prime) @ _remainders(b[:, start:stop], prime).T).astype(np.int64)
        # The multiple of the modulus that gives the total the right remainder for this prime too.
        sums -= total
        sums *= pow(modulus, -1, prime)
        sums %= prime
        total += sums * modulus
        modulus *= prime
    return np.where(total > modulus // 2, total - modulus, total)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` greatest scores that are allowed; of equal ones the first places."""
    at = np.flatnonzero(allowed)
    return at[np.argsort(-scores[at], kind="stable")[:count]]


def _score(rows: DataFrame, anchors: DataFrame, pick: Callable, names: list[str], part_rows: int, team_anchors: int) -> DataFrame:
    """The rows (all long, with ``names``) that ``pick`` returns for each anchor and each part of the rows.

    ``pick`` gets the anchor's row, the ids of a part in ascending order, their scores, and which of them have the anchor's label.
    """
    parts, teams = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, part_rows), (anchors, team_anchors)))

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int):
        place, everywhere = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"), F.sequence(F.lit(0), F.lit(copies - 1))
        return df.withColumn(own, place).withColumn(other, F.explode(everywhere)).groupBy(F.size("v"), "part", "team")

    def cell(part: pa.Table, team: pa.Table) -> pa.Table:
        found = []
        if part.num_rows and team.num_rows:
            part = part.sort_by("vec_id")
            ids, labels = part["vec_id"].to_numpy(), np.array(part["label"].to_pylist())
            values, wanted = (pc.list_flatten(t["v"]).to_numpy().astype(np.int64).reshape(t.num_rows, -1) for t in (part, team))
            asked = team.drop_columns("v").to_pylist()
            for start in range(0, len(asked), 256):
                some = slice(start, start + 256)
                for anchor, scores in zip(asked[some], exact_products(wanted[some], values)):
                    found += pick(anchor, ids, scores, labels == anchor["label"])
        return pa.table([pa.array(column, pa.int64()) for column in list(zip(*found)) or [[]] * len(names)], names)

    rows, anchors = dealt(rows, "part", parts, "team", teams), dealt(anchors, "team", teams, "part", parts)
    return rows.cogroup(anchors).applyInArrow(cell, ", ".join(f"{name} long" for name in names))


def _ranked(found: DataFrame, per: list[str], best: str, then: str, count: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.col(best).desc(), then)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                   scale: int = 256, part_rows: int = 8192, team_anchors: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly less.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition that selects some of its rows.
    A component x counts as floor(``scale`` * x), and a score is the inner product with the anchor. Higher scores come first,
    then smaller ids. An anchor's positives are its first other rows with its label, as many as there are up to ``positives``.
    The negatives of a positive are the first ``negatives`` rows with other labels whose scores are from ``band[0]`` to ``band[1]``
    percent of its own, numbered by ``rank``. Anchors and positives without any are left out.

    Rows take no part if their id, label or vector is NULL, if a component is NULL or not finite, or if a component is so large
    that scores could reach 2**54. Of several rows with one id the smallest counts. Only vectors with
    as many components are compared. Other columns are ignored.
    """
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))))
    fits = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.size(x) * F.pow(F.abs(c) * scale + 1, F.lit(2)) < LIMIT))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits).select(
        "vec_id", anchors.alias("anchor"), F.struct(F.col("label").cast("string").alias("label"), whole.cast("array<int>").alias("v")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select(
        "vec_id", "row.*", "anchor"), "whole-vectors")
    asked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def best_alike(anchor: dict, ids: np.ndarray, scores: np.ndarray, alike: np.ndarray) -> list[tuple]:
        own = anchor["vec_id"]
        return [(own, ids[i], scores[i]) for i in _first(scores, alike & (ids != own), positives)]

    near = _score(rows, asked, best_alike, ["anchor_id", "positive_id", "score"], part_rows, team_anchors)
    near = _ranked(near, ["anchor_id"], "score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def best_unlike(anchor: dict, ids: np.ndarray, scores: np.ndarray, alike: np.ndarray) -> list[tuple]:
        found, hundredfold = [], 100 * scores
        for positive in anchor["positives"]:
            least, most = (percent * positive["score"] for percent in band)
            near_enough = _first(scores, ~alike & (hundredfold >= least) & (hundredfold <= most), negatives)
            found += [(anchor["vec_id"], positive["positive_id"], ids[i], positive["score"], scores[i]) for i in near_enough]
        return found

    asked = materialize(asked.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _score(rows, asked, best_unlike, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
                   part_rows, team_anchors)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
