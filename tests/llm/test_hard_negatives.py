"""Hard negatives against plain loops over all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloader.llm.hard_negatives import LIMIT, exact_products, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("size, dims", [(3, 5), (200, 64), (1 << 20, 64), (1 << 21, 2500), (1 << 26, 3)])
def test_products_are_exact(size, dims):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (7, dims)), rng.integers(-size, size + 1, (9, dims))
    a[0], b[0], b[1] = size, size, -size
    if dims * size * size < LIMIT:
        assert (exact_products(a, b) == np.array([[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a])).all()


def expected(rows: list, anchors: set) -> set:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in anchors & set(usable):
        label, v = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != anchor and len(w) == len(v))
        for positive_score, positive, _ in [s for s in scored if s[2] == label][:5]:
            good = [s for s in scored if s[2] != label and 50 * -positive_score <= 100 * -s[0] <= 95 * -positive_score]
            out |= {(anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(good[:3], 1)}
    return out


def test_negatives_of_odd_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=8)], int(rng.integers(3)), "r") for i in range(300)]
    rows += [(i, rows[0][1], i % 3, "r") for i in range(300, 420)]  # many copies of one vector
    rows += [(500, None, 1, "r"), (501, [math.nan] * 8, 1, "r"), (502, [math.inf] * 8, 0, "r"), (503, rows[1][1], None, "r"),
             (504, [0.0] * 8, 1, "r"), (505, [1.0, 2.0], 1, "r"), (506, [1.0, 1.5], 2, "r"), (507, [1.0, 1.8], 1, "r"), (508, [None] * 8, 1, "r")]
    asked = {i for i in range(0, 600, 6)}
    table = spark.createDataFrame(rows, SCHEMA)
    for part_rows, team_anchors in ((8192, 8192), (100, 30)):
        got = hard_negatives(table, F.col("vec_id") % 6 == 0, part_rows=part_rows, team_anchors=team_anchors)
        assert {tuple(r) for r in got.collect()} == expected(rows, asked)
    assert hard_negatives(table.unionByName(table), F.col("vec_id") == 12).count() == len(expected(rows, {12}))
    assert hard_negatives(table.limit(0), F.col("vec_id") == 12).count() == 0
