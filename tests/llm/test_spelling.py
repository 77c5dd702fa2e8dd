"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloader.llm.spelling import AS_LONG, ITSELF, LONGER, LetterTree, Words, letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, words: list[str | None]) -> dict:
    rows = spelling_variants(spark.createDataFrame([(w, "x") for w in words], "word string, n string")).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_forms_of_made_up_words(spark):
    rng = np.random.default_rng(5)
    stems = ["".join(rng.choice(list("aeinrstáé😀"), rng.integers(7, 11))) for _ in range(12)]
    words: list[str | None] = []
    for stem in stems:
        words += [stem] * int(rng.integers(2, 400))
        for _ in range(60):  # made-up misspellings, some of them of others
            at, letter = int(rng.integers(len(stem))), str(rng.choice(list("aeiná")))
            variant = [stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]][int(rng.integers(3))]
            words += [variant] * int(rng.integers(1, 30))
            stem = variant if rng.random() < 0.2 and len(variant) > 6 else stem
    words += ["a" * 3000] * 30 + ["a" * 2999] * 2 + [None, "", "short", "once only"]
    assert found(spark, words) == expected([w for w in words if w])
    assert found(spark, []) == {}


def test_chains_of_forms_lead_to_the_last(spark):
    words = ["abcdefg"] * 2 + ["abcdefgh"] * 20 + ["abcdefghi"] * 200 + ["abcdefghij"] * 2000
    assert found(spark, words) == expected(words)
    assert found(spark, words)["abcdefg"][1] == "abcdefghij"


def test_many_words_of_the_same_letters_are_split(spark):
    rng = np.random.default_rng(2)
    words = sorted({"".join(rng.permutation(list("aabbccdd"))) for _ in range(400)} | {"aabbccde", "aabbccd"})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = {r.word: (r.n_near, -r.best.n) for r in near_words(table, task_words=50, box=4).collect()}
    near = {w: [i for i, v in enumerate(words) if one_edit(v, w)] for w in words}
    assert got == {w: (len(v), max(v)) for w, v in near.items() if v}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abcá", min_size=1, max_size=6), min_size=2, max_size=40, unique=True))
def test_searches_reach_every_near_word(words):
    """The box of each near word is searched from exactly one of the two words."""
    counts = Words(pa.array(words)).counts
    tree = LetterTree(counts, 2)
    reached = {wanted: {(int(r), int(w)) for box, rows in tree.search(counts, wanted) for r in rows for w in tree.boxes[box]}
               for wanted in (ITSELF, AS_LONG, LONGER)}
    for i, a in enumerate(words):
        assert (i, i) in reached[ITSELF]
        for j, b in enumerate(words):
            if one_edit(a, b) and len(a) == len(b):
                assert (i, j) in reached[AS_LONG] or (j, i) in reached[AS_LONG]
            elif one_edit(a, b) and len(b) > len(a):
                assert (i, j) in reached[LONGER]


def test_letter_runs(spark):
    texts = [None, "", "Überall ÉTÉ-Straßen, O'Neill x", "ABCDEFG1abcdefgh"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs(F.col("text")).alias("runs")).collect()
    assert [r.runs for r in got] == [[], [], ["Überall", "straßen"], ["abcdefg", "abcdefgh"]]
