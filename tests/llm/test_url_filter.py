"""URL verdicts against hand-worked rules and a plain Markov model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloader.llm import url_filter
from starloader.llm.url_filter import CHARACTERS, END, START, Rule, best_cut, gram_weights, judge_urls, likelier_good, text_key

RULES = [Rule("com", "/", True), Rule("shop.com", "/en/", False), Rule("www.shop.com", "/en/", True), Rule("net", "/", False)]


def test_longest_rule_decides(spark):
    cases = [("http://a.com/x", "a.com", "/x", "com/", "allow"), ("https://SHOP.com/en/a?b#c", "shop.com", "/en/a", "shop.com/en/", "block"),
             ("https://m.shop.com/en/", "m.shop.com", "/en/", "shop.com/en/", "block"), ("https://shop.com/En/", "shop.com", "/En/", "com/", "allow"),
             ("https://a.www.shop.com/en/x", "a.www.shop.com", "/en/x", "www.shop.com/en/", "allow"),
             ("x://notshop.com/en/", "notshop.com", "/en/", "com/", "allow"), ("http://b.net/://c.com/", "b.net", "/://c.com/", "net/", "block"),
             ("http://a.com", "a.com", "", None, None), ("http://com?/x", "com", "", None, None), ("a.com/x", "", "", None, None),
             ("http://ÄB.org/é", "Äb.org", "/é", None, None), ("", "", "", None, None), (None, "", "", None, None)]
    pages = spark.createDataFrame([(i, c[0], "kept", 7) for i, c in enumerate(cases * 2)], "page_id long, url string, text string, rule int")
    got = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert len(got) == 2 * len(cases)
    for row, (_, host, path, rule, verdict) in zip(got, cases * 2):
        assert (row.host, row.path, row.rule, row.text) == (host, path, rule, "kept")
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_other_urls_go_by_what_they_resemble(spark):
    """Made-up URLs: those with rules are about plants or about casinos, and so are those without."""
    plants, bets = ["rose", "tulip", "fern", "moss", "oak", "birch"], ["casino", "poker", "jackpot", "bets", "slots", "bonus"]
    urls = [(f"http://{a}{b}.{end}/{a}-{i}", word is plants) for word in (plants, bets) for i, a in enumerate(word) for b in word
            for end in (("com", "org") if word is plants else ("net", "org"))]
    urls.append(("http://casino.org/" + "poker-" * 20_000, False))
    pages = spark.createDataFrame(urls, "url string, good boolean")
    judged = judge_urls(pages, RULES).where("rule IS NULL").collect()
    assert len(judged) == 73 and sum((r.verdict == "allow") == r.good for r in judged) >= 70


def test_every_known_url_is_learned_from(spark, monkeypatch):
    """Made-up URLs, more than 20,000 of each kind."""
    learned = []
    monkeypatch.setattr(url_filter, "gram_weights", lambda texts, order: learned.append(texts.count()) or gram_weights(texts, order))
    monkeypatch.setattr(url_filter, "best_cut", lambda scored: learned.append(scored.count()) or best_cut(scored))
    urls = spark.range(60_000).selectExpr("concat('http://a', id % 30000, if(id < 30000, '.com/', '.net/')) AS url")
    judge_urls(urls.unionByName(urls), RULES, order=1)
    assert sum(learned) == 60_000 and min(learned) > 10_000


@pytest.mark.parametrize("order", [1, 3])
def test_scores_are_those_of_a_plain_model(spark, monkeypatch, order):
    texts = [("abab", True), ("abba", True), ("aabc", False), ("", False), ("bcbc", False), ("ab", True), ("é😀é", True)]
    counts: dict = defaultdict(Counter)
    for text, good in texts:
        marked = START + text + END
        for i in range(len(marked)):
            for size in range(min(order, i + 1)):
                counts[marked[i - size:i], good][marked[i]] += 1

    def chance(context: str, char: str, good: bool) -> float:
        shorter = chance(context[1:], char, good) if context else 1 / CHARACTERS
        seen = {c: n for c, n in counts[context, good].items() if not context or n + counts[context, not good][c] > 1}
        return (seen.get(char, 0) + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    def score(text: str) -> float:
        marked = START + text + END
        return sum(math.log(chance(marked[max(0, i - order + 1):i], c, True) / chance(marked[max(0, i - order + 1):i], c, False))
                   for i, c in enumerate(marked)) / len(marked)

    asked = ["abab", "", "abcabc", "zzz", "ba" * 3000, "éa"]
    weights = gram_weights(spark.createDataFrame(texts, "text string, good boolean"), order)
    table = spark.createDataFrame([(t,) for t in asked + asked], "text string")
    got = {r.text: r.score for r in table.join(likelier_good(table, weights, order), text_key(table.text) == F.col("key")).collect()}
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", 0)
    shuffled = {r.key: r.score for r in likelier_good(table, weights, order).collect()}
    monkeypatch.undo()
    assert shuffled == {r.key: pytest.approx(r.score) for r in likelier_good(table, weights, order).collect()}
    shift = score("") - got[""]
    assert {t: pytest.approx(score(t) - shift) for t in asked} == got


def test_best_cut(spark):
    cut = lambda rows: best_cut(spark.createDataFrame(rows, "score double, good boolean"))
    assert cut([(0.0, False), (1.0, False), (2.0, True), (3.0, True)]) == 1.5
    assert cut([(0.0, True), (1.0, True)]) is None and cut([]) is None
    many = [(i / 8, i > 700 or i % 9 == 0) for i in range(1000)]  # in several ranges of scores
    n_good = sum(good for _, good in many)
    gains = [sum((not good) / (1000 - n_good) - good / n_good for _, good in many[:i]) for i in range(1000)]
    assert cut(many) == gains.index(max(gains)) / 8 - 1 / 16
