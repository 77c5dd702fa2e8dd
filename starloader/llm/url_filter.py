"""Allowing and blocking URLs, by rules where one fits and else by two character models.

One model is learned from URLs that the rules allow and one from those that they block. Both are
smoothed Markov models of variable order: the chance of a character after its context is mixed with its
chance after shorter contexts, and contexts met only once are left out. A URL is allowed if the
difference of its mean log-likelihoods is above a cut-off that tells held-out URLs apart best.

The log-likelihood of a text then is a sum over all short strings in it, each with a weight of its
own. So scoring is one join with the table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.llm.line_dedup import lower_ascii
from starloader.session import materialize

START, END = "\x02", "\x03"
CHARACTERS = 1 << 16  # an unseen character has this many equals
BROADCAST_GRAMS = 1 << 20  # a greater table of weights is shuffled


@dataclass(frozen=True)
class Rule:
    """What to do with URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


def url_host(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else an empty text."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What is between the host and the next ``?`` or ``#``; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits, as a struct of its ``size``, ``text`` and whether to ``allow``; else NULL."""
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("text"), F.lit(r.allow).alias("allow"))) for r in rules]
    return F.array_max(F.array(*fitting).cast("array<struct<size:int,text:string,allow:boolean>>"))


def _starts(texts: DataFrame, order: int) -> DataFrame:
    """``texts`` with a row for each character of ``text`` and its end marks: ``start``, the ``order`` characters from there on."""
    marked = F.concat(F.lit(START), "text", F.lit(END))
    from_each = f"(?s)(?![\\uDC00-\\uDFFF])(?=(.{{1,{order}}}))"  # but not from the second half of a surrogate pair
    return texts.withColumn("start", F.explode(F.regexp_extract_all(marked, F.lit(from_each), 1)))


def _grams(starts: DataFrame) -> DataFrame:
    """``starts`` with a row for each ``gram``: every string that ``start`` begins with."""
    sizes = starts.withColumn("_size", F.explode(F.sequence(F.lit(1), F.length("start"))))
    return sizes.withColumn("gram", F.left("start", F.col("_size"))).drop("_size")


def gram_weights(texts: DataFrame, order: int = 5) -> DataFrame:
    """What each ``gram`` in a text adds to how much likelier the text is ``good`` than not: its ``weight``.

    ``texts`` has ``text`` and the boolean ``good``.
    """
    sides = ("good", "bad")
    counts = _grams(_starts(texts, order)).groupBy("gram").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = materialize(counts.where((F.col("good") + F.col("bad") > 1) | (F.length("gram") == 1)), "gram-counts")
    shorter, weights = None, []
    for size in range(1, order + 1):
        after = Window.partitionBy("context")
        rows = counts.where(F.length("gram") == size).withColumn("context", F.left("gram", F.lit(size - 1)))
        if shorter is None:
            rows = rows.withColumns({f"{side}_shorter": F.lit(1 / CHARACTERS) for side in sides})
        else:
            rows = rows.withColumn("ending", F.substring("gram", 2, size)).join(shorter, "ending")
        for side in sides:
            # The more different characters follow a context, the more a new one is to be expected.
            seen, kinds = F.sum(side).over(after), F.count_if(F.col(side) > 0).over(after)
            chance = (F.col(side) + kinds * F.col(f"{side}_shorter")) / (seen + kinds)
            rows = rows.withColumns({f"{side}_chance": F.when(seen > 0, chance).otherwise(F.col(f"{side}_shorter")),
                                     f"{side}_new": F.when(seen > 0, kinds / (seen + kinds)).otherwise(1.0)})
        ratio = {what: F.log(F.col(f"good_{what}") / F.col(f"bad_{what}")) for what in ("chance", "shorter", "new")}
        rows = materialize(rows.select("gram", "context", *[f"{side}_chance" for side in sides], ratio["new"].alias("new"),
                                       (ratio["chance"] - ratio["shorter"] - ratio["new"]).alias("weight")), "gram-chances")
        shorter = rows.select(F.col("gram").alias("ending"), *[F.col(f"{side}_chance").alias(f"{side}_shorter") for side in sides])
        weights += [rows.select("gram", "weight"), rows.select("context", "new").distinct().toDF("gram", "weight")]
    return materialize(reduce(DataFrame.unionByName, weights).groupBy("gram").agg(F.sum("weight").alias("weight")), "gram-weights")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that no row has to carry it."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def likelier_good(texts: DataFrame, weights: DataFrame, order: int = 5) -> DataFrame:
    """The ``score`` of each distinct ``text``, under its ``key``: the mean difference of the log-likelihoods of its characters.

    All scores lack the same constant.
    """
    distinct = texts.select(text_key(F.col("text")).alias("key"), "text").dropDuplicates(["key"])
    starts = _starts(distinct.withColumn("chars", F.length("text") + 2), order).select("key", "chars", "start")
    if weights.count() <= BROADCAST_GRAMS:
        found = _grams(starts).join(F.broadcast(weights), "gram", "left")
    else:  # each different start is weighed once, so only one row for each character is shuffled
        weighed = _grams(starts.select("start").distinct()).join(weights, "gram").groupBy("start").agg(F.sum("weight").alias("weight"))
        found = starts.join(weighed, "start", "left")
    return found.groupBy("key", "chars").agg(F.sum("weight").alias("sum")).select(
        "key", (F.coalesce("sum", F.lit(0.0)) / F.col("chars")).alias("score"))


def best_cut(scored: DataFrame) -> float | None:
    """The score that tells ``good`` texts from others best; None if there are none of one kind."""
    steps = scored.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    # Ranges of scores are summed up side by side, each from where the ranges before it end.
    steps = materialize(steps.repartitionByRange("score").withColumn("range", F.spark_partition_id()), "score-steps")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below, sides = Window.partitionBy("range").orderBy("score"), ("good", "bad")
    ranges = steps.groupBy("range").agg(F.max("score").alias("last"), *[F.sum(side).alias(side) for side in sides]).select(
        "range", F.max("last").over(earlier).alias("last"),
        *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in sides],
        *[F.sum(side).over(Window.partitionBy()).alias(f"{side}_all") for side in sides])
    steps = steps.join(F.broadcast(ranges), "range")
    share = {side: F.try_divide(F.col(f"{side}_before") + F.sum(side).over(below) - F.col(side), F.col(f"{side}_all")) for side in sides}
    middle = (F.col("score") + F.coalesce(F.lag("score").over(below), "last")) / 2
    best = steps.select("score", middle.alias("cut"), (share["bad"] - share["good"]).alias("gain")).orderBy(
        F.col("gain").desc_nulls_last(), "score").first()
    return None if best is None or best.gain is None else best.score if best.cut is None else best.cut


def judge_urls(pages: DataFrame, rules: list[Rule], order: int = 5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each ``url``.

    The longest of the rules that fit decides, and ``rule`` names it. Where none does, the character models decide. They
    learn from all different URLs with a rule, a quarter of which are held out for the cut-off; without URLs of both kinds to
    learn from, all others are allowed. A NULL url counts as empty. Columns so named are replaced, all others kept.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule = longest_rule(F.col("_u.host"), F.col("_u.path"), rules)
    text = F.regexp_replace(F.coalesce("url", F.lit("")), "(?s)^.*?://", "")
    marked = pages.withColumn("_u", F.struct(host.alias("host"), path.alias("path"), text.alias("text"))).withColumn("_rule", rule)

    known = marked.where("_rule IS NOT NULL").select(F.col("_rule.allow").alias("good"), "_u.text").distinct()
    known = materialize(known.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(4)) == 0), "known-urls")
    weights = gram_weights(known.where("NOT held_out"), order)
    held_out = known.where("held_out")
    cut = best_cut(likelier_good(held_out, weights, order).join(held_out.withColumn("key", text_key(F.col("text"))), "key"))

    others = marked.where("_rule IS NULL").select("_u.text")
    scores = likelier_good(others, weights, order).select(F.struct("key", "score").alias("_score"))
    joined = marked.join(scores, F.when(F.col("_rule").isNull(), text_key(F.col("_u.text"))) == F.col("_score.key"), "left")
    allow = F.coalesce("_rule.allow", F.col("_score.score") >= cut if cut is not None else F.lit(True))
    added = {"host": F.col("_u.host"), "path": F.col("_u.path"), "rule": F.col("_rule.text"),
             "verdict": F.when(allow, "allow").otherwise("block")}
    return joined.select(*[c for c in pages.columns if c not in added], *[c.alias(name) for name, c in added.items()])
