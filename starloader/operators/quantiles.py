"""Exact quantiles per group without sorting a group's rows.

Rows are first counted per (group, value), which combines before the shuffle however many rows a
group has. Running sums over the distinct values then give every rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per ``group``: ``n`` and, for each name → p, the smallest value v with at least p·n values ≤ v.

    NULL values are ignored. Groups with no values are absent; NULL is a group too.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    up_to = Window.partitionBy(group).orderBy(value)
    ranked = counts.select(group, value, "_rows", F.sum("_rows").over(up_to).alias("_upto"),
                           F.sum("_rows").over(Window.partitionBy(group)).alias("_n"))
    # Rank of each quantile: ceil(p * n), at least 1.
    ranks = {name: F.greatest(F.ceil(F.col("_n") * F.lit(p) - F.lit(1e-9)), F.lit(1)) for name, p in probs.items()}
    return ranked.groupBy(group).agg(F.sum("_rows").alias("n"), *[
        F.min(F.when(F.col("_upto") >= rank, F.col(value))).alias(name) for name, rank in ranks.items()])
