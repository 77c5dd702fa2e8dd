"""Keep one row per key, and find repeated rows.

``keep_latest`` is an aggregate (``max`` over a struct), not a window: Spark combines
repeats map-side before the shuffle, and the row chosen does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: greatest ``order`` columns, then the other columns in order.

    Struct comparison puts NULL lowest, so among rows equal on ``order`` the one with the
    greatest remaining columns (NULL lowest) wins. Output columns keep ``df``'s order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct full row (NULL equal to NULL) occurring more than once, with its count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def row_mark(columns: list[str]) -> Column:
    """128 bits that stand for a row's values. NULLs count, so moving a value to another column changes them."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))


def key_violations(df: DataFrame, key: str, scope: list[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row within ``scope``.

    ``occurrences`` counts the rows; ``distinct_rows`` counts distinct full rows among
    them, so 1 means the key repeats only through exact copies. Rows are told apart by 128-bit marks, so
    long texts are not shuffled. The first aggregation groups by the mark, so a hot key is combined before it reaches one task.
    """
    rows = df.select(*scope, key, row_mark(df.columns).alias("_mark")).groupBy(*scope, key, "_mark").agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(*scope, key).agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col(key).isNull() | (F.col("occurrences") > 1))
