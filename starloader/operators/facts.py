"""Insert-only fact loads: unseen rows, dimension key lookups and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unseen(staged: DataFrame, key: str, last: int) -> DataFrame:
    """Staged rows that the fact lacks: those whose surrogate key is new, so after ``last``, the last one given out before.

    A row whose natural key the fact holds was staged with the fact's own key.
    """
    return staged.where(F.col(key) > last)


def lookup(
    rows: DataFrame, table: DataFrame, on: str, take: str, alias: str | None = None, how: str = "left",
    table_key: str | None = None,
) -> DataFrame:
    """Add ``table.take`` to ``rows`` by ``rows.on == table.table_key`` (one match at most).

    ``how="inner"`` drops rows without a match; ``"left"`` gives NULL instead.
    """
    key = table_key or on
    right = table.select(F.col(key).alias("_lk"), F.col(take).alias(alias or take))
    joined = rows.join(right, rows[on] == right["_lk"], how)
    return joined.drop("_lk")


def orphaned(rows: DataFrame, table: DataFrame, on: str, table_key: str | None = None) -> DataFrame:
    """Rows with no match in ``table`` (e.g. facts whose customer has no current version)."""
    key = table_key or on
    keys = table.select(F.col(key).alias(on)).where(F.col(on).isNotNull())
    return rows.join(keys, on, "left_anti")
