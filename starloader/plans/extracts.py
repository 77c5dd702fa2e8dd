"""Shared views of the source extracts: the latest row per entity, distinct payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloader.operators.dedupe import keep_latest
from starloader.sources.tables import read_table


def _latest(df: DataFrame, keys: list[str], order: list[str], columns: tuple[str, ...]) -> DataFrame:
    """``keep_latest`` over only the columns a job needs, so the scan reads only those.

    Ties on ``order`` are identical rows in these tables, so leaving other columns out of
    the tie-break does not change the row chosen.
    """
    if columns:
        df = df.select(*dict.fromkeys([*keys, *order, *columns]))
    return keep_latest(df, keys, order)


def rentals_latest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per rental_id: its row of greatest last_update (later extract on a tie)."""
    return _latest(read_table(spark, folder, "rental"), ["rental_id"], ["last_update", "extract_ts"], columns)


def payments_distinct(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per payment_id (deliveries of a payment are identical; else the latest wins)."""
    return _latest(read_table(spark, folder, "payment"), ["payment_id"], ["last_update", "extract_ts"], columns)


def films_latest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per film_id: greatest last_update within the latest extract holding the film."""
    return _latest(read_table(spark, folder, "film"), ["film_id"], ["extract_ts", "last_update"], columns)


def customers_latest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per customer_id: greatest last_update within the latest extract holding it."""
    return _latest(read_table(spark, folder, "patron"), ["customer_id"], ["extract_ts", "last_update"], columns)


def inventory_unique(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per inventory_id, so lookups through a copy never fan out."""
    return _latest(read_table(spark, folder, "inventory"), ["inventory_id"], ["last_update"], columns)


def snapshot_rows(df: DataFrame, nk: str) -> DataFrame:
    """One kept row per (natural key, extract_ts): greatest last_update, then other columns."""
    return keep_latest(df, [nk, "extract_ts"], ["last_update"])
