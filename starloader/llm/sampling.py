"""Bounded samples of labelled documents in which no label is missing, however rare it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_id_hash(docs: DataFrame) -> DataFrame:
    """``docs`` with ``id_hash``, which is never NULL."""
    return docs.withColumn("id_hash", F.xxhash64("doc_id"))


def sample_each(docs: DataFrame, label: str, places: int, max_chars: int) -> DataFrame:
    """``label`` and ``id_hash`` of up to ``places`` documents of each label, given their ``n_chars``.

    The hash deals a label's documents out to its places, and the smallest in each place is taken.
    So every label has at least one, and no task needs to sort all documents of a label. Once those
    taken for a label have ``max_chars`` characters, no more are.
    """
    place = F.pmod("id_hash", F.lit(places)).alias("place")
    chosen = docs.groupBy(label, place).agg(F.min_by("n_chars", "id_hash").alias("n_chars"), F.min("id_hash").alias("id_hash"))
    before = Window.partitionBy(label).orderBy("id_hash").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.coalesce(F.sum("n_chars").over(before), F.lit(0))
    return chosen.withColumn("so_far", so_far).where(F.col("so_far") < max_chars).select(label, "id_hash")


def sample_texts(docs: DataFrame, label: str) -> list[tuple]:
    """Each sampled document's label and whole text; one text for each id."""
    return sorted((r[label], r.text) for r in docs.groupBy(label, "id_hash").agg(F.min("text").alias("text")).collect())
