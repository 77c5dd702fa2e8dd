"""Exact duplicates through an index of live digests.

A text is known by the SHA-256 of itself without white space. The digests are dealt over tasks,
and each task keeps those that are live in a cuckoo filter: short marks in buckets of four, every
digest at home in one of two buckets. A mark that fits is verified against the whole digest kept
beside it. Digests can be inserted and deleted, and a filter that has no room left is built anew,
twice as large, from the digests it keeps.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.session import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLOTS, DIGEST, MOVES = 4, 32, 200


class CuckooIndex:
    """Digests with a count each; a digest whose count falls to zero is gone."""

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.marks = array("H", bytes(2 * SLOTS * buckets))  # 0: free
        self.keys = bytearray(DIGEST * SLOTS * buckets)
        self.counts = array("q", bytes(8 * SLOTS * buckets))

    def _mark(self, key: bytes) -> int:
        return int.from_bytes(key[:2], "big") or 1

    def _home(self, key: bytes) -> int:
        return int.from_bytes(key[2:10], "big") % self.buckets

    def _other(self, bucket: int, mark: int) -> int:
        """The second bucket of a mark that has ``bucket`` as one of its two."""
        return bucket ^ ((mark * 0x5BD1E995) % self.buckets)  # the number of buckets is a power of two

    def _find(self, key: bytes) -> int | None:
        mark, bucket = self._mark(key), self._home(key)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                if self.marks[slot] == mark and self.keys[DIGEST * slot:DIGEST * slot + DIGEST] == key:
                    return slot
        return None

    def _put(self, slot: int, mark: int, key: bytes, count: int) -> None:
        self.marks[slot], self.counts[slot] = mark, count
        self.keys[DIGEST * slot:DIGEST * slot + DIGEST] = key

    def _place(self, key: bytes, count: int) -> tuple[bytes, int] | None:
        """Give ``key`` a slot, moving others to their second bucket; what is left without a slot, if any."""
        mark, bucket = self._mark(key), self._home(key)
        for move in range(MOVES):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                    if not self.marks[slot]:
                        self._put(slot, mark, key, count)
                        return None
            bucket = self._other(bucket, mark)
            slot = SLOTS * bucket + move % SLOTS
            out = bytes(self.keys[DIGEST * slot:DIGEST * slot + DIGEST]), self.counts[slot]
            self._put(slot, mark, key, count)
            (key, count), mark = out, self._mark(out[0])
        return key, count

    def add(self, key: bytes, count: int) -> None:
        """Add ``count`` to a digest's live rows; a negative one deletes. Deleting more than there are leaves none."""
        slot = self._find(key)
        if slot is not None:
            self.counts[slot] += count
            if self.counts[slot] <= 0:
                self.marks[slot] = 0
                self.size -= 1
        elif count > 0:
            self.size += 1
            left = self._place(key, count)
            if left:
                kept = [*self, left]
                while left:
                    self._clear(2 * self.buckets)
                    left = any(self._place(*entry) for entry in kept)
                self.size = len(kept)

    def __iter__(self) -> Iterator[tuple[bytes, int]]:
        for slot, mark in enumerate(self.marks):
            if mark:
                yield bytes(self.keys[DIGEST * slot:DIGEST * slot + DIGEST]), self.counts[slot]


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the UTF-8 text without any space, tab, line end, vertical tab or form feed; NULL is empty."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array((hashlib.sha256((t.as_py() or b"").translate(None, WHITE_SPACE)).digest() for t in texts), pa.binary())

    return digest(text.cast("binary"))


def live_digests(changes: DataFrame, live: DataFrame | None = None, task_rows: int = 1 << 20) -> DataFrame:
    """The live ``digest`` values and their number of rows ``n`` after ``changes`` to those in ``live``.

    ``changes`` has ``digest`` and ``n``, the rows added or, below zero, deleted; a digest may come
    any number of times. Its additions are applied before its deletions. A task holds about
    ``task_rows`` rows of input at most, in some 50 bytes each.
    """
    rows = changes.select("digest", "n")
    if live is not None:
        rows = live.select("digest", "n").unionByName(rows)
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / task_rows))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = CuckooIndex()
        for batch in batches:
            for key, n in zip(batch.column("digest").to_pylist(), batch.column("n").to_pylist()):
                held.add(key, n)
        entries = list(held)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in entries], pa.binary()), pa.array([n for _, n in entries], pa.int64())],
                                         names=["digest", "n"])

    return rows.repartition(tasks, "digest").sortWithinPartitions(F.col("n") < 0).mapInArrow(index, "digest binary, n long")


def exact_duplicates(docs: DataFrame, blocks: int = 32) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are without white space. Of equal texts the one with the most code
    points stays, then the one with the smallest ``doc_id`` (NULL before others); of rows that
    repeat both, one. NULL texts are empty. A text's rows are summed in ``blocks`` parts before
    they reach the index, so many copies are few rows there.
    """
    marked = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    rows = materialize(marked.groupBy("doc_id", "digest", "chars").agg(F.count(F.lit(1)).alias("copies")), "digests")
    parts = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")).agg(F.sum("copies").alias("n"))
    repeated = live_digests(parts).where("n > 1")
    # Grouped before the join: each task then sends one row of a text, however many copies it has.
    best = rows.groupBy("digest").agg(F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id")).alias("best")).join(repeated, "digest")
    found = rows.join(best, "digest", "left")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    stays = F.col("n").isNull() | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("chars") == -F.col("best.chars")))
    return found.select("doc_id", "digest", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"), stays.alias("stays"),
                        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("stays") & (F.col("copy") == 1)).alias("kept"))
