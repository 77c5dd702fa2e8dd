"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

A fingerprint is 64 bits, each the majority over the hashes of a text's word shingles. Two
texts link when their fingerprints differ in at most ``radius`` bits; a group is whatever
links connect.

Links are found exactly. Each of 2^(radius+1)-1 tables compares the fingerprints on the bits of
its own mask. The masks come from a linear code, so that for any ``radius`` positions one mask
holds none of them: every pair within the radius is equal in some table. Within a table only a
spanning forest of the links is kept. A table's group of more than ``dense`` fingerprints is
linked another way, linear in its size: two fingerprints within the radius share a point at
most half of it from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.operators.graph import connected_components
from starloader.session import materialize

BITS, SEED = 64, 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The SimHash of a text's words: a bit is set if it is in more than half of the shingles' hashes."""
    text, sizes = b" ".join(words), [len(w) + 1 for w in words]
    starts = list(accumulate(sizes, initial=0))
    ends = starts[shingle:] or starts[-1:]
    digests = b"".join([xxhash.xxh64_digest(text[a:b - 1], SEED) for a, b in zip(starts, ends)])
    ones, total = np.zeros(BITS, np.int64), len(digests) // 8
    for at in range(0, len(digests), 8 * 65535):
        hashes = np.frombuffer(digests[at:at + 8 * 65535], np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of each text, as a long.

    Words are what white space (space, tab to carriage return) separates, with A-Z in lower
    case; a text of fewer than ``shingle`` words is one shingle. NULL and wordless texts have
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def mark(texts: pa.Array) -> pa.Array:
        words = ((t.as_py() or b"").lower().split() for t in texts)
        return pa.array((fingerprint(w, shingle) if w else 0 for w in words), pa.int64())

    return mark(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1)-1 masks of 64 bits such that any ``radius`` bit positions are all outside one of them.

    Position ``i`` has a code of radius+1 bits; mask ``v`` holds the positions whose code has odd
    parity with ``v``. Any ``radius`` codes leave some ``v`` with which all have even parity.
    """
    codes = range(1, 2 ** (radius + 1))
    code = [codes[i % len(codes)] for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (code[i] & v).bit_count() % 2) for v in codes]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits; counted unsigned, as numpy counts a negative number's bits without its sign."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(marks: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links within ``radius`` that connect whatever all such links among ``marks`` connect."""
    queue: list = []
    while marks.size:
        if not queue:
            queue, marks = [marks[0]], marks[1:]
        at = queue.pop()
        near = _apart(marks, at) <= radius
        if near.any():
            yield at, marks[near]
            queue.extend(marks[near])
            marks = marks[~near]


def _links_in_groups(radius: int, dense: int):
    """Reads rows sorted by (tbl, part); gives links (a, b), and (a, NULL) for the members of dense groups."""

    def batch(a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)  # the last group so far, which the next batch may go on with
        crowded = None  # key of a dense group whose members are passed on as they come
        for rows in _then_none(batches):
            if rows is not None:
                new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in rows.columns])
                if crowded is not None:
                    same = int(((new[:, 0] == crowded[0]) & (new[:, 1] == crowded[1])).sum())
                    yield batch(new[:same, 2], pa.nulls(same, pa.int64()))
                    if same == len(new):
                        continue
                    new, crowded = new[same:], None
                held = np.concatenate([held, new])
            if not len(held):
                continue
            cuts = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(held)]])
            last = 0 if rows is None else 1  # groups to hold back
            marks, sizes = held[:, 2], ends - starts
            done = slice(0, len(starts) - last)
            pairs = starts[done][sizes[done] == 2]
            near = _apart(marks[pairs], marks[pairs + 1]) <= radius
            yield batch(marks[pairs][near], pa.array(marks[pairs + 1][near], pa.int64()))
            for a, b in zip(starts[done][sizes[done] > 2], ends[done][sizes[done] > 2]):
                if b - a > dense:
                    yield batch(marks[a:b], pa.nulls(b - a, pa.int64()))
                    continue
                for at, others in spanning_links(marks[a:b], radius):
                    yield batch(np.full(len(others), at), pa.array(others, pa.int64()))
            held = held[starts[-1]:] if last else held[:0]
            if len(held) > dense:
                crowded = tuple(held[0, :2])
                yield batch(held[:, 2], pa.nulls(len(held), pa.int64()))
                held = held[:0]

    return link


def _then_none(batches):
    yield from batches
    yield None


def near_links(marks: DataFrame, radius: int = 4, dense: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``mark`` as all links within ``radius`` do.

    ``radius`` is an even number of bits. Not every link is returned, only enough to connect.
    """
    if radius % 2 or not 0 <= radius < 16:
        raise ValueError("radius must be an even number of bits below 16")
    tables = F.array(*[F.struct(F.lit(i).cast("long").alias("tbl"), F.col("mark").bitwiseAND(_signed(m)).alias("part"))
                       for i, m in enumerate(covering_masks(radius))])
    rows = marks.select(F.explode(tables).alias("t"), "mark").select("t.tbl", "t.part", "mark")
    found = materialize(rows.repartition("tbl", "part").sortWithinPartitions("tbl", "part", "mark").mapInArrow(
        _links_in_groups(radius, dense), "a long, b long"), "links")
    crowd = found.where("b IS NULL").select("a").distinct()
    flips = [_signed(sum(1 << i for i in at)) for n in range(radius // 2 + 1) for at in combinations(range(BITS), n)]
    points = crowd.select("a", F.explode(F.transform(F.lit(flips).cast("array<long>"), lambda f: f.bitwiseXOR(F.col("a")))).alias("point"))
    chained = points.select("a", F.lag("a").over(Window.partitionBy("point").orderBy("a")).alias("b"))
    return found.where("b IS NOT NULL").unionByName(chained.where("b IS NOT NULL"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, dense: int = 4096) -> DataFrame:
    """``doc_id``, ``mark`` (the fingerprint) and ``component_id``, the smallest ``doc_id`` of the document's group.

    One row for each row of ``docs``, repeated rows and NULL ids included (NULL is never the
    smallest unless a group has no other id). Texts are handled as ``simhash`` says. Copies share
    a fingerprint, so however many there are, they take part in the search as one row.
    """
    marked = materialize(docs.select("doc_id", simhash(F.col("text"), shingle).alias("mark")), "marks")
    first = materialize(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "marks")
    groups = connected_components(near_links(first, radius, dense), "a", "b")
    named = first.join(groups.withColumnRenamed("node", "mark"), "mark", "left").withColumn(
        "component", F.coalesce("component", "mark"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("mark", "component_id"), "mark").select(
        "doc_id", "mark", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that repeat this id stay together; rows with a NULL ``doc_id`` stay only if their group has no id.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")
