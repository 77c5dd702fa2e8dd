"""Packing documents into sequences of a fixed number of tokens.

Two steps: ``token_pieces`` turns each document into pieces of at most a sequence's length;
``pack`` puts pieces of any origin into sequences. Packing is bounded-space online best-fit:
a fixed number of sequences are open, each piece goes to the one it leaves the least room in,
and when a new one is needed the fullest closes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.words import WordEncoder, WordTable, once_per_worker, read_model, split_words
from starloader.session import materialize

PIECES = "array<struct<piece:int,start:bigint,ids:binary>>"


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                 separator: int = 0) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` of each document's pieces.

    A document is its token ids followed by ``separator``. It is cut only if it has more than
    ``capacity`` ids, into full pieces and a last one that may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers; ``start`` counts the document's ids before the piece.
    NULL and empty texts give one piece with the separator alone; repeated rows are documents
    of their own. Other columns of ``docs`` are ignored.
    """
    data, key = read_model(tokenizer, "word_bpe_49k.json")
    model = spark.sparkContext.broadcast(data)
    end, step = separator.to_bytes(4, "little"), 4 * capacity

    def make() -> WordTable:
        return WordTable(WordEncoder(model.value).encode, {"": b""}, budget=40_000_000)

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # Arrow keeps what the last batch freed, beside the table of words
        table = once_per_worker(("ids", key), make)
        out = []
        for text in texts:
            ids = b"".join([*table.look_up(split_words(text.as_py() or "")), end])
            out.append([{"piece": k, "start": k * capacity, "ids": ids[a:a + step]}
                        for k, a in enumerate(range(0, len(ids), step))])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary())])))

    cutted = docs.select("doc_id", F.explode(cut("text")).alias("p"))
    return cutted.select("doc_id", "p.piece", "p.start", (F.octet_length("p.ids") / 4).cast("long").alias("length"), "p.ids")


class OpenSequences:
    """Open sequences by free space: bit ``n`` of ``free`` is set while one has room for exactly ``n`` more."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.by_free = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        number = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free &= ~(1 << room)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, counted from 0, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            room, number = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - room


def pack(pieces: DataFrame, capacity: int = 2048, open_sequences: int = 1024, task_tokens: int = 1 << 26) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are kept, and columns
    named like the two new ones are replaced. A sequence is filled from offset 0 without gaps.
    Each task packs about ``task_tokens`` tokens, so the sequences left part-filled at its end are
    few against those it fills. Pieces are dealt out evenly and read in an order that depends only
    on their contents, so a task that runs again gives the same answer. An empty table stays empty.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    total = pieces.select(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(total / task_tokens))
    order = F.xxhash64(*pieces.columns)
    dealt = pieces.repartition(tasks).sortWithinPartitions(order, *pieces.columns)

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins, base = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in lengths:
            placed = [bins.place(n) for n in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([base + n for n, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=["sequence_id", "offset"])

    # Only the lengths go to Python; the other columns, such as the ids, wait in the JVM.
    placed = dealt.select(F.struct(*pieces.columns).alias("piece"), place.asNondeterministic()("length").alias("place"))
    return placed.select("piece.*", "place.*")
