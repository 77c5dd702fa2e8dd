"""SentencePiece encoding through a table of prefixes, and decoding.

In byte-pair encoding, the encoding of a text determines one last token for each of its
prefixes. The table of these last tokens can be filled from left to right: of the vocabulary
entries that end at a position (found by one pass of an Aho-Corasick automaton), the right one
follows a prefix whose own last token is compatible with it, that is, the two stay as they are
when only their joint text is encoded. Reading the table backwards gives the ids. The time is
linear in the text however the merges fall.

No entry of the vocabulary holds a space after another character, so the encoding of a text is
that of its words, each with the spaces before it. A worker encodes each word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloader.llm.words import WordTable, once_per_worker, read_model

SPACE = "▁"  # how the vocabulary writes a space


class PrefixEncoder:
    """Encodes words with a SentencePiece BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        sp = self.library
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        own = [i for i in range(len(self.pieces)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", self.pieces[i]) for i in own):
            raise ValueError("an entry of this vocabulary spans words or lines")
        self.length = [len(p) for p in self.pieces]
        self.byte = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in own:
            self.automaton.add_word(self.pieces[i], i)
        self.automaton.make_automaton()
        self.decimal = [str(i) for i in range(len(self.pieces))]
        self.compatible: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the joint text of two tokens, encoded alone, gives these two tokens."""
        # The line end keeps the text apart from the space that the library puts before it.
        return self.library.encode(f"\n{self.pieces[left]}{self.pieces[right]}")[2:] == [left, right]

    def encode_words(self, words: list[str]) -> list[str]:
        """The ids of each word in decimal, joined by spaces. The words come without the first space before them."""
        if len(self.compatible) > 1_000_000:
            self.compatible.clear()
        # One pass over all words: no entry of the vocabulary holds a line end, so none crosses from word to word.
        text = "".join([f"\n{SPACE}{word}" for word in words])
        # The last token of each prefix; None where a character is in no token, which merges with nothing.
        last: list[int | None] = [None] * len(text)
        known, length, count = self.compatible, self.length, len(self.pieces)
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                left = last[end - length[piece]]
                if left is not None:
                    pair = left * count + piece
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self._stay_apart(left, piece)
                    if not fits:
                        continue
                last[end] = piece
        out, end = [], len(text) - 1
        for word in reversed(words):
            start, ids = end - len(word) - 1, []
            while end > start:
                piece = last[end]
                if piece is None:
                    ids.extend([self.byte[b] for b in reversed(text[end].encode())])
                    end -= 1
                else:
                    ids.append(piece)
                    end -= length[piece]
            out.append(" ".join([self.decimal[i] for i in reversed(ids)]))
            end -= 1
        return out[::-1]


def split_spaced(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it except the first (the text itself starts with one)."""
    if "  " not in text and SPACE not in text and text[-1] != " " and text[0] != " ":
        return text.split(" ")
    return [m[1:] for m in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]


def id_array(ids: str) -> np.ndarray:
    """Ids from their decimal form."""
    return np.fromstring(ids, dtype=np.int32, sep=" ")


class PieceCoder:
    """Encodes and decodes whole texts exactly as the library does, with an end id and no start id."""

    def __init__(self, model: bytes):
        self.encoder = PrefixEncoder(model)
        self.library = self.encoder.library
        self.words = WordTable(self.encoder.encode_words, budget=80_000_000)

    def encode(self, text: str | None) -> str:
        """The ids of ``text`` in decimal, joined by spaces. NULL and empty texts have the end id alone."""
        found = self.words.look_up(split_spaced(text)) if text else []
        return " ".join([*found, str(self.library.eos_id())])

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def worker_coder(spark: SparkSession, model: str | None = None) -> Callable[[], PieceCoder]:
    """A function that gives a task the ``PieceCoder`` of its worker.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that changes nothing in
    a text but puts a space before it.
    """
    data, key = read_model(model, "piece_bpe_32k.model")
    shared = spark.sparkContext.broadcast(data)
    return lambda: once_per_worker(("pieces", key), lambda: PieceCoder(shared.value))


def piece_functions(spark: SparkSession, model: str | None = None) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two column functions: text to its ids (array of int), and ids to their text."""
    coder = worker_coder(spark, model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((id_array(coder().encode(t.as_py())) for t in texts), pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array((coder().decode(i.as_py() or []) for i in ids), pa.string())

    return encode, decode
