"""Counting the tokens of texts where they lie, without moving a single word between tasks.

Two tables give a word's number of tokens. The first is broadcast: the words for which the
vocabulary has an entry of their own, the frequent ones of the text it was learned from.
Its size is bounded by the vocabulary. The second is each Python worker's cache of the other
words it has met, filled by the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloader.llm.words import WordEncoder, WordTable, once_per_worker, read_model, split_words

WORD_END = "</w>"


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Number of tokens of every word that is a vocabulary entry, in lower case and with a capital."""
    encoder = WordEncoder(model)
    entries = [w[:-len(WORD_END)] for w in encoder.library.get_vocab() if w.endswith(WORD_END)]
    words = sorted({w for e in entries if e.isascii() and e.isalpha() for w in (e, e.capitalize())})
    return dict(zip(words, (len(ids) // 4 for ids in encoder.encode(words)))) | {"": 0}


def token_counter(spark: SparkSession, tokenizer: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens (long).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose pre-tokens never hold white
    space. Special strings inside texts count as the library takes them by default; nothing is
    added, truncated or padded. NULL and empty texts have 0 tokens.
    """
    data, key = read_model(tokenizer, "word_bpe_49k.json")
    model, frequent = spark.sparkContext.broadcast(data), spark.sparkContext.broadcast(frequent_lengths(data))

    def make() -> WordTable:
        encoder = WordEncoder(model.value)
        return WordTable(lambda words: [len(ids) // 4 for ids in encoder.encode(words)], frequent.value)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table = once_per_worker(("lengths", key), make)
        return pa.array((sum(table.look_up(split_words(t.as_py() or ""))) for t in texts), pa.int64())

    return count
