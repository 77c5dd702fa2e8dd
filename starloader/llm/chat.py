"""Formatting conversations for training, with Spark expressions only.

A formatted conversation is a row of blocks ``<|turn|>role<|text|>message<|end|>``. Turns of one
role that follow each other share a block, with ``<|next|>`` between their messages. In roles
and messages ``\\`` is written ``\\\\`` and ``<|`` is written ``<\\|``, so a control string is
never part of a text and every text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once even where the body repeats it or uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _blocks(turns: Column) -> Column:
    """Sorted turns cut where the role changes: an array of arrays."""
    count = F.size(turns)
    starts = F.filter(F.sequence(F.lit(0), count - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    return let(starts, lambda s: F.transform(s, lambda a, k: F.slice(turns, a + 1, F.coalesce(F.get(s, k + 1), count) - a)))


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of each conversation in ``turns(conv_id, turn, role, text)``.

    ``segments`` is the formatted text cut where the loss mask changes: ``loss`` is true for the
    messages of role ``learn`` and false for control strings and other roles. Joined, the segments
    are ``formatted``. Rows go by ``turn``, those that tie by role and text; NULL turns come
    first; NULL roles and texts are empty; repeated rows are turns of their own. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.collect_list("t").alias("turns"))
    no, between = F.lit(False), F.lit(NEXT)

    def block(b: Column) -> Column:
        role = F.get(b, F.lit(0))["role"]
        said = F.transform(b, lambda t, i: F.array(_segment(F.when(i > 0, between).otherwise(F.lit("")), no),
                                                   _segment(escape(t["text"]), t["role"] == learn)))
        head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
        return F.concat(F.array(_segment(head, no)), F.flatten(said), F.array(_segment(F.lit(END), no)))

    segments = let(F.array_sort("turns"), lambda t: F.flatten(F.transform(_blocks(t), block)))
    segments = F.filter(segments, lambda s: s["text"] != "")
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        return let(F.split(block, F.lit("<\\|text\\|>"), 2), lambda p: F.transform(
            F.split(F.replace(F.get(p, F.lit(1)), F.lit(END), F.lit("")), F.lit("<\\|next\\|>")),
            lambda text: F.struct(unescape(F.get(p, F.lit(0))).alias("role"), unescape(text).alias("text"))))

    blocks = F.split(formatted, F.lit("<\\|turn\\|>"))
    return F.flatten(F.transform(let(blocks, lambda b: F.slice(b, F.lit(2), F.greatest(F.size(b) - 1, F.lit(0)))), turns))


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, as the messages had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
