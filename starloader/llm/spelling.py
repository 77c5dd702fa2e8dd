"""Grouping words with their spelling variants, through k-d trees over letter counts.

One edit changes a word's letter counts by one letter more, one letter less, or both. A k-d tree
splits the words by how often a letter occurs in them, so a search for words one edit away only
enters the boxes that one such change can lead to. Small boxes are compared whole: first the
letter counts, then, for the few that fit, the order of the letters.

The same tree works twice. One over a sample of the words deals them out to tasks, and each task
builds its own over the words dealt to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm.line_dedup import lower_ascii
from starloader.session import materialize

MIN_CHARS = 7  # shorter words have too many others near them
KINDS = 64  # letters are told apart by their code point modulo this; letters that fall together only make boxes larger
LENGTH = KINDS  # the column after the counts
NONE, NEVER = -1, -2  # in place of a letter: none has changed yet, and none may
# What a search looks for: how much longer than the word, and whether it may have one letter more and one less.
ITSELF, AS_LONG, LONGER = (0, NEVER, NEVER), (0, NONE, NONE), (1, NONE, NEVER)
NEAR = "word string, n_near long, best struct<n:bigint,form:string>"


class Words:
    """Words as code points, one after the other, with their letter counts and lengths."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        cells = np.repeat(np.arange(len(words)) * (KINDS + 1), self.lengths) + self.codes % KINDS
        self.counts = np.bincount(cells, minlength=len(words) * (KINDS + 1)).reshape(-1, KINDS + 1).astype(np.int32)
        self.counts[:, LENGTH] = self.lengths

    def letters(self, rows: np.ndarray, length: int) -> np.ndarray:
        """The code points of words that are all of one length."""
        return self.codes[self.starts[rows][:, None] + np.arange(length)]


class LetterTree:
    """Boxes of letter counts. Each split sends words with up to ``most`` of a ``letter`` one way, the others the other way."""

    def __init__(self, counts: np.ndarray, box: int):
        """Split ``counts`` until at most ``box`` rows are left in each box, or rows that are all alike."""
        self.letter, self.most, self.next = [], [], []
        self.boxes: list[np.ndarray] = []
        self.top = self._build(counts, np.arange(len(counts)), box)

    def _build(self, counts: np.ndarray, rows: np.ndarray, box: int) -> int:
        """The number of a split, or that of a box as -1, -2, ..."""
        split = self._split(counts[rows[:: max(1, len(rows) // 1024)]]) if len(rows) > box else None
        if split is None:
            self.boxes.append(rows)
            return -len(self.boxes)
        letter, most = split
        few = counts[rows, letter] <= most
        at = len(self.letter)
        self.letter.append(letter)
        self.most.append(most)
        self.next.append((0, 0))
        self.next[at] = self._build(counts, rows[few], box), self._build(counts, rows[~few], box)
        return at

    @staticmethod
    def _split(sample: np.ndarray) -> tuple[int, int] | None:
        """The letter and count that halve the rows best; None if all are alike."""
        middle = np.sort(sample, axis=0)[len(sample) // 2]
        best = None
        for below in (0, 1):  # the middle count itself goes with the greater or with the smaller ones
            few = (sample <= middle - 1 + below).mean(axis=0)
            balance = np.minimum(few, 1 - few)
            letter = int(balance.argmax())
            if balance[letter] > 0 and (best is None or balance[letter] > best[0]):
                best = balance[letter], letter, int(middle[letter]) - 1 + below
        return best and best[1:]

    def search(self, counts: np.ndarray, wanted: tuple[int, int, int]) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the rows of ``counts`` that have what is ``wanted`` in it, if it is anywhere.

        Of two words as long as each other, only the search for one finds the box of the other: the letter
        that the found word has more comes after the one that it has less, or falls together with it.
        """
        longer, more, less = wanted
        rows = np.arange(len(counts))
        todo = [(self.top, rows, np.full(len(rows), more), np.full(len(rows), less))]
        while todo:
            at, rows, more, less = todo.pop()  # more, less: the letter that has changed on the way here
            if not len(rows):
                continue
            if at < 0:
                yield -at - 1, rows
                continue
            letter, most = self.letter[at], self.most[at]
            here = counts[rows, letter] + (longer if letter == LENGTH else (more == letter).astype(int) - (less == letter))
            few = here <= most
            gains = loses = False
            if letter != LENGTH:
                gains = (here == most) & (more == NONE) & (letter > less)
                loses = (here == most + 1) & (less == NONE) & ((more == NONE) | (letter < more))
            sides = (few | loses, more, np.where(loses, letter, less)), (~few | gains, np.where(gains, letter, more), less)
            for side, (go, gained, lost) in zip(self.next[at], sides):
                todo.append((side, rows[go], gained[go], lost[go]))


def _is_one_edit(asked: Words, a: np.ndarray, held: Words, b: np.ndarray, longer: int) -> np.ndarray:
    """Whether each word ``b`` is word ``a`` with one letter inserted or replaced; of two words as long, for one order only."""
    right = np.zeros(len(a), bool)
    lengths = asked.lengths[a]
    for length in np.unique(lengths):
        pairs = np.flatnonzero(lengths == length)
        for part in np.array_split(pairs, len(pairs) * int(length) // (1 << 22) + 1):
            one, other = asked.letters(a[part], length), held.letters(b[part], length + longer)
            differ = one != other[:, :length]
            first = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
            if longer:
                after = one != other[:, 1:]
                end = np.where(after.any(axis=1), length - after[:, ::-1].argmax(axis=1), 0)
                right[part] = end <= first
            else:
                at = np.arange(len(part)), np.minimum(first, length - 1)
                lost, gained = one[at], other[at]
                after = (gained % KINDS > lost % KINDS) | ((gained % KINDS == lost % KINDS) & (gained > lost))
                right[part] = (differ.sum(axis=1) == 1) & after
    return right


def _pairs(tree: LetterTree, held: Words, asked: Words, wanted: tuple[int, int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of near words, from ``asked`` and from ``held``, which ``tree`` was built from."""
    longer = wanted[0]
    points, queries = (w.counts[:, :KINDS].astype(np.float32) for w in (held, asked))
    norms, sizes = (np.einsum("wk,wk->w", v, v) for v in (points, queries))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for box, rows in tree.search(asked.counts, wanted):
        inside = tree.boxes[box]
        for part in np.array_split(rows, len(rows) * len(inside) // (1 << 22) + 1):
            # The squared distance of the counts is at most 2 where one letter more and one less tell them apart.
            apart = sizes[part][:, None] + norms[inside] - 2 * (queries[part] @ points[inside].T)
            a, b = np.nonzero(apart <= 2 - longer)
            a, b = part[a], inside[b]
            fits = held.lengths[b] == asked.lengths[a] + longer
            found.append((a[fits], b[fits]))
            waiting += len(found[-1][0])
            if waiting > 1 << 20:
                a, b = (np.concatenate(side) for side in zip(*found))
                right = _is_one_edit(asked, a, held, b, longer)
                yield a[right], b[right]
                found, waiting = [], 0
    if found:
        a, b = (np.concatenate(side) for side in zip(*found))
        right = _is_one_edit(asked, a, held, b, longer)
        yield a[right], b[right]


def _best(words: pa.Array, n: np.ndarray, own: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each word with near ones, how many, and the most frequent of these."""
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], own))
    own, first, count = np.unique(own[order], return_index=True, return_counts=True)
    best = other[order][first]
    forms = pa.StructArray.from_arrays([pa.array(-n[best]), words.take(pa.array(best))], ["n", "form"])
    return pa.RecordBatch.from_arrays([words.take(pa.array(own)), pa.array(count), forms], ["word", "n_near", "best"])


def near_words(words: DataFrame, task_words: int = 1 << 16, box: int = 64, sample: int = 1 << 17) -> DataFrame:
    """For each ``word`` with near ones: their number ``n_near``, and ``best``, minus the ``n`` of the most frequent with its ``form``.

    ``words`` has distinct words with their frequency ``n``. A task holds about ``task_words`` of them. The tree that
    deals them out is built on the driver from about ``sample`` words, however many there are.
    """
    total = words.count()
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < F.lit(int(min(1.0, sample / max(total, 1)) * (1 << 20))))
    known = Words(pa.array([r.word for r in some.select("word").collect()], pa.string()))
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / task_words))
    tree = LetterTree(known.counts, max(1, len(known.lengths) // tasks))
    # Words with equal letter counts cannot be split by these. A box with too many of them becomes several parts.
    share = np.array([len(rows) for rows in tree.boxes]) * total / max(len(known.lengths), 1)
    parts = np.ceil(share / (2 * task_words)).astype(int).clip(1)
    first_part = np.cumsum(parts) - parts
    tree.boxes = []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 13):
                some = batch.slice(start, 1 << 13)
                counts = Words(some.column("word")).counts
                for number, wanted in enumerate((ITSELF, AS_LONG, LONGER)):
                    for at, rows in tree.search(counts, wanted):
                        for part in range(parts[at]):
                            mine = rows[part::parts[at]] if wanted == ITSELF else rows
                            yield pa.RecordBatch.from_arrays([
                                pa.array(np.full(len(mine), first_part[at] + part)), pa.array(np.full(len(mine), number)),
                                *some.select(["word", "n"]).take(pa.array(mine)).columns], ["place", "wanted", "word", "n"])

    def compare(table: pa.Table) -> pa.Table:
        own = table.filter(pc.equal(table["wanted"], 0)).combine_chunks()
        near = [pa.RecordBatch.from_pylist([], arrow_schema)]
        if own.num_rows:
            held = Words(own["word"].combine_chunks())
            local = LetterTree(held.counts, box)
            for number, wanted in ((1, AS_LONG), (2, LONGER)):
                asking = table.filter(pc.equal(table["wanted"], number))
                for start in range(0, asking.num_rows, task_words):
                    both = pa.concat_tables([own, asking.slice(start, task_words)]).combine_chunks()
                    words, n = both["word"].combine_chunks(), both["n"].to_numpy()
                    for a, b in _pairs(local, held, Words(words[own.num_rows:]), wanted):
                        a = a + own.num_rows
                        near.append(_best(words, n, np.concatenate([a, b]), np.concatenate([b, a])).cast(arrow_schema))
        return pa.Table.from_batches(near)

    arrow_schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.struct([("n", pa.int64()), ("form", pa.string())]))])
    dealt = words.select("word", "n").mapInArrow(deal, "place long, wanted long, word string, n long")
    found = dealt.groupBy("place").applyInArrow(compare, NEAR)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def letter_runs(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """The whole runs of at least ``min_chars`` Latin letters in a text, with A-Z in lower case: an array, empty for NULL."""
    runs = F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_chars},}}")
    return F.regexp_extract_all(F.coalesce(lower_ascii(text), F.lit("")), runs, 0)


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each distinct word with the more frequent word that it is a variant of.

    ``words`` has a ``word`` in each row; NULL ones and other columns are ignored. Words with fewer than ``min_chars`` code
    points or ``min_count`` occurrences take no part. Near words differ by exactly one inserted, deleted
    or replaced code point. A word's ``form`` is the most frequent of its near words (ties: the first in
    code-point order) if that is at least ``ratio`` (2 or more) times as frequent, else NULL. ``root`` is the last word
    that the forms lead to. ``n``, ``n_near`` and ``form_n`` are occurrences, number of near words, and the form's
    occurrences.
    """
    known = words.where(F.length("word") >= max(min_chars, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = materialize(known.where(F.col("n") >= min_count), "words")
    near = near_words(known)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(known.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "near-words")

    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps that a link spans; a form is more frequent, so there are no circles
        ahead = links.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        longer = materialize(links.join(ahead, F.col("root") == F.col("_word"), "left"), "roots")
        links = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.where("_next IS NOT NULL").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
