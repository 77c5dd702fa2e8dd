"""Encoding texts word by word, so that a task works out each word once however often it occurs."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import numpy as np

ENTRY_CHARS = 60  # what a kept word costs besides its own characters

_worker: dict = {}


def once_per_worker(key, make: Callable):
    """``make()``, kept under ``key`` for every later task of this Python worker."""
    if key not in _worker:
        _worker[key] = make()
    return _worker[key]


def read_model(path: str | None, name: str) -> tuple[bytes, str]:
    """The tokenizer file at ``path`` (default: ``name`` in ``TOKENIZER_DIR``) and a digest that identifies it.

    The caller broadcasts the bytes, so only the driver needs the file; such files have a few MB.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        data = f.read()
    return data, hashlib.sha256(data).hexdigest()


class WordTable:
    """What ``encode`` gives for each word met so far.

    ``seed`` holds words known from the start. The others are kept until their characters
    exceed ``budget``; then all of them are forgotten, and worked out again when met.
    """

    def __init__(self, encode: Callable[[list[str]], list], seed: dict | None = None, budget: int = 50_000_000):
        self.encode, self.seed, self.budget = encode, seed or {}, budget
        self.known, self.spent = dict(self.seed), 0

    def look_up(self, words: list[str]) -> list:
        """The value of each of ``words``, in order."""
        found = list(map(self.known.get, words))
        gaps = [i for i, value in enumerate(found) if value is None]
        if gaps:
            new = list(dict.fromkeys([words[i] for i in gaps]))
            values = dict(zip(new, self.encode(new), strict=True))
            for i in gaps:
                found[i] = values[words[i]]
            if self.spent > self.budget:
                self.known, self.spent = dict(self.seed), 0
            self.known.update(values)
            self.spent += sum(map(len, new)) + ENTRY_CHARS * len(new)
        return found


def split_words(text: str) -> list[str]:
    """``text`` cut at spaces, tabs and line ends; a word-level tokenizer never joins across them."""
    for c in "\n\t\r":
        if c in text:
            text = text.replace(c, " ")
    return text.split(" ")


class WordEncoder:
    """The token ids of single words, from the contents of a ``tokenizers`` JSON file.

    The tokenizer must drop white space. Most words are ASCII letters with punctuation behind
    them. Where the tokenizer lower-cases such words and cuts them only before the punctuation,
    they go straight to its merges, which takes a third of the time.
    """

    PLAIN = re.compile(r"([A-Za-z]+)([.,;:!?*&%$#|]*)")

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.merge = self.library.model.tokenize
        self.ends = {"": b""}
        probes = ["The", "WORDS,", "end.***", "x|"]
        self.direct = [self._merged(*self.PLAIN.fullmatch(w).groups()) for w in probes] == self._encoded(probes)

    def _merged(self, letters: str, end: str) -> bytes:
        if end not in self.ends:
            self.ends[end] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(end)])
        return b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters.lower())]) + self.ends[end]

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Encoded as one text, which is much faster than one by one; the ids are dealt out by where their characters lie."""
        encoded = self.library.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        at = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(ids))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        cuts = [0, *np.searchsorted(at, ends).tolist()]
        data = ids.tobytes()
        return [data[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        plain = [self.PLAIN.fullmatch(w) if self.direct and len(w) < 100 else None for w in words]
        others = iter(self._encoded([w for w, m in zip(words, plain) if m is None]))
        return [self._merged(*m.groups()) if m else next(others) for m in plain]
