"""Language identification with a recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one forwards and one backwards, and a
softmax layer labels every position from both states. A document's probabilities are the average
over its positions. Texts are read in segments of ``SEGMENT`` bytes, many at a time; every byte
of every text is labelled. The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.sampling import sample_each, sample_texts, with_id_hash

SEGMENT = 64  # bytes that a state is carried over
WIDTH = 4096  # segments read side by side
HIDDEN = 8
UNKNOWN = "und"


def segments_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte codes (position, segment), the length of each segment, and the text it is from."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), counts)
    padded = b"".join([t.ljust(int(c) * SEGMENT, b"\0") for t, c in zip(texts, counts)])
    codes = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.ascontiguousarray(codes.T), np.minimum(SEGMENT, sizes[owner] - number * SEGMENT), owner


class Layer:
    """A gated recurrent layer; states are (unit, segment). Gate rows: update, reset, candidate."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)  # what each byte adds to the gates
        self.recur = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        h = self.hidden
        given, fed = np.take(self.inputs, codes, axis=1), self.recur @ state
        gates = np.tanh((given[:2 * h] + fed[:2 * h]) * np.float32(0.5))
        gates *= np.float32(0.5)
        gates += np.float32(0.5)  # the logistic function
        update, reset = gates[:h], gates[h:]
        candidate = np.tanh(given[2 * h:] + reset * fed[2 * h:])
        return candidate + update * (state - candidate), update, reset, candidate, fed[2 * h:]

    def run(self, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Each step's new state, what led to it, and the state before it."""
        state, steps = np.zeros((self.hidden, codes.shape[1]), np.float32), []
        for row in codes:
            new = self.step(row, state)
            steps.append((*new, state))
            state = new[0]
        return steps

    def gradients(self, codes: np.ndarray, steps: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``recur``, given those of each step's state: back through time."""
        h, recur = self.hidden, np.zeros_like(self.recur)
        carried, given = np.zeros_like(steps[0][0]), np.empty((3 * h, *codes.shape), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            _, update, reset, candidate, fed, before = steps[t]
            d = carried + wanted[t]
            d_candidate = d * (1 - update) * (1 - candidate * candidate)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * fed * reset * (1 - reset)
            given[:, t] = np.concatenate([d_update, d_reset, d_candidate])
            d_fed = np.concatenate([d_update, d_reset, d_candidate * reset])
            recur += d_fed @ before.T
            carried = d * update + self.recur.T @ d_fed
        flat = codes.ravel()
        inputs = np.stack([np.bincount(flat, g.ravel(), 256) for g in given]).astype(np.float32)
        return [inputs, recur]


@dataclass
class LanguageModel:
    """``languages`` in the order of the output; the two layers, and the output weights of each (language, unit)."""

    languages: list[str]
    layers: list[Layer]
    outputs: list[np.ndarray]
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probabilities (text, language), averaged over all its bytes; an empty text has zeros."""
        codes, lengths, owner = segments_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(owner), WIDTH):
            part, long = codes[:, a:a + WIDTH], lengths[a:a + WIDTH]
            there = (np.arange(SEGMENT)[:, None] < long).astype(np.float32)
            logits = np.empty((SEGMENT, len(self.languages), part.shape[1]), np.float32)
            for way, layer, output in zip((1, -1), self.layers, self.outputs):
                state = np.zeros((layer.hidden, part.shape[1]), np.float32)
                for t in range(SEGMENT)[::way]:
                    state = layer.step(part[t], state)[0]
                    if way == 1:
                        logits[t] = output @ state + self.bias
                    else:
                        state *= there[t]  # the padding after a text's end leaves no trace
                        logits[t] += output @ state
            odds = np.exp(logits, out=logits)
            pooled = np.einsum("tlb,tb->bl", odds, there / odds.sum(axis=1))
            np.add.at(total, owner[a:a + WIDTH], pooled)
        return total / np.maximum(1, [len(t) for t in texts])[:, None]


def fit(texts: list[bytes], labels: list[str], steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Train on random segments of ``texts``, every position labelled with its text's language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    layers = [Layer(rng, HIDDEN), Layer(rng, HIDDEN)]
    outputs = [rng.normal(0, 0.3, (len(languages), HIDDEN)).astype(np.float32) for _ in layers]
    model = LanguageModel(languages, layers, outputs, np.zeros((len(languages), 1), np.float32))
    codes, lengths, owner = segments_of(texts)
    truth = np.array([languages.index(x) for x in labels], np.int64)[owner]
    full = [np.flatnonzero((truth == k) & (lengths == SEGMENT)) for k in range(len(languages))]
    full = [rows if len(rows) else np.flatnonzero(truth == k) for k, rows in enumerate(full)]
    full = [rows for rows in full if len(rows)]
    if len(full) < 2:
        return model
    weights = [w for x in layers for w in (x.inputs, x.recur)] + outputs + [model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(rows, batch // len(full) + 1) for rows in full])
        part, wanted = codes[:, chosen], truth[chosen]
        runs = [layers[0].run(part), layers[1].run(part[::-1])]
        states = [np.stack([s[0] for s in runs[0]]), np.stack([s[0] for s in runs[1]])[::-1]]
        logits = outputs[0] @ states[0] + outputs[1] @ states[1] + model.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[:, wanted, np.arange(len(chosen))] -= 1
        error /= error.shape[0] * error.shape[2]
        back = [output.T @ error for output in outputs]
        found = layers[0].gradients(part, runs[0], back[0]) + layers[1].gradients(part[::-1], runs[1], back[1][::-1])
        found += [np.einsum("tlb,thb->lh", error, s) for s in states] + [error.sum(axis=(0, 2))[:, None]]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, found, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_language(docs: DataFrame, max_rows: int = 2000, max_chars: int = 1 << 23) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``docs``; rows without either are ignored.

    Every language is learned. The driver holds a bounded sample of whole texts: each language has an equal
    share of ``max_rows`` documents, at least one, and gets no further one once it has its share of ``max_chars``.
    """
    usable = with_id_hash(docs.where("lang IS NOT NULL AND text <> ''").select("doc_id", "text", "lang"))
    shares = max(1, docs.where("lang IS NOT NULL").select("lang").distinct().count())
    sizes = usable.select("lang", "id_hash", F.length("text").alias("n_chars"))
    chosen = sample_each(sizes, "lang", max(1, max_rows // shares), max_chars // shares)  # ids first, so that no text is moved in vain
    rows = sample_texts(usable.join(F.broadcast(chosen), ["lang", "id_hash"]), "lang")
    return fit([text.encode() for _, text in rows], [lang for lang, _ in rows])


def language_function(spark: SparkSession, model: LanguageModel, block: int = 1 << 22) -> Callable[[Column], Column]:
    """A function from a text column to ``lang`` and ``score`` (0 to 1) of each whole text.

    Texts that are NULL or have no letter are ``und`` with score 0, as is every text if the model
    knows no language. A worker reads about ``block`` bytes at a time, or one text if it is longer.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        model, out, held, size = shared.value, [], [], 0
        for i, text in enumerate(texts, 1):
            held.append(text.as_py() or b"")
            size += len(held[-1])
            if size >= block or i == len(texts):
                for row in model.probabilities(held):
                    best = int(row.argmax()) if len(row) else None
                    out.append({"lang": UNKNOWN if best is None else model.languages[best], "score": 0.0 if best is None else min(1.0, float(row[best]))})
                held, size = [], 0
        return pa.array(out, kind)

    def language(text: Column) -> Column:
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(text.rlike(r"\p{L}"), identify(text.cast("binary"))).otherwise(nothing)

    return language
