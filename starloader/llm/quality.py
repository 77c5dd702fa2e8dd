"""Text quality from subword embeddings, trained on labelled documents.

A document's words, pairs of neighbouring words and character n-grams each have a learned
vector, found by hashing. The document is the average of its vectors, and a softmax layer turns
that into a probability. Training is mini-batch gradient descent in numpy. As the model is linear
in the vectors, scoring first reduces each vector to the score it adds, and then only sums these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.sampling import sample_each, sample_texts, with_id_hash

GRAMS = (2, 3, 4)
TABLE_BITS = 18
MIX = 0x9E3779B97F4A7C15
REPEAT = 1  # stands for a word that is the same as the one before it
BLOCK_CHARS = 1 << 20


def _slots(values: np.ndarray) -> np.ndarray:
    """Rows of the vector table for 64-bit hashes."""
    return ((values * np.uint64(MIX)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def word_features(chars: np.ndarray) -> np.ndarray:
    """Table rows of the words and word pairs of one text, given as code points."""
    space = np.concatenate([[True], chars <= 32, [True]])
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return np.zeros(0, np.int32)
    chars, ends, starts = chars[starts[0]:], ends - starts[0], starts - starts[0]
    mixed = (chars.astype(np.uint64) + np.uint64(7)) * np.uint64(MIX)
    mixed ^= mixed >> np.uint64(29)
    # A word's hash is the sum over its characters, each mixed with its place in the word.
    place = np.arange(len(chars)) - np.repeat(starts, np.diff(starts, append=len(chars)))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed * (2 * place + 1).astype(np.uint64), dtype=np.uint64)])
    words = total[ends] - total[starts]
    pairs = np.where(words[1:] == words[:-1], np.uint64(REPEAT), words[1:] * np.uint64(31) + words[:-1] + np.uint64(5))
    return _slots(np.concatenate([words, pairs]))


def gram_features(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Table rows of the character n-grams of one text, for each n."""
    chars = chars.astype(np.uint32)
    rolled = chars
    for n in range(2, max(GRAMS) + 1):
        if len(chars) < n:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in GRAMS:
            yield ((rolled * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - TABLE_BITS)).astype(np.int32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def document_rows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a text and the weight of each; words and n-grams weigh half each."""
    chars = code_points(text)
    words, grams = word_features(chars), [*gram_features(chars)]
    grams = np.concatenate(grams) if grams else np.zeros(0, np.int32)
    rows, weights = [], []
    for part in (words, grams):
        if len(part):
            own, counts = np.unique(part, return_counts=True)
            rows.append(own)
            weights.append(counts / (2 * len(part)))
    return (np.concatenate(rows), np.concatenate(weights)) if rows else (np.zeros(0, np.int32), np.zeros(0))


@dataclass
class QualityModel:
    """``scores``: what each table row adds to the log-odds of good quality; ``bias``: those of an empty text."""

    scores: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good."""
        chars = code_points(text or "")
        odds = self.bias
        words = word_features(chars)
        if len(words):
            odds += float(self.scores[words].mean()) / 2
        total, count = 0.0, 0
        for a in range(0, max(1, len(chars)), BLOCK_CHARS):
            # A block has the n-grams that start in it; the longest end a few characters later.
            for rows in gram_features(chars[a:a + BLOCK_CHARS + max(GRAMS) - 1]):
                rows = rows[:BLOCK_CHARS]
                total, count = total + float(self.scores[rows].sum(dtype=np.float64)), count + len(rows)
        if count:
            odds += total / count / 2
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def fit(texts: list[str], labels: list[int], share: float | None = None, dim: int = 16, steps: int = 300, batch: int = 64,
        rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Learn from texts with label 1 (good) or 0. Without both labels every text gets the share of good ones.

    ``share`` is that of the documents which the texts were drawn from, if theirs differs.
    """
    share = share or (sum(labels) + 1) / (len(labels) + 2)
    size = 1 << TABLE_BITS
    prior = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(size, np.float32), prior)
    rng = np.random.default_rng(seed)
    docs, truth = [document_rows(t) for t in texts], np.array(labels)
    vectors = rng.normal(0, 0.1, (size, dim)).astype(np.float32)
    out, bias = rng.normal(0, 0.3, (dim, 2)).astype(np.float32), np.array([0, prior], np.float32)
    balance = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    order = np.concatenate([rng.permutation(len(docs)) for _ in range(1 + steps * batch // len(docs))])
    for number in range(steps):
        step, part = rate * (1 - number / steps), order[number * batch:(number + 1) * batch]
        rows = np.concatenate([docs[i][0] for i in part])
        weights = np.concatenate([docs[i][1] for i in part]).astype(np.float32)
        owner = np.repeat(np.arange(len(part)), [len(docs[i][0]) for i in part])
        own, back = np.unique(rows, return_inverse=True)
        mix = np.zeros((len(part), len(own)), np.float32)
        np.add.at(mix, (owner, back), weights)
        mean = mix @ vectors[own]
        logits = mean @ out + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(part)), truth[part]] -= 1
        error *= (balance[part] / len(part))[:, None]
        vectors[own] -= step * (mix.T @ (error @ out.T))
        out -= 0.05 * step * (mean.T @ error)
        bias -= 0.01 * step * error.sum(axis=0)
    return QualityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 1500, max_chars: int = 1 << 23) -> QualityModel:
    """Fit on the texts of ``docs`` and the ``quality`` that ``labels`` gives their ``doc_id``.

    The driver holds a bounded sample of whole texts: both labels have an equal share of ``max_rows``
    documents, so that neither is missing, and get no further one once they have theirs of ``max_chars``.
    Labels other than 0 and 1 are ignored.
    """
    texts = with_id_hash(docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text"))
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = texts.select("doc_id", "id_hash", F.length("text").alias("n_chars")).join(marks, "doc_id")
    counts = {r.quality: r.n for r in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    shares = max(1, len(counts))
    chosen = sample_each(labelled, "quality", max(1, max_rows // shares), max_chars // shares)
    rows = sample_texts(texts.join(F.broadcast(chosen), "id_hash"), "quality")
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return fit([text for _, text in rows], [quality for quality, _ in rows], share)


def quality_function(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability, 0 to 1, that each whole text is good; NULL is scored as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(t.as_py()) for t in texts), pa.float64())

    return score
