"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of its words' character runs of 3 to 6 bytes, with the word's ends marked. Every run has
an embedding, found by hashing; a text's vector is the average of its runs' embeddings, and a linear
layer with a softmax turns it into a probability. Embeddings and layer are trained together. Misspelt or
inflected words share most of their runs with known ones and so get similar vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.text import ALPHANUMERIC, passes, prepare_python, text_buffers

BUCKETS, DIMENSIONS, LENGTHS = 1 << 18, 8, (3, 4, 5, 6)


def subwords(column: pa.Array):
    """Buckets of all subwords of a text column, which of them count, and the rows' offsets.

    There is one slot for each byte and length; slots that would span two words don't count.
    """
    end, none = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    column = pc.binary_join_element_wise(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), end, none)
    data, offsets = text_buffers(column)
    word = ALPHANUMERIC[data]
    padding = np.zeros(LENGTHS[-1], np.uint32)
    code = np.concatenate((np.where(word, data, 0).astype(np.uint32), padding)) + np.uint32(1)
    word = np.concatenate((word, padding > 0))
    n = len(data)
    key, inner = code[:n].copy(), np.ones(n, bool)
    for length in range(2, LENGTHS[-1] + 1):
        key = key * np.uint32(0x01000193) + code[length - 1 : length - 1 + n]
        if length > 2:
            inner = inner & word[length - 2 : length - 2 + n]
        if length in LENGTHS:
            hashed = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * length)
            yield hashed >> np.uint32(32 - 18), inner, offsets


@dataclass
class SubwordModel:
    """Embeddings per bucket, and the linear layer from them to the two classes."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def weights(self) -> np.ndarray:
        """What each subword adds to the margin between the classes, before averaging."""
        return (self.embeddings @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets, and each one's share of its subwords in per cent."""
    found = [h[ok] for h, ok, _ in subwords(pa.array([text], pa.string()))]
    buckets, counts = np.unique(np.concatenate(found), return_counts=True)
    return buckets, (counts * (100 / max(1, counts.sum()))).astype(np.float32)


def _telling(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """Buckets whose presence depends on the class by more than chance explains among so many buckets."""
    hits = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels, strict=True):
        hits[label, _bag(text)[0]] += 1
    sizes = np.bincount(labels, minlength=2)[:, None]
    seen = hits.sum(0)
    gain = 0
    for part, whole in ((hits, seen), (sizes - hits, len(labels) - seen)):
        expected = np.maximum(whole * sizes / len(labels), 1e-9)
        gain = gain + 2 * (part * np.log(np.maximum(part, 1e-9) / expected)).sum(0)
    return np.flatnonzero(gain > 2 * np.log(max(2, np.count_nonzero(seen))))


def train(texts: list[str | None], labels: list[int], epochs: int = 40, batch: int = 64, rate: float = 0.01, seed: int = 7) -> SubwordModel:
    """Fit embeddings and layer together by Adam on shuffled batches.

    Only subwords that tell the classes apart get an embedding; the others stay at zero but count in the
    average. The rarer class weighs more. With one class only, it is always predicted; with no
    rows at all, class 0 is.
    """
    random = np.random.default_rng(seed)
    labels = np.array(labels, np.int64)
    model = SubwordModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    if not share.all():
        model.bias[:] = (-4, 4) if share[1] else (4, -4)
        return model
    kept = _telling(texts, labels)
    slot = np.full(BUCKETS, -1, np.int32)
    slot[kept] = np.arange(len(kept))
    bags = []  # of kept buckets only: the whole bags of all texts would fill the memory
    for text in texts:
        buckets, shares = _bag(text)
        known = slot[buckets] >= 0
        bags.append((slot[buckets[known]], shares[known]))
    balance = np.sqrt(0.5 / share)[labels]
    params = [random.normal(0, 0.1, (len(kept), DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            slots, shares = (np.concatenate([bags[i][k] for i in rows]) for k in (0, 1))
            owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            embeddings, layer, bias = params
            vectors = np.stack([np.bincount(owner, shares * e[slots], len(rows)) for e in embeddings.T], 1)
            logits = vectors @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= balance[rows, None] / len(rows)
            back = (error @ layer.T)[owner] * shares[:, None]
            grads = [np.stack([np.bincount(slots, b, len(kept)) for b in back.T], 1), vectors.T @ error, error.sum(0)]
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    model.embeddings[kept] = params[0] * 100
    return SubwordModel(model.embeddings, params[1], params[2])


def scores(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of class 1 for every row of a text column."""
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for buckets, counts, offsets in subwords(column):
        total += np.add.reduceat(np.where(counts, weights[buckets], np.float32(0)), offsets[:-1], dtype=np.float64)
        count += np.add.reduceat(counts, offsets[:-1], dtype=np.int64)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -60, 60)))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> SubwordModel:
    """Train on ``labels(doc_id, toxic)`` with the texts of ``docs(doc_id, text)``.

    The sample is bounded: at most a third of ``most_rows`` toxic documents and as many others as fit, both
    drawn by a hash of their ids. Labels other than 0 and 1, null ids and ids without a document are ignored.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    drawn = [
        marked.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        for value, rows in ((1, most_rows // 3), (0, most_rows - most_rows // 3))
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sample.select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").limit(2 * most_rows).toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def scorer(spark: SparkSession, model: SubwordModel):
    """A column function from texts to toxicity, between 0 and 1.

    Null and empty texts, and texts without words, get the score of a text without any known subword.
    """
    prepare_python(spark)
    shared = spark.sparkContext.broadcast((model.weights(), float(model.bias[1] - model.bias[0])))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([scores(column, *shared.value) for _, column in passes(texts, 1 << 19)] or [[]]))

    return score
