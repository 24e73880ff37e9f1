"""Language of texts from a small convolutional network over bytes.

The network reads fixed windows of ``WINDOW`` bytes: an embedding per byte, filters of several widths,
the largest response of every filter in the window, and a softmax over the languages. A text's
chances are the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import passes, prepare_python, text_buffers

WINDOW, EMBEDDING, FILTERS, WIDTHS = 256, 8, 8, (2, 3, 4)
#: Places in a window where every filter fits.
PLACES = WINDOW - max(WIDTHS) + 1
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteNetwork:
    """Weights: ``filters[i]`` has shape (width, EMBEDDING, FILTERS)."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    filter_bias: list[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    @staticmethod
    def new(languages: list[str], seed: int) -> ByteNetwork:
        draw = lambda scale, *shape: np.random.default_rng(seed + len(shape)).normal(0, scale, shape).astype(np.float32)
        return ByteNetwork(
            languages,
            draw(0.5, 256, EMBEDDING),
            [draw(0.2, w, EMBEDDING, FILTERS) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            draw(0.2, FILTERS * len(WIDTHS), len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of every filter in every row of bytes."""
        wide = np.zeros((max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
        for i, f in enumerate(self.filters):
            wide[: f.shape[0] * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = f.reshape(-1, FILTERS)
        read = self.embedding[windows]
        rows = np.concatenate([read[:, k : k + PLACES] for k in range(max(WIDTHS))], axis=2)
        found = (rows.reshape(-1, len(wide)) @ wide).reshape(len(windows), PLACES, -1)
        return np.maximum(found.max(axis=1) + np.concatenate(self.filter_bias), 0)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows) @ self.layer + self.bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def cut_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in rows of WINDOW (zeros after a text's end), and each text's first row."""
    data, offsets = text_buffers(column)
    sizes = np.diff(offsets)
    rows = np.maximum(1, -(-sizes // WINDOW))
    first = np.concatenate(([0], np.cumsum(rows)))
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    windows[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = _LOWER[data]
    return windows.reshape(-1, WINDOW), first


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 32, rate: float = 0.004, windows_each: int = 6, seed: int = 11) -> ByteNetwork:
    """Fit the network by Adam on up to ``windows_each`` windows of every text."""
    names = sorted(set(languages))
    model = ByteNetwork.new(names, seed)
    if not texts:
        return model
    random = np.random.default_rng(seed)
    windows, first = cut_windows(pa.array(texts, pa.string()))
    picked = [random.permutation(np.arange(a, b))[:windows_each] for a, b in zip(first, first[1:], strict=False)]
    labels = np.repeat([names.index(x) for x in languages], [len(p) for p in picked])
    windows = windows[np.concatenate(picked)]
    params = [model.embedding, *model.filters, *model.filter_bias, model.layer, model.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            x, y, n = windows[rows], labels[rows], len(rows)
            e = model.embedding[x]
            best, hidden = [], []
            for f, b in zip(model.filters, model.filter_bias, strict=True):
                total = sum(e[:, k : k + PLACES] @ f[k] for k in range(len(f)))
                best.append(total.argmax(axis=1))
                hidden.append(np.maximum(np.take_along_axis(total, best[-1][:, None], 1)[:, 0] + b, 0))
            h = np.concatenate(hidden, axis=1)
            logits = h @ model.layer + model.bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(n), y] -= 1
            error /= n
            back = np.split((error @ model.layer.T) * (h > 0), len(WIDTHS), axis=1)
            g_embedding, g_filters = np.zeros_like(model.embedding), [np.zeros_like(f) for f in model.filters]
            for f, g_f, place, d in zip(model.filters, g_filters, best, back, strict=True):
                for k in range(len(f)):
                    seen = np.take_along_axis(x, place + k, axis=1)  # the byte each filter responded to
                    g_f[k] = np.einsum("nfe,nf->ef", model.embedding[seen], d)
                    np.add.at(g_embedding, seen, d[..., None] * f[k].T[None])
            grads = [g_embedding, *g_filters, *[d.sum(0) for d in back], h.T @ error, error.sum(0)]
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return model


def predict(column: pa.Array, model: ByteNetwork) -> tuple[list[str], np.ndarray]:
    """The likeliest language of every text and its chance; ``und`` and 0 for texts without a letter."""
    some = np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)
    if not model.languages or not len(column):
        return [UNKNOWN] * len(column), np.zeros(len(column))
    windows, first = cut_windows(column)
    chances = np.concatenate([model.chances(windows[i : i + 64]) for i in range(0, len(windows), 64)])
    mean = np.add.reduceat(chances, first[:-1], axis=0) / np.diff(first)[:, None]
    best = mean.argmax(axis=1)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, some, strict=True)]
    return names, np.where(some, mean.max(axis=1), 0.0).astype(np.float64)


def fit(docs: DataFrame, most_rows: int = 600) -> ByteNetwork:
    """Train on ``docs(doc_id, text, lang)``: about ``most_rows`` documents of each language, by a hash of
    their ids. Rows without a language or text are ignored."""
    docs = docs.where("lang is not null and text is not null")
    counts = dict(docs.groupBy("lang").count().collect())
    keep = F.lit(False)
    for name, count in counts.items():
        drawn = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(1_000_000 * min(1, most_rows / count))
        keep = keep | ((F.col("lang") == name) & drawn)
    rows = docs.where(keep).select("text", "lang").orderBy(F.xxhash64("text"), "lang").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """One row (doc_id, lang_pred, score) for every row of ``docs(doc_id, text)``; other columns are ignored.

    Texts that are null or have no letter are ``und`` with a score of 0.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    # Tasks may lack this package, so only plain values are broadcast.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def run(batches):
        network = ByteNetwork(*shared.value)
        for batch in batches:
            for row, column in passes(batch.column(1), 1 << 20):
                names, chance = predict(column, network)
                ids = batch.column(0).slice(row, len(column))
                yield pa.record_batch([ids, pa.array(names, pa.string()), pa.array(chance)], names=["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
