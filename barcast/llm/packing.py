"""Training sequences packed from documents that share vocabulary.

The corpus is encoded once, and every token id's document frequency is counted over all of it. Each document
then gets a key made of its most telling ids, and ranges of keys are dealt to tasks, so documents that share
them meet in one shard of at most ``SHARD_TOKENS`` tokens wherever they stood (a longer single document is a
shard of its own). A shard has a BM25 inverted index over token ids. Whole windows of long
documents become sequences directly. Then the longest unused remainder is the seed of a sequence, and the
index returns its unused neighbours, best first, until the window is full; the last neighbour is
cut, and its rest stays in the index. Only a shard's last sequence can fall short of the window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import mixed, passes, prepare_python, release_memory, stored
from barcast.llm.tokens import Encoder

SHARD_TOKENS = 2_000_000
#: Terms of a seed that are looked up, and BM25's saturation and length settings.
QUERY_TERMS, K1, B = 16, 1.2, 0.75
#: Sampled documents a task whose keys set the bounds between tasks; all documents are dealt by them.
BOUND_SAMPLE = 40
#: Bits of each of a key's three parts.
PART_BITS = 21


@dataclass
class Corpus:
    """Documents and tokens of the whole corpus, and the documents that each token id occurs in."""

    documents: int
    tokens: int
    known: np.ndarray

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weights of terms that occur ``counts`` times in documents of ``lengths`` tokens."""
        known = self.known[terms]
        norm = K1 * (1 - B + B * lengths * (self.documents / max(1, self.tokens)))
        return np.log1p((self.documents - known + 0.5) / (known + 0.5)) * counts * (K1 + 1) / (counts + norm)


def distinct_terms(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct ids in ascending order, as (documents, ids, counts)."""
    keys = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) << 32, np.diff(offsets))
    keys |= ids
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.append(first, len(keys)))


def routing_keys(ids: np.ndarray, offsets: np.ndarray, places: np.ndarray, corpus: Corpus) -> np.ndarray:
    """Sort keys under which documents that share telling terms lie together.

    Of a document's most telling terms, the two most widespread ones whose documents still fit in a shard come
    first, then a hash of its place, which spreads the documents of a term that fills many shards.
    """
    docs, terms, counts = distinct_terms(ids, offsets)
    top = (1 << PART_BITS) - 1
    weights = corpus.weights(terms, counts, np.diff(offsets)[docs])
    order = np.lexsort((-weights, docs))
    rank = np.arange(len(docs)) - np.searchsorted(docs, docs)
    best = order[rank < QUERY_TERMS]
    docs, terms = docs[best], terms[best]
    known = corpus.known[terms]
    fits = known * (corpus.tokens / max(1, corpus.documents)) <= SHARD_TOKENS
    useful = np.where(known < 2, -np.inf, np.where(fits & (2 * known <= corpus.documents), known, -known))
    order = np.lexsort((terms, -useful, docs))
    docs, terms = docs[order], terms[order]
    first = np.searchsorted(docs, np.arange(len(offsets) - 1))
    second = np.minimum(first + 1, np.append(first[1:], len(docs)) - 1)
    salt = mixed(places.astype(np.uint64)).astype(np.int64) & top
    return (terms[first] & top) << 2 * PART_BITS | (terms[second] & top) << PART_BITS | salt


class Bm25Index:
    """Inverted index over the token ids of a shard's documents, weighted by the whole corpus."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, corpus: Corpus):
        self.n = len(offsets) - 1
        docs, terms, count = distinct_terms(ids, offsets)
        known = np.bincount(terms)
        weights = corpus.weights(terms, count, np.diff(offsets)[docs])
        self._seeds = np.searchsorted(docs, np.arange(self.n + 1))
        self._terms, self._weights = terms, weights
        order = np.argsort(terms.astype(np.uint16) if len(known) <= 1 << 16 else terms, kind="stable")
        self._docs, self._scores = docs[order], weights[order]
        self._lists = np.concatenate(([0], np.cumsum(known)))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for the most telling terms of ``doc``."""
        own = slice(self._seeds[doc], self._seeds[doc + 1])
        terms = self._terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self._weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self._lists[t], self._lists[t + 1]) for t in terms]
        docs = np.concatenate([self._docs[s] for s in spans])
        return np.bincount(docs, np.concatenate([self._scores[s] for s in spans]), self.n)


def pack(ids: np.ndarray, offsets: np.ndarray, window: int, corpus: Corpus) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold every id of a shard once."""
    lengths = np.diff(offsets)
    whole = lengths // window
    docs = np.repeat(np.arange(len(lengths)), whole)
    sequence = len(docs)
    nth = np.arange(sequence) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([docs, nth * window, np.full(sequence, window), np.arange(sequence), np.zeros(sequence, np.int64)], 1)]
    start = whole * window
    left = lengths - start

    def fill(docs: np.ndarray, filled: int) -> int:
        """Add what fits of each document in turn; returns how full the window is then."""
        ends = np.minimum(filled + np.cumsum(left[docs]), window)
        taken = np.diff(ends, prepend=filled)
        pieces.append(np.stack([docs, start[docs], taken, np.full(len(docs), sequence), ends - taken], 1)[taken > 0])
        start[docs] += taken
        left[docs] -= taken
        return int(ends[-1])

    index = Bm25Index(ids, offsets, corpus)
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        room = window - fill(np.array([seed]), 0)
        unused = np.flatnonzero(left)
        if len(unused):
            scores = -index.scores(seed)[unused]
            if len(unused) > room:  # each has an id at least, so no more of them can fit
                best = np.argpartition(scores, room - 1)[:room]
                unused, scores = unused[best], scores[best]
            fill(unused[np.argsort(scores, kind="stable")], window - room)
        sequence += 1
    return np.concatenate(pieces)


def _id_lists(column: pa.Array, kind: str):
    """Split a column of binary ids into (first row, ids, offsets) of about a million ids each, never inside a row."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data, size = np.frombuffer(column.buffers()[2] or b"", np.uint8), np.dtype(kind).itemsize
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + (size << 20), "right")) - 1)
        yield start, data[ends[start] : ends[end]].view(kind).astype(np.uint32), (ends[start : end + 1] - ends[start]) // size
        start = end


def _encoded(docs: DataFrame, vocabulary: dict[bytes, int], end_id: int, kind: str) -> DataFrame:
    """Rows (doc_id, ids, place) of every document, written once; a place is a row's own number."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            for row, column in passes(batch.column(1), 1 << 20):
                ids, offsets = encoder.encode(column.fill_null("").to_pylist(), end_id)
                ids = ids.astype(kind)
                raw = [ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
                columns = [batch.column(0).slice(row, len(column)), pa.array(raw, pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "ids"])

    rows = docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "encoded")


def count_corpus(encoded: DataFrame, size: int, kind: str) -> Corpus:
    """Count the documents of every id below ``size`` over all rows of ``encoded(ids)``."""

    def run(batches):
        known = np.zeros(size + 2, np.int64)  # the last two hold documents and tokens
        for batch in batches:
            for _, ids, offsets in _id_lists(batch.column(0), kind):
                known[:size] += np.bincount(distinct_terms(ids, offsets)[1], minlength=size)
                known[size:] += [len(offsets) - 1, len(ids)]
        terms = np.flatnonzero(known)
        yield pa.record_batch([pa.array(terms), pa.array(known[terms])], names=["term", "n"])

    rows = encoded.select("ids").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    known = np.zeros(size + 2, np.int64)
    for term, n in rows:
        known[term] = n
    return Corpus(int(known[size]), int(known[size + 1]), known[:size])


def _routed(encoded: DataFrame, corpus, kind: str, tokens: int, documents: int) -> DataFrame:
    """The encoded documents dealt to tasks by ranges of their keys, each of about three quarters of a shard."""
    id_type = dict(encoded.dtypes)["doc_id"]

    def run(batches):
        for batch in batches:
            for row, ids, offsets in _id_lists(batch.column(1), kind):
                part = batch.slice(row, len(offsets) - 1)
                keys = routing_keys(ids, offsets, part.column(2).to_numpy(), Corpus(*corpus.value))
                yield pa.record_batch([*part.columns, pa.array(keys)], names=["doc_id", "ids", "place", "key"])

    keyed = lambda rows: rows.mapInArrow(run, f"doc_id {id_type}, ids binary, place bigint, key bigint")
    parts = -(-4 * tokens // (3 * SHARD_TOKENS)) or 1
    bounds = np.zeros(0, np.int64)
    if parts > 1:
        share = BOUND_SAMPLE * parts / documents
        some = encoded.sample(share, seed=7) if share < 1 else encoded
        found = np.array(sorted(map(tuple, keyed(some).select("key", F.octet_length("ids")).collect())), np.int64)
        sums = np.cumsum(found[:, 1])
        bounds = found[np.searchsorted(sums, sums[-1] * np.arange(1, parts) / parts), 0]

    @F.pandas_udf("int")
    def task(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy()).astype(np.int32))

    return keyed(encoded).repartitionById(parts, task("key")).sortWithinPartitions("key", "place").select("doc_id", "ids")


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], window: int = 2048, end_id: int = 1) -> DataFrame:
    """Rows (doc_id, start, length, ids, doc_tokens, sequence_id, offset), one per piece of a document.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. ``ids``
    holds the piece's ids as little-endian 32-bit integers. Every id lies in exactly one piece, and
    pieces fill their sequence from offset 0 without gaps. Rows that repeat an id are packed each on
    its own, null ids are carried along, and other columns are ignored.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    size = max(end_id, *vocabulary.values()) + 1
    kind = "<u2" if size <= 1 << 16 else "<u4"
    encoded = _encoded(docs, vocabulary, end_id, kind)
    counted = count_corpus(encoded, size, kind)
    # Tasks may lack this package, so only plain values are broadcast.
    corpus = docs.sparkSession.sparkContext.broadcast((counted.documents, counted.tokens, counted.known))
    id_type = dict(docs.dtypes)["doc_id"]
    rest = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def shard_rows(doc_ids, ids, offsets, first):
        pieces = pack(ids, offsets, window, Corpus(*corpus.value))
        doc, start, length, sequence, offset = pieces.T
        begin = offsets[doc] + start
        raw = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(begin, length, strict=True)]
        columns = [doc_ids.take(pa.array(doc)), start, length, pa.array(raw, pa.binary())]
        columns += [np.diff(offsets)[doc], sequence + first, offset]
        columns = [pa.array(np.ascontiguousarray(c)) if isinstance(c, np.ndarray) else c for c in columns]
        for at in range(0, len(pieces), 4096):
            yield pa.record_batch([c.slice(at, 4096) for c in columns], names=names)
        return int(sequence.max()) + 1

    def run(batches):
        first = TaskContext.get().partitionId() << 36
        held, parts, ends = [], [], [0]

        def flush():
            nonlocal first, held, parts, ends
            ids = pa.concat_arrays(held)
            first += yield from shard_rows(ids, np.concatenate(parts), np.array(ends), first)
            held, parts, ends = [], [], [0]
            release_memory()

        for batch in batches:
            for row, ids, offsets in _id_lists(batch.column(1), kind):
                if parts and ends[-1] + len(ids) > SHARD_TOKENS:
                    yield from flush()
                parts.append(ids)
                ends += (ends[-1] + offsets[1:]).tolist()
                held.append(batch.column(0).slice(row, len(offsets) - 1))
        if parts:
            yield from flush()

    routed = _routed(encoded, corpus, kind, counted.tokens, counted.documents)
    return routed.mapInArrow(run, f"doc_id {id_type}, {rest}")
