"""Benchmark passages in training documents, found with a distributed positional inverted index.

The documents are indexed in shards: for every term its postings, the positions where it stands. A passage
is matched inside each shard by taking the postings of its rarest term, shifted by the term's place in
the passage, and intersecting them with the equally shifted postings of its other terms, rarest first.
The index is written once to the shared scratch folder. The benchmark is sent to it in blocks of at most
``BLOCK_CHARS`` characters (or one longer item), so neither side's size is limited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import ALPHANUMERIC, arrow_batches_of, hash_words, passes, prepare_python, stored

BLOCK_CHARS = 4_000_000
SHARD_BYTES = 4 << 20
#: A posting is one integer: 34 bits of the term's hash, 30 of its position. No shard has more words.
PLACE = np.uint64(30)
_INDEX = "shard bigint, postings binary, words binary"


def _shard_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and row offsets of a shard; hashing in small passes keeps its working arrays small."""
    hashes, counts = zip(*((h, np.diff(o)) for h, o in (hash_words(part, ALPHANUMERIC) for _, part in passes(column))), strict=True)
    return np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _build(batches):
    """Index shards: all postings in order of term and position, and every document's first position."""
    shard = TaskContext.get().partitionId() << 36
    for batch in batches:
        for row, column in passes(batch.column(1), SHARD_BYTES):
            hashes, offsets = _shard_words(column)
            postings = np.sort(((hashes >> PLACE) << PLACE) | np.arange(len(hashes), dtype=np.uint64))
            packed = [[shard], [postings.tobytes()], [offsets.astype(np.uint32).tobytes()]]
            ids = pa.array([batch.column(0).slice(row, len(column)).to_pylist()], pa.list_(batch.column(0).type))
            yield pa.record_batch([*map(pa.array, packed), ids], names=["shard", "postings", "words", "doc_ids"])
            shard += 1


class Passages:
    """Windows of ``size`` consecutive words of each item; an item with fewer words is one window."""

    def __init__(self, texts: list[str | None], size: int):
        hashes, offsets = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        terms, self.term_of = np.unique(hashes >> PLACE, return_inverse=True)
        self.terms = terms << PLACE
        windows = [(i, a, min(size, e - a)) for i, (s, e) in enumerate(zip(offsets, offsets[1:], strict=False)) for a in range(s, max(s + (e > s), e - size + 1))]
        self.item, self.first, self.length = np.array(windows, np.int64).reshape(-1, 3).T
        self.size = size

    def find(self, postings: np.ndarray, offsets: np.ndarray, near: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, position) of exact occurrences of windows in a shard's postings.

        With ``near``, the positions of each window's rarest term around which all its other terms stand
        within that many words of the same document, in any order. ``offsets`` are the documents' bounds.
        """
        low = np.searchsorted(postings, self.terms)
        known = np.searchsorted(postings, self.terms + np.uint64(1 << 30)) - low
        slots = self.first[:, None] + np.minimum(np.arange(self.size), self.length[:, None] - 1)
        terms = self.term_of[slots]
        counts = known[terms] if len(terms) else np.zeros((0, self.size), np.int64)
        alive = np.flatnonzero(counts.min(axis=1, initial=1 << 60) > 0)
        order = np.argsort(counts[alive], axis=1, kind="stable")
        terms = np.take_along_axis(terms[alive], order, 1)
        shifts = np.take_along_axis((slots - self.first[:, None])[alive], order, 1)
        many = known[terms[:, 0]] if len(alive) else np.zeros(0, np.int64)
        window = np.repeat(np.arange(len(alive)), many)
        within = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        start = (postings[low[terms[window, 0]] + within] & np.uint64((1 << 30) - 1)).astype(np.int64)
        if not near:
            start -= shifts[window, 0]
        for k in range(1, self.size):
            if near:
                doc = np.searchsorted(offsets, start, "right")
                low_end, high_end = np.maximum(start - near, offsets[doc - 1]), np.minimum(start + near, offsets[doc] - 1)
            else:
                low_end = high_end = start + shifts[window, k]
            inside = low_end >= 0
            window, start, low_end, high_end = window[inside], start[inside], low_end[inside], high_end[inside]
            term = self.terms[terms[window, k]]
            at = np.searchsorted(postings, term | low_end.astype(np.uint64))
            found = postings[np.minimum(at, len(postings) - 1)]
            hit = (at < len(postings)) & (found >= term) & (found <= term | high_end.astype(np.uint64))
            window, start = window[hit], start[hit]
        return alive[window], start


def _match(passages: Passages, ids: pa.Array, near: int):
    schema = pa.schema(
        [("shard", pa.int64()), ("row", pa.int32()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(ids.type))]
    )

    def run(batches):
        for batch in batches:
            for shard, postings, words in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                offsets = np.frombuffer(words, np.uint32).astype(np.int64)
                window, start = passages.find(np.frombuffer(postings, np.uint64), offsets, near)
                length = np.ones(len(window), np.int64) if near else passages.length[window]
                doc = np.searchsorted(offsets, start, "right") - 1
                inside = (start >= 0) & (start + length <= offsets[np.minimum(doc + 1, len(offsets) - 1)])
                window, start, length, doc = window[inside], start[inside], length[inside], doc[inside]
                place = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                place = np.unique(place)  # documents follow one another, so this also sorts by document
                pairs = np.unique(np.stack((doc, passages.item[window]), 1), axis=0)
                rows = np.unique(doc)
                cut = lambda x: np.append(np.searchsorted(x, rows), len(x)).astype(np.int32)
                owner = np.searchsorted(offsets, place, "right") - 1
                hits = pa.ListArray.from_arrays(cut(owner), pa.array((place - offsets[owner]).astype(np.int32)))
                items = pa.ListArray.from_arrays(cut(pairs[:, 0]), ids.take(pa.array(pairs[:, 1])))
                columns = [pa.array(np.full(len(rows), shard)), pa.array(rows.astype(np.int32)), hits, items]
                yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def _blocks(benchmark: DataFrame):
    ids, texts, held = [], [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if held and held + len(text or "") > BLOCK_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += len(text or "")
    yield ids, texts


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, near: int = 0) -> DataFrame:
    """One row (doc_id, n_words, n_hit, items) for every row of ``docs(doc_id, text)``.

    Words are runs of letters and digits in lower case, where every non-ASCII character counts as a letter.
    ``n_hit`` counts the document's words inside any occurrence of ``window`` consecutive words of a
    benchmark item (of the whole item if it has fewer), ``items`` has the distinct ids of such items in
    order. With ``near``, it instead reports the places of a window's rarest word that have all other
    words of the window within ``near`` words. Null and empty texts have no words and match nothing; an
    empty benchmark matches nothing. Rows that repeat an id get a row each. An item without an id counts
    as a hit but isn't listed. Columns other than the named ones are ignored.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    index = stored(docs.mapInArrow(_build, f"{_INDEX}, doc_ids array<{id_type}>"), "postings", large_rows=True)
    found = None
    for ids, texts in _blocks(benchmark):
        arrow_id = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
        match = _match(Passages(texts, window), pa.array(ids, arrow_id), near)
        part = index.select("shard", "postings", "words").mapInArrow(
            match, f"shard bigint, row int, hits array<int>, items array<{item_type}>"
        )
        with arrow_batches_of(docs.sparkSession, 1):  # a row holds a whole shard's postings
            part = stored(part, "passages")
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("shard", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("items"))))).alias("items"),
    )

    def count(batches):
        for batch in batches:
            for shard, words, ids in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                sizes = np.diff(np.frombuffer(words.as_py(), np.uint32)).astype(np.int64)
                rows = [np.full(len(sizes), shard.as_py()), np.arange(len(sizes), dtype=np.int32)]
                yield pa.record_batch([*map(pa.array, rows), ids.values, pa.array(sizes)], names=["shard", "row", "doc_id", "n_words"])

    counts = index.select("shard", "words", "doc_ids").mapInArrow(
        count, f"shard bigint, row int, doc_id {id_type}, n_words bigint"
    )
    items = F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items")
    return counts.join(found, ["shard", "row"], "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), items)


def is_contaminated(least_percent: int = 5):
    """A document with hits in at least ``least_percent`` per cent of its words (by n_words and n_hit)."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
