"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text make the hash of any span a matter of one subtraction, so spans are
compared in constant time and the longest common extension of two places is found by binary search.
A fingerprint keeps the text's length and hash, short marks of its first and last 1, 2, 3 ... characters in
steps of a quarter, and marks of short spans from all over the text that their own hashes choose. Two fingerprints
tell how much the texts share at their starts and ends, and about how much they share wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import mixed, prepare_python

PRIMES = (2147483629, 2147483587)
BASES = (911382323, 972663749)


#: Characters of a chosen span, and the groups of hashes that choose one span each (a power of two).
SPAN, GROUPS = 16, 128


class _Powers:
    """Powers of a base and of its inverse, modulo a prime, as far as a text has needed them."""

    def __init__(self, base: int, prime: int):
        self.prime, self.up, self.down = prime, np.ones(1, np.uint64), np.ones(1, np.uint64)
        self._bases = (base, pow(base, -1, prime))

    def reach(self, n: int):
        while len(self.up) < n:
            size = len(self.up)
            self.up, self.down = (
                np.concatenate((table, table * np.uint64(pow(base, size, self.prime)) % np.uint64(self.prime)))
                for table, base in zip((self.up, self.down), self._bases, strict=True)
            )


_POWERS = [_Powers(b, p) for b, p in zip(BASES, PRIMES, strict=True)]


def _marks(n: int) -> np.ndarray:
    """1, 2, 3 ... in steps of a quarter, up to ``n``."""
    found, at = [], 1
    while at <= n:
        found.append(at)
        at += max(1, at // 4)
    return np.array(found, np.int64)


_GRID = _marks(1 << 31)


class PrefixHash:
    """Prefix hashes of a text's characters under two moduli."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self._sums = []
        for powers in _POWERS:
            powers.reach(self.n + 1)
            terms = codes * powers.up[: self.n] % np.uint64(powers.prime)
            self._sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms))))

    def spans(self, start, end) -> np.ndarray:
        """62-bit hashes of the spans [start, end); equal spans have equal hashes wherever they stand."""
        start = np.asarray(start)
        low, high = (
            (sums[end] - sums[start]) % np.uint64(powers.prime) * powers.down[start] % np.uint64(powers.prime)
            for sums, powers in zip(self._sums, _POWERS, strict=True)
        )
        return low << np.uint64(31) | high

    def extension(self, start: int, other: PrefixHash, at: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``at`` on."""
        low, high = 0, min(self.n - start, other.n - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(at, at + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _chosen(hashes: PrefixHash) -> np.ndarray:
    """For each group of hashes, a mark of the text's span with the smallest hash in it; 0 if there is none."""
    marks = np.zeros(GROUPS, np.uint64)
    if hashes.n >= SPAN:
        start = np.arange(hashes.n - SPAN + 1)
        found = np.sort(mixed(hashes.spans(start, start + SPAN)))
        group = found >> np.uint64(65 - GROUPS.bit_length())
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        marks[group[first].astype(np.int64)] = np.maximum(found[first] & np.uint64(0xFFFF), np.uint64(1))
    return marks


def fingerprint(text: str) -> str:
    """``length:hash:marks of starts:marks of ends:marks of chosen spans`` in hexadecimal."""
    hashes = PrefixHash(text)
    n = hashes.n
    grid = _GRID[: np.searchsorted(_GRID, n, "right")]
    starts, ends = hashes.spans(np.zeros_like(grid), grid), hashes.spans(n - grid, np.full_like(grid, n))
    short = lambda x: (x & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
    return f"{n:x}:{int(hashes.spans(0, n)):016x}:{short(mixed(starts))}:{short(mixed(ends))}:{short(_chosen(hashes))}"


def _shared(a: str, b: str) -> int:
    """The longest marked stretch whose marks are equal, by binary search."""
    low, high = 0, min(len(a), len(b)) // 4
    while low < high:
        middle = (low + high + 1) // 2
        if a[4 * middle - 4 : 4 * middle] == b[4 * middle - 4 : 4 * middle]:
            low = middle
        else:
            high = middle - 1
    return int(_GRID[low - 1]) if low else 0


def _spread(a: str, b: str, total: int) -> float:
    """About how many characters two texts of ``total`` characters together share, from their chosen spans."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (a, b))
    used = np.count_nonzero(a | b)
    share = np.count_nonzero((a == b) & (a > 0)) / used if used else 0.0
    return float(share / (1 + share) * total)


def likeness(a: str, b: str) -> float:
    """The share of the longer text that two fingerprints' texts have in common.

    It is that of their equal starts and ends or, if larger, the one estimated from the spans that they share anywhere.
    """
    if a == b:
        return 1.0
    (n, _, *marks_a, spans_a), (m, _, *marks_b, spans_b) = a.split(":"), b.split(":")
    n, m = int(n, 16), int(m, 16)
    common = min(max(sum(map(_shared, marks_a, marks_b)), _spread(spans_a, spans_b, n + m)), n, m)
    return min(common / max(n, m), 1 - 1e-6)


def with_next(docs: DataFrame, rows: Callable, schema: str) -> DataFrame:
    """Map ``rows(ids, texts, next_texts)`` over documents in ascending order of id, in bounded batches.

    Each text comes with that of the next document; the last one is followed by the first. Every task gets
    a range of ids and, besides, the first document of the next range.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("place"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    limits = docs.agg(F.percentile_approx("place", shares, 20 * parts)).first()[0]
    limits = np.unique(np.array(limits or [], np.int64)) if parts > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def part(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, place.to_numpy()).astype(np.int32))

    heads = sorted(docs.groupBy(part("place").alias("part")).agg(F.min("place")).collect())
    before = {first: heads[i - 1][0] for i, (_, first) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def tasks(place: pd.Series) -> pd.Series:
        """2 x the row's own task and, for the first row of a range, 1 + 2 x the task before."""
        own = np.searchsorted(limits, place.to_numpy())
        return pd.Series([[2 * o, 2 * before[p] + 1] if p in before else [2 * o] for o, p in zip(own, place, strict=True)])

    dealt = docs.select("doc_id", "text", "place", F.explode(tasks("place")).alias("task"))
    dealt = dealt.repartitionById(parts, F.expr("task div 2").cast("int"))
    dealt = dealt.sortWithinPartitions("task", "place", F.xxhash64("text"), "text").select("doc_id", "text", "task")

    def run(batches):
        last, ended = None, False
        for batch in batches:
            ids, texts = [], []
            if last:
                ids, texts = [last[0]], [last[1]]
            for doc, text, task in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if not ended:
                    ids.append(doc)
                    texts.append(text or "")
                ended = ended or task % 2 == 1
            if ended and not ids:
                continue
            last = None if ended else (ids[-1], texts[-1])
            for i in range(0, len(ids) - 1, 256):
                size = min(256, len(ids) - 1 - i)
                yield rows(ids[i : i + size], texts[i : i + size], texts[i + 1 : i + 1 + size])

    return dealt.mapInArrow(run, schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs(doc_id, text)``, of its edited text, and their likeness.

    The edited text is ``edited(text, next document's text)``. Columns: doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of the text's fingerprint to the edited
    text's and to the next document's. A null text is empty; two empty texts are alike. Documents without
    an id come first; rows that share an id are ordered by their text. Other columns are ignored.
    """
    prepare_python(docs.sparkSession)
    kinds = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()), ("fingerprint", pa.string())]
    schema = pa.schema([*kinds, ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def rows(ids, texts, following):
        known = [fingerprint(t) for t in [*texts, following[-1]]]
        changed = list(map(edited, texts, following))
        marks = [fingerprint(t) for t in changed]
        near = [likeness(a, b) for a, b in zip(known, marks, strict=False)]
        after = [likeness(a, b) for a, b in zip(known, known[1:], strict=False)]
        return pa.record_batch(
            [pa.array(c, f.type) for c, f in zip((ids, map(len, texts), changed, known[:-1], marks, near, after), schema, strict=True)],
            schema=schema,
        )

    return with_next(
        docs,
        rows,
        "doc_id bigint, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
