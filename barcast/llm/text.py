"""Word hashing over Arrow text columns, and small Spark helpers the corpus operators share."""

from __future__ import annotations

import ctypes
import os
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barcast.session import scratch_path, ship_code

#: Bytes of text that one NumPy pass works on; a longer single text is still taken whole.
PASS_BYTES = 1 << 20
#: Most bytes of rows that a task sends to Python at once; a longer single row is still sent whole.
BATCH_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(keep) -> np.ndarray:
    """A 256-entry mask of the bytes for which ``keep(byte)`` holds."""
    return np.array([bool(keep(b)) for b in range(256)])


#: UTF-8 bytes of words that end only at ASCII white space.
SPACED = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: UTF-8 bytes of words made of ASCII letters, digits and any other script.
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_VALUES = _byte_values()


class _Powers:
    """Powers of the multiplier and its inverse; every process fills its own, as they aren't sent to tasks."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return type(self), ()

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            tables = np.ones((2, max(n, PASS_BYTES + 1)), np.uint64)
            tables[:, 1:] = [[_MULTIPLIER], [_INVERSE]]
            self.up, self.down = np.multiply.accumulate(tables, axis=1)
        return self.up, self.down


_POWERS = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its rows' offsets in them; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system: idle Python workers stay beside the busy ones of later jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def passes(column: pa.Array, size: int = PASS_BYTES):
    """Split a text column into (first row, slice) of about ``size`` bytes each, never inside a row."""
    _, offsets = text_buffers(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, column.slice(start, end - start)
        start = end
    release_memory()


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every lower-cased word of a text column, and each row's offsets in them."""
    data, offsets = text_buffers(column)
    n, rows = len(data), len(column)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never runs on into the next row
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _POWERS.reach(n + 1)
    sums = np.cumsum(_VALUES[data] * up[:n])
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mixed((sums[last] - before) * down[first]), np.searchsorted(first, offsets)


def stored(df: DataFrame, name: str, large_rows: bool = False, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and continue from the written table.

    With ``large_rows``, a Parquet page may end after any row instead of holding a hundred at least, so
    compressing and reading a page takes little memory.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("parquet.page.size.row.check.min", 1) if large_rows else df.write
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_python(spark: SparkSession) -> None:
    """Ready the session for Python functions over texts.

    Workers get this package's code, and batches are limited by their bytes unless the session sets its own
    limit: ten thousand long rows at once would fill an executor's memory on both sides of the pipe.
    """
    ship_code()
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, str(BATCH_BYTES))


@contextmanager
def arrow_batches_of(spark: SparkSession, rows: int):
    """Send at most ``rows`` rows at once to Python in jobs run inside: for tables whose rows are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
