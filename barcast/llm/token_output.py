"""Token sequences written in training order, as shards that readers take one after another.

Documents are tokenised and cut into sequences of equal length. A keyed Feistel network permutes the numbers
of all sequences, so the order looks random, needs no sort key and is the same whenever the job
runs again. Shard k holds exactly the slots from k x ``per_shard`` on, in order: a reader that stopped at any slot
knows the shard and the row to go on from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.text import mixed, passes, prepare_python, stored
from barcast.llm.tokens import Encoder

ROUNDS = 6


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1.

    The Feistel network permutes the next power of four; numbers that leave the range go through it again
    until they are back, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(2, size) - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mixed(right + salt) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, vocabulary: dict[bytes, int], length: int, end_id: int) -> DataFrame:
    """Rows (task, number, n_tokens, doc_ids, ids): every task's documents, one after another, in equal pieces.

    ``ids`` holds ``length`` little-endian 16-bit ids; the last sequence of a task is filled up with ``end_id``.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = dict(docs.dtypes)["doc_id"]
    if max(vocabulary.values()) >= 1 << 16 or end_id >= 1 << 16:
        raise ValueError("16-bit ids are written; the vocabulary has larger ones")

    def run(batches):
        encoder, task, number = Encoder(shared.value), TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, np.uint16), []

        def rows(ids, owners, starts):
            nonlocal number
            n = len(ids) // length
            first = np.searchsorted(starts, np.arange(n) * length, "right") - 1
            last = np.searchsorted(starts, np.arange(1, n + 1) * length, "left")
            numbers = np.arange(number, number + n)
            number += n
            return {
                "task": pa.array(np.full(n, task, np.int32)),
                "number": pa.array(numbers),
                "n_tokens": pa.array(np.full(n, length, np.int32)),
                "doc_ids": pa.array([owners[a:b] for a, b in zip(first, last, strict=True)], pa.list_(id_kind)),
                "ids": pa.array([ids[i * length : (i + 1) * length].tobytes() for i in range(n)], pa.binary()),
            }

        starts = np.zeros(0, np.int64)
        for batch in batches:
            id_kind = batch.column(0).type
            for row, column in passes(batch.column(1), 1 << 20):
                ids, offsets = encoder.encode(column.fill_null("").to_pylist(), end_id)
                starts = np.concatenate((starts, len(rest) + offsets[:-1]))
                owners += batch.column(0).slice(row, len(column)).to_pylist()
                rest = np.concatenate((rest, ids.astype("<u2")))
                if len(rest) >= length:
                    yield pa.RecordBatch.from_pydict(rows(rest, owners, starts))
                    used = len(rest) // length * length
                    keep = max(0, int(np.searchsorted(starts, used, "right")) - 1) if used < len(rest) else len(starts)
                    rest, owners, starts = rest[used:], owners[keep:], np.maximum(starts[keep:] - used, 0)
        if len(rest):
            filled = np.concatenate((rest, np.full(length - len(rest), end_id, "<u2")))
            out = rows(filled, owners, starts)
            out["n_tokens"] = pa.array([len(rest)], pa.int32())
            yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(run, f"task int, number bigint, n_tokens int, doc_ids array<{id_type}>, ids binary")


def write_training_order(
    docs: DataFrame, vocabulary: dict[bytes, int], path: str, key: int, length: int = 2048, per_shard: int = 2048, end_id: int = 1
) -> int:
    """Write all texts of ``docs(doc_id, text)`` as shards under ``path``; returns the number of sequences.

    A shard is one Parquet file of equally long rows (slot, n_tokens, doc_ids, ids) in ``path/shard=k``. Null
    and empty texts are ``end_id`` alone, repeated rows are written each, and an empty table writes no rows.
    """
    prepare_python(docs.sparkSession)
    sequences = stored(cut_sequences(docs, vocabulary, length, end_id), "sequences", compression="zstd")
    counts = dict(sequences.groupBy("task").count().collect())
    total = sum(counts.values())
    before = np.zeros(max(counts, default=0) + 1, np.int64)
    before[list(counts)] = list(counts.values())
    before = np.cumsum(before) - before

    @F.pandas_udf("bigint")
    def slot(task: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permute(before[task.to_numpy()] + number.to_numpy(), total, key))

    placed = sequences.select(slot("task", "number").alias("slot"), "n_tokens", "doc_ids", "ids")
    placed = placed.withColumn("shard", F.expr(f"int(slot div {per_shard})"))
    placed = placed.repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path, compression="zstd")
    return total


def read_training_order(
    spark: SparkSession, path: str, start: int = 0, per_shard: int = 2048, id_type: str = "bigint"
) -> DataFrame:
    """The written sequences from slot ``start`` on; earlier shards aren't opened. ``id_type`` is that of the documents' ids."""
    schema = f"slot bigint, n_tokens int, doc_ids array<{id_type}>, ids binary, shard int"
    return spark.read.schema(schema).parquet(path).where((F.col("shard") >= start // per_shard) & (F.col("slot") >= start))
