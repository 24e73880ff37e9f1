"""Lines that many documents repeat, kept only in the first document that holds them.

Documents are taken in batches by ascending id. What earlier batches held is known from sorted runs of line
hashes: tables bucketed and sorted by hash, so a batch is merged against them without moving them. Each batch
adds its new lines as a run of its own, and full levels of runs are merged into one run of the next level, so
a batch meets few runs however many batches came before. Texts are moved once, to take their lines out.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.text import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["high", "low"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    inner = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(inner) == F.char_length(inner)
    return F.when(ascii_only, F.lower(inner)).otherwise(F.translate(inner, UPPER, LOWER))


@dataclass
class LineRuns:
    """The line hashes of all batches so far, each with the smallest document id that brought it."""

    spark: SparkSession
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.format("parquet").bucketBy(buckets, *HASH).sortBy(*HASH).saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Add ``lines(high, low, doc_id)``; returns the lines no earlier batch had, with their first document."""
        new = lines.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
        for run in (name for level in self.levels for name in level):
            new = new.join(self.spark.table(run).select(*HASH).hint("merge"), HASH, "left_anti")
        name = self._write(new)
        added = self.spark.table(name)
        self._keep(name, 0)
        return added

    def _keep(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def compact(self) -> None:
        """Merge every level that holds ``fanout`` runs into one run of the next level."""
        for level in range(len(self.levels)):
            runs = self.levels[level]
            if len(runs) >= self.fanout:
                merged = self._write(reduce(DataFrame.unionByName, map(self.spark.table, runs)))
                self._drop(runs)
                self.levels[level] = []
                self._keep(merged, level + 1)

    def close(self) -> None:
        """Delete the runs, which this object wrote itself."""
        for runs in self.levels:
            self._drop(runs)
        self.levels = []

    def _drop(self, runs: list[str]) -> None:
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")


def repeated_lines(docs: DataFrame, batches: int = 8, min_chars: int = 10) -> DataFrame:
    """Rows (doc_id, version, dropped): the sorted line numbers, from 0, that a document loses.

    ``version`` is a hash of the text, so that rows with the same id and different texts lose their own lines.
    """
    spark = docs.sparkSession
    steps = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 1000).alias("bounds")).first()["bounds"] if steps else None
    batch = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    numbered = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")
    )
    keyed = numbered.select("doc_id", "version", "line_no", line_key(F.col("line")).alias("key"))
    lines = stored(
        keyed.where(F.char_length("key") >= min_chars).select(
            batch.alias("batch"), "doc_id", "version", "line_no",
            F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
        ),
        "lines",
    )
    runs, dropped = LineRuns(spark), []
    try:
        for number in range(len(set(bounds or [])) + 1):
            mine = lines.where(F.col("batch") == number)
            first = runs.add(mine)
            # The id is part of the join key, so a line that very many documents hold is dealt over all tasks.
            later = mine.join(first, [*HASH, "doc_id"], "left_anti").select("doc_id", "version", "line_no")
            dropped.append(stored(later, "repeated-lines"))
            runs.compact()
    finally:
        runs.close()
    everything = reduce(DataFrame.unionByName, dropped)
    return everything.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, batches: int = 8, min_chars: int = 10) -> DataFrame:
    """Rows (doc_id, text, n_lines, n_dropped) for every row of ``docs(doc_id, text)``, without repeated lines.

    Lines are compared without white space at their ends and whatever the case of A-Z. A line of at least
    ``min_chars`` characters that several documents hold stays only in the one with the smallest id, there as
    often as it stands. Null and empty texts are one empty line, which always stays. Ids must be numbers; a row
    without an id keeps all its lines and takes none from others. Rows with the same id count as one document.
    Other columns of ``docs`` are ignored, and an empty table gives an empty one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_lines(docs, batches, min_chars)
    rows = docs.withColumn("version", F.xxhash64("text")).join(found, ["doc_id", "version"], "left")
    lines = F.split("text", "\n", -1)
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(1), F.size("dropped") + 1),
        lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1),
    )
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n"))
    return rows.select(
        "doc_id",
        kept.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
