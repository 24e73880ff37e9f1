"""Read a folder of delivered price files into the delivery tables the loader works on.

The folder is read with Spark's ``binaryFile`` source over a top-level ``*.txt`` glob (subfolders
and other extensions are not listed), which yields each file with its size and modification time.
File sources skip zero-length files, so those come from the same glob on the Hadoop file system
(metadata only). Each file's bytes are decoded and split into numbered lines on the executors; a
file is one ticker's history, so one row per file stays bounded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Stands for the content of files that are not UTF-8 text.
NOT_TEXT = "Date\nnot,readable"


def read_price_folder(spark: SparkSession, folder: str, prefix: str = "prices/") -> tuple[DataFrame, DataFrame]:
    """``(price_files, price_lines)`` for the files directly inside ``folder`` named ``*.txt``.

    Paths are reported as ``prefix + file name``; ``landed_at`` is the modification time.
    """
    glob = os.path.join(folder, "*.txt")
    raw = (
        spark.read.format("binaryFile")
        .load(glob)
        .select(
            F.concat(F.lit(prefix), F.substring_index("path", "/", -1)).alias("path"),
            F.col("modificationTime").alias("landed_at"),
            "content",
        )
        .unionByName(_empty_files(spark, glob, prefix))
    )
    return decode_files(raw)


def decode_files(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(price_files, price_lines)`` from whole files as bytes, ``raw(path, landed_at, content)``.

    Lines drop one trailing carriage return; a final newline does not start an extra line. The file id is a hash
    of path and time, ``size_bytes`` what the lines add up to, each with one newline. A file that is not UTF-8 text
    doesn't stop the read: it becomes a header and one line with more fields, which the file audit reports as bad.
    """
    text = F.col("content").cast("string")
    split = raw.select(
        "path",
        "landed_at",
        F.xxhash64("path", "landed_at").alias("file_id"),
        F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(F.when(F.is_valid_utf8(text), text).otherwise(NOT_TEXT), r"\n\z", ""), "\n", -1))
        .alias("all_lines"),
    ).withColumn("all_lines", F.transform("all_lines", lambda s: F.regexp_replace(s, r"\r\z", "")))
    length = F.aggregate("all_lines", F.lit(0).cast("bigint"), lambda n, s: n + F.octet_length(s) + 1)
    files = split.select(
        "file_id", "path", "landed_at", length.alias("size_bytes"), F.try_element_at("all_lines", F.lit(1)).alias("header")
    )
    lines = (
        split.select("file_id", F.posexplode("all_lines").alias("pos", "text"))
        .where(F.col("pos") >= 1)
        .select(
            F.xxhash64("file_id", "pos").alias("line_id"),
            "file_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "text",
        )
    )
    return files, lines


def _empty_files(spark: SparkSession, glob: str, prefix: str) -> DataFrame:
    """Zero-length files matching ``glob``, which file sources never return."""
    import datetime as dt

    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    rows = [
        (prefix + st.getPath().getName(), dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc))
        for st in statuses
        if st.isFile() and st.getLen() == 0
    ]
    return spark.createDataFrame(rows, "path string, landed_at timestamp").select(
        "path", "landed_at", F.lit(b"").alias("content")
    )
