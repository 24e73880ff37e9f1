"""Session helpers: table access, checkpoint location and shipping Python code to workers."""

from __future__ import annotations

import gc
import os
import sys
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_PICKLE_BY_VALUE_DONE = False


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the warehouse where that is unset.

    Both are folders that all executors of a cluster share; a machine-local one is never chosen.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root or ensure_checkpoint_dir(spark, os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_scratch"))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job's intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of small Parquet files: computed numbers hardly repeat, so they take less room without a dictionary."""
    plain = {f"parquet.enable.dictionary#{name}": "false" for name, kind in df.dtypes if kind == "double"}
    return df.write.options(compression="zstd", **plain)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables no longer in use.

    It does so when the driver collects garbage, which may come long after a loop has filled the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return the written rows.

    Later plans then know the table's real size, so Spark broadcasts it only where it is small.
    """
    path = scratch_path(df.sparkSession, name)
    compact_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably into the shared checkpoint folder and continue from there.

    Reliable checkpoints survive executor loss, unlike cached or locally checkpointed blocks.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def ship_code() -> None:
    """Pickle this package's functions by value so Python workers need not import it."""
    global _PICKLE_BY_VALUE_DONE
    if _PICKLE_BY_VALUE_DONE:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["barcast"])
    _PICKLE_BY_VALUE_DONE = True
