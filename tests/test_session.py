import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barcast import session


def test_computed_numbers_are_written_without_a_dictionary(spark, tmp_path):
    rows = spark.range(1000).select(F.sqrt("id").alias("x"), F.lit("A").alias("ticker"))
    session.compact_writer(rows.coalesce(1)).parquet(str(tmp_path / "rows"))
    (file,) = (tmp_path / "rows").glob("*.parquet")
    x, ticker = (pq.ParquetFile(file).metadata.row_group(0).column(i) for i in range(2))
    assert (x.compression, x.has_dictionary_page, ticker.has_dictionary_page) == ("ZSTD", False, True)


def test_shuffle_files_of_a_dropped_table_are_deleted(spark):
    session.free_shuffle_files(spark)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    rows = spark.range(10_000).repartition(4, "id").persist()
    rows.count()
    full = blocks.getAllFiles().size()
    rows.unpersist()
    del rows
    session.free_shuffle_files(spark)
    until = time.time() + 30
    while blocks.getAllFiles().size() >= full and time.time() < until:
        time.sleep(0.2)
    assert blocks.getAllFiles().size() < full
