"""Corpus preparation from raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import decontamination, near_dedup, packing, personal_data, toxicity
from barcast.llm.text import stored, table
from barcast.llm.tokens import read_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below 0.5; the model learns from the labelled documents."""
    score = toxicity.scorer(spark, toxicity.fit(docs, table(spark, folder, "labels")))
    return docs.where(score("text") < 0.5)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; they are written first, so few of them leave the texts where they are."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    groups = near_dedup.near_duplicates(docs, words=5, percent=80)
    return without(docs, groups.where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of whose words less than 5 % lie in benchmark passages."""
    hits = decontamination.benchmark_hits(docs, table(spark, folder, "benchmark"))
    return without(docs, hits.where(decontamination.is_contaminated(5)))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, vocabulary, window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's table is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
