"""Corpus jobs as functions of (spark, folder), each over the whole of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import (
    decontamination,
    fingerprints,
    html_text,
    language,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    token_output,
    toxicity,
)
from barcast.llm.text import table
from barcast.llm.tokens import read_vocabulary
from barcast.session import scratch_path


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, as pieces with a checksum of their ids."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary, window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 13-word passage of a benchmark item."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        decontamination.is_contaminated(5).alias("contaminated"),
    )


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence text as a whole, and licence notices on their lines."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced versions, with their likeness."""
    found = fingerprints.edit_fingerprints(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.main_texts(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in training order; list each sequence with its shard."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = scratch_path(spark, "training-order")
    token_output.write_training_order(table(spark, folder, "documents"), vocabulary, path, key=20240607)
    rows = token_output.read_training_order(spark, path)
    return rows.select("slot", "shard", "n_tokens", "doc_ids", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    score = toxicity.scorer(spark, toxicity.fit(docs, labels.where(~held_out)))
    return docs.select("doc_id", score("text").alias("score")).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )
    counts = [
        F.size(F.filter("base", lambda s: s["rank"] == k)).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(personal_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id already holds."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
