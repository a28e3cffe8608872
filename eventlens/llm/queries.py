"""Corpus queries: each applies one operator to the whole ``documents`` table.

Each takes ``(spark, data_dir)`` and returns a row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontaminate, duplicates, language, line_dedup, mixture, near_duplicates, repetition, sharding, token_counts,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left after removing 50-word passages that an earlier document holds."""
    kept = duplicates.drop_repeated_phrases(_table(spark, data_dir, "documents"), words=50)
    return kept.select("doc_id", F.col("size").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left after removing 100-byte strings that start earlier in the corpus."""
    kept = duplicates.drop_repeated_substrings(_table(spark, data_dir, "documents"), length=100)
    return kept.select("doc_id", F.col("size").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a keep-or-drop verdict on repetition inside each document."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold 10-word passages of benchmark items, and of which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word runs overlap by 85% or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), n=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight 3, 1, 2 to 150% of the corpus."""
    mixed = mixture.mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return mixture.words_taken(mixed)


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already holds."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"), least=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary, limit=1024)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 16, and among 17."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
