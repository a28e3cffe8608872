"""From raw documents to sharded training text, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; ``run``
writes that as Parquet to the shared checkpoint folder and reads it again, so a
lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, language, mixture, near_duplicates, sharding
from eventlens.session import scratch_path

SHARDS = 16
# Columns that the language and shard stages add; a column of the documents by
# the same name is set aside as ``document_<name>`` meanwhile.
LANGUAGE_COLUMNS = ("lang_pred", "score", "rejected")
SHARD_COLUMNS = ("size", "text_crc32", "shard", "slot", "grown_shard", "numbering_group", "row", "base")


def _set_aside(docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return docs.withColumnsRenamed({c: f"document_{c}" for c in names})


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language of the text."""
    own = _set_aside(docs, LANGUAGE_COLUMNS)
    others = tuple(c for c in own.columns if c not in ("doc_id", "lang"))
    found = language.identify(own, language.fit(docs), keep=others).where(~F.col("rejected"))
    return found.withColumn("lang", F.col("lang_pred")).select(own.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group whose 5-word runs overlap by 80% or more."""
    groups = near_duplicates.near_duplicate_groups(docs, n=5, percent=80)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontaminate.benchmark_hits(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the words its weight asks for, some more than once."""
    return mixture.mixed_texts(docs, mixture.mix_sources(docs))


def into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    own = _set_aside(docs, SHARD_COLUMNS)
    return sharding.assign_shards(own, SHARDS, keep=[c for c in own.columns if c != "doc_id"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
