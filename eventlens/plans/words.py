"""Word counts over the captured text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.progress import running_count
from eventlens.operators.ranking import top_n
from eventlens.operators.words import (
    WHITESPACE_CHARS,
    count_tokens,
    delimited_tokens,
    lower_words,
    token_occurrences,
)
from eventlens.sources.tables import read_table

TOP_WORDS = 20
# Lines per block of the running count: a frequent word occurs many times per
# line, so blocks are kept smaller than for one-row-per-position scans.
RUNNING_BLOCK_LINES = 1 << 16


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_feed").select("seq", "line")


def socket_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts: word, n."""
    return count_tokens(text_lines(spark, data_dir), lower_words(F.col("line")))


def batch_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of tokens split on single spaces."""
    return count_tokens(text_lines(spark, data_dir), delimited_tokens(F.col("line")))


def whitespace_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of tokens split on single white-space characters."""
    return count_tokens(text_lines(spark, data_dir), delimited_tokens(F.col("line"), WHITESPACE_CHARS))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word occurrence in arrival order with the word's running total."""
    occurrences = token_occurrences(text_lines(spark, data_dir), "seq", lower_words(F.col("line")))
    counted = running_count(occurrences, ["word"], "seq", ["seq", "pos"], block_rows=RUNNING_BLOCK_LINES)
    return counted.select("seq", "pos", "word", "running_n")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased words, by count then word."""
    counts = socket_word_count_job(spark, data_dir)
    ranked = top_n(counts, [F.col("n").desc(), F.col("word").asc()], TOP_WORDS)
    return ranked.select("rnk", "word", "n")
