"""Benchmark passages in a corpus, found by winnowed fingerprints; DataFrame operations only."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.lineage import written_once

WINDOW = 10
"""Shared words that count as contamination."""
GRAM = 5
"""Fingerprints are hashes of this many words; each window selects the smallest of its own."""
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]++"
"""Runs of digits, lower-case letters and all characters beyond ASCII. Java matches
these ranges about nine times as fast as the complement of all others."""
WORD_ANY_CASE = WORD.replace("a-z", "A-Za-z")


def _barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Fix the values of columns, so that later lambdas look them up instead of working them out anew."""
    others = [c for c in rows.columns if c not in columns]
    return rows.select(*others, F.inline(F.array(F.struct(*columns))))


def _hash_pair(x: Column, y: Column) -> Column:
    return F.xxhash64(x, y)


def _combine(a: Column, b: Column, shift: int, how) -> Column:
    """``how(a[i], b[i + shift])`` for every ``i`` that both have."""
    n = F.greatest(F.size(b) - shift, F.lit(0))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, shift + 1, n), how)


def _with_windows(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Add the hash of every run of ``length`` words, from the column ``words`` of word hashes."""
    rows, have = rows.withColumn(name, F.col("words")), 1
    while have < length:
        whole = 2 * have <= length  # else close the gap word by word
        other = F.col(name if whole else "words")
        rows = _barrier(rows.withColumn(name, _combine(F.col(name), other, have, _hash_pair)), name)
        have += have if whole else 1
    return rows


def _word_hashes(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def fingerprints(rows: DataFrame) -> DataFrame:
    """Winnow the texts whose word hashes are in ``words``.

    Every window of WINDOW words selects the smallest hash among its runs of
    GRAM words. Equal windows select alike, so a shared window always shares a
    fingerprint. Neighbouring windows mostly select the same run and become one
    row: ``fingerprint``, ``at`` (first window) and ``windows`` (their hashes).
    """
    others = [c for c in rows.columns if c != "words"]
    rows = _with_windows(rows, GRAM, "least")
    windows = _combine(F.col("least"), F.col("least"), WINDOW - GRAM, _hash_pair)
    rows = _barrier(rows.withColumn("windows", windows), "windows")
    have, span = 1, WINDOW - GRAM + 1
    while have < span:
        step = min(have, span - have)
        smaller = _combine(F.col("least"), F.col("least"), step, lambda x, y: F.least(x, y))
        rows, have = _barrier(rows.withColumn("least", smaller), "least"), have + step
    rows = rows.drop("words")
    changes = F.filter(
        F.sequence(F.lit(0), F.size("least") - 1),
        lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1)),
    )
    rows = _barrier(rows.where(F.size("least") > 0).withColumn("heads", changes), "least", "windows", "heads")
    runs = F.transform(
        F.col("heads"),
        lambda head, k: F.struct(
            F.get("least", head).alias("fingerprint"), head.alias("at"),
            F.slice("windows", head + 1, F.coalesce(F.get("heads", k + 1), F.size("least")) - head).alias("windows"),
        ),
    )
    return rows.select(*others, F.inline(runs))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Windows of benchmark items found in documents: ``doc_id, text_hash, at, length, item_id``.

    Items with fewer than WINDOW words are one window of their own length; to
    miss none, documents offer every run of that length.
    """
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _word_hashes(F.col("text")).alias("words")
    )
    texts = _barrier(texts, "words")
    items = benchmark.where("text IS NOT NULL").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _word_hashes(F.col("text")).alias("words")
    )
    long_items = fingerprints(items).select("item_id", "fingerprint", F.explode("windows").alias("window")).distinct()
    hits = [
        fingerprints(texts)
        .join(long_items.select("fingerprint").distinct(), "fingerprint", "left_semi")
        .select("doc_id", "text_hash", "at", F.posexplode("windows").alias("k", "window"))
        .join(long_items.select("window", "item_id"), "window")
        .select("doc_id", "text_hash", (F.col("at") + F.col("k")).alias("at"), F.lit(WINDOW).alias("length"), "item_id")
    ]
    short = items.where(F.size("words").between(1, WINDOW - 1))
    for (length,) in sorted(short.select(F.size("words")).distinct().collect()):  # fewer than WINDOW rows
        whole = _with_windows(short.where(F.size("words") == length), length, "window")
        hits.append(
            _with_windows(texts, length, "windows")
            .select("doc_id", "text_hash", F.posexplode("windows").alias("at", "window"))
            .join(whole.select("item_id", F.get("window", F.lit(0)).alias("window")).distinct(), "window")
            .select("doc_id", "text_hash", "at", F.lit(length).alias("length"), "item_id")
        )
    return reduce(DataFrame.unionByName, hits)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document its words, the words inside benchmark windows, and the items they are from.

    Case of A-Z does not matter. Null texts have no words; items without an id
    count under the empty id. Returns ``doc_id, text_hash, n_words, n_hit, items``.
    """
    hits = written_once(benchmark_hits(documents, benchmark))
    row = ["doc_id", "text_hash"]
    words = (
        hits.select(*row, F.explode(F.expr("sequence(at, at + length - 1)")).alias("word")).distinct()
        .groupBy(*row).agg(F.count("*").alias("n_hit"))
    )
    items = hits.select(*row, "item_id").distinct().groupBy(*row).agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    found = words.join(items, row).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit", "items")
    return (
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"),
        )
        .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
        .select(*row, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
