"""Text quality rules on repetition inside a document, from its suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.rolling import Words, mix, text_blocks

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
SHORTEST = 4
"""Repeats are looked for from this many words on (a power of two)."""
WINDOW = 8
"""Words count as repeated in runs of at least this many; shorter repeats are common in clean text."""


def longest_repeats(words: Words) -> np.ndarray:
    """For each word the length of the longest run starting there that its text holds twice.

    Lengths below SHORTEST count as 0. The suffix array comes from prefix
    doubling: level ``i`` ranks suffixes by their first ``2**i`` words, and only
    suffixes still tied go on. A suffix's longest repeat is the value of the
    innermost longest-common-prefix interval around it, hence the larger of the
    common prefixes with its two neighbours.
    """
    n = len(words)
    lengths = np.zeros(n, np.int64)
    if not n:
        return lengths
    room = words.room()
    own = mix(words.hashes + mix(words.text_of().astype(np.uint64)))  # no ties between texts
    _, group, size = np.unique(own, return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]
    tied = np.flatnonzero(size[group] > 1)
    levels, reach = [rank.astype(np.int32)], 1
    while len(tied):
        beyond = np.zeros(len(tied), np.int64)
        more = room[tied] > reach
        beyond[more] = rank[tied[more] + reach] + 1
        key = rank[tied] * (n + 1) + beyond
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        at = np.arange(len(tied))
        fresh = np.r_[True, key[1:] != key[:-1]]
        head = np.maximum.accumulate(np.where(fresh, at, 0))
        old = key // (n + 1)
        old_head = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        rank = rank.copy()
        rank[tied] = old + head - old_head
        levels.append(rank.astype(np.int32))
        alone = fresh & np.r_[fresh[1:], True]
        tied = tied[~alone]
        reach *= 2
    deep = SHORTEST.bit_length() - 1
    if len(levels) <= deep:
        return lengths
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[deep][a] == levels[deep][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for i in range(len(levels) - 1, -1, -1):
        at_a, at_b = a + common, b + common
        inside = np.maximum(at_a, at_b) < n
        same = inside & (levels[i][np.minimum(at_a, n - 1)] == levels[i][np.minimum(at_b, n - 1)])
        common += same.astype(np.int64) << i
    np.maximum.at(lengths, a, common)
    np.maximum.at(lengths, b, common)
    return lengths


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions the spans ``[i, i + lengths[i])`` cover together."""
    reach = np.arange(len(lengths)) + lengths
    return np.maximum.accumulate(reach) > np.arange(len(lengths)) if len(lengths) else lengths > 0


def repetition_rules(
    documents: DataFrame,
    min_words: int = 20,
    max_base_percent: int = 30,
    max_covered: float = 0.3,
    max_longest: int = 100,
) -> DataFrame:
    """Counts and a verdict for every document; null texts have no words.

    A document fails the base rule with fewer than ``min_words`` words, or when
    words in repeated 8-word windows exceed ``max_base_percent``. Otherwise it
    is kept if its maximal repeated runs of SHORTEST words or more cover at most
    ``max_covered`` of its characters and the longest has at most ``max_longest`` words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    counted = documents.select(
        "doc_id",
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        text.alias("text"),
    )
    passed = ["doc_id", "word_chars", "n_symbols", "n_dup_lines"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            lengths = longest_repeats(words)
            inside = covered(lengths)
            in_windows = covered(np.where(lengths >= WINDOW, lengths, 0))
            sums = lambda values: np.diff(np.r_[0, np.cumsum(values)][words.first])
            width = words.ends - words.starts
            share = sums(inside * width) / np.maximum(sums(width), 1)
            longest = np.zeros(block.num_rows, np.int64)
            np.maximum.at(longest, words.text_of(), lengths)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in passed), pa.array(words.counts), pa.array(sums(in_windows)), pa.array(share), pa.array(longest)],
                [*passed, "n_words", "n_repeat_words", "covered_share", "longest_repeat"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    measured = counted.mapInArrow(
        measure,
        f"doc_id {id_type}, word_chars long, n_symbols long, n_dup_lines long, "
        "n_words long, n_repeat_words long, covered_share double, longest_repeat long",
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_base_percent * F.col("n_words")
    )
    good = (F.col("covered_share") <= max_covered) & (F.col("longest_repeat") <= max_longest)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & good).alias("kept"), "covered_share", "longest_repeat",
    )
