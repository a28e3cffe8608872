"""Removal of lines that an earlier document already holds, with DataFrame operations only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_LINES = 1000
"""At most this many very frequent lines are settled ahead of the shuffle."""
HOT_SAMPLE = 0.01
"""Share of documents in which frequent lines are looked for; results do not depend on it."""

WHITE = " \t\n\x0b\f\r"
_IDENTITY = ["line_key", "line_check"]


def _lines(documents: DataFrame, least: int) -> DataFrame:
    """A row per line long enough to compare, by a 128-bit hash of its key."""
    lower = F.translate(F.btrim("line", F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "text_hash", "line_no", lower.alias("key"))
        .where(F.length("key") >= least)
        .select(
            "doc_id", "text_hash", "line_no",
            F.xxhash64("key").alias("line_key"), F.xxhash64(F.lit(1), "key").alias("line_check"),
        )
    )


def keep_bitmaps(documents: DataFrame, least: int = 10) -> DataFrame:
    """Which lines of each document to keep, as one sparse bitmap per document.

    A line's key is the line without white space at its ends, in lower case
    (A-Z only). Keys of at least ``least`` characters stay only in the document
    with the smallest id that holds them. Returns ``doc_id``, ``text_hash`` and
    ``keep``: a map from line number / 64 to 64 bits, set where the line stays.
    Blocks that keep all lines are left out, and so are documents that do.
    Rows without an id take no part; equal rows are one document.

    Lines are dealt by ranges of their hash and sorted by document and
    position, so the first holder streams by ahead of all others. The most
    frequent lines would fill a range each: their first holders come from a
    pre-aggregated table, and their rows spread by document.
    """
    lines = _lines(documents, least)
    frequent = (
        _lines(documents.sample(HOT_SAMPLE, seed=7), least)
        .groupBy(*_IDENTITY).count().orderBy(F.desc("count"), *_IDENTITY).limit(HOT_LINES)
        .select(*_IDENTITY)
    )
    settled = (
        lines.join(F.broadcast(frequent), _IDENTITY, "left_semi")
        .groupBy(*_IDENTITY).agg(F.min("doc_id").alias("settled_holder"))
    )
    spread = F.when(F.col("settled_holder").isNotNull(), F.col("doc_id"))
    dealt = (
        lines.join(F.broadcast(settled), _IDENTITY, "left")
        .withColumn("spread", spread)
        .repartitionByRange(*_IDENTITY, "spread")
    )
    stream = Window.partitionBy(*_IDENTITY, "spread").orderBy("doc_id", "line_no")
    holder = F.coalesce("settled_holder", F.first("doc_id").over(stream))
    dropped = dealt.withColumn("holder", holder).where(F.col("doc_id") > F.col("holder"))
    bits = F.bit_or(F.expr("shiftleft(1L, line_no % 64)"))
    return (
        dropped.groupBy("doc_id", "text_hash", F.expr("line_no div 64").alias("block"))
        .agg(F.bitwise_not(bits).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))
    )


def _kept(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set, or whose block is not in the bitmap."""

    def stays(_: Column, i: Column) -> Column:
        bits = F.element_at(keep, F.floor(i / 64))
        return bits.isNull() | (F.getbit(bits, F.pmod(i, F.lit(64))) == 1)

    return F.filter(lines, stays)


def drop_repeated_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Other columns than ``doc_id`` and ``text`` are left out. A null or empty
    text is one empty line, which stays.
    """
    bitmaps = keep_bitmaps(documents, least)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("keep").isNull(), lines).otherwise(_kept(lines, F.col("keep")))
    return (
        texts.join(bitmaps, ["doc_id", "text_hash"], "left")
        .select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
        .select(
            "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )
