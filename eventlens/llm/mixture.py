"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.lineage import written_once
from eventlens.llm.rolling import Words, mix, text_blocks

BLOCK_WORDS = 128
BLOCKS_PER_SHARD = 4096
"""Blocks in an output shard, on average."""
ORDER_GROUPS = 1024
"""The documents of a source are laid end to end in this many groups, each by one task."""


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for each key, one index at a time.

    Four Feistel rounds permute the next power of four; indexes that leave the
    range walk on until they are back inside it.
    """
    index, size = index.astype(np.uint64), size.astype(np.uint64)
    key = key.astype(np.int64).view(np.uint64)
    bits = np.ceil(np.log2(np.maximum(size, 2).astype(np.float64) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = index.copy()
    walking = np.arange(len(out))
    while len(walking):
        k, b, m = key[walking], bits[walking], mask[walking]
        left, right = out[walking] >> b, out[walking] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(k + np.uint64(turn))) & m)
        out[walking] = left << b | right
        walking = walking[out[walking] >= size[walking]]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mixture:
    """``documents``: each row with its size, its source's figures and its place in the source.
    ``blocks``: the mix itself, one row per block taken, with its output shard.
    ``pieces``: which words of which document each taken block holds."""

    documents: DataFrame
    blocks: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``), ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` of all words. No target exceeds ``repeats`` times the source; the
    excess goes to the others by weight. With sources sorted by size per weight
    the full ones come first, and the highest level any prefix allows is the
    words per weight that the rest get.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("source_no") - 1) % len(weights)) + 1)
    )
    cap = F.col("source_size") * float(repeats)
    by_room = Window.orderBy(cap / F.col("weight"), "source_no")
    all_rows = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(cap, F.max("level").over(all_rows) * F.col("weight")))
        .drop("level", "weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 1,
) -> Mixture:
    """Mix the documents of all sources so that each gives its target number of words.

    Words are runs without white space; null texts have none and are never
    taken. Each source is packed into blocks of BLOCK_WORDS words (the last may
    be shorter). A multinomial draw deals a source's blocks to output shards.
    Its slots map to blocks by a pseudorandom permutation, one for each pass
    over the source, and the last slot is cut so that the target is met to the
    word. The same input and seed give the same mix.
    """
    sized = written_once(documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_GROUPS)).alias("order_group"),
        F.xxhash64("doc_id", "source", "text").alias("row_hash"),
    ))
    by_group = sized.groupBy("source", "order_group").agg(F.sum("size").alias("group_size"))
    targets = source_targets(
        by_group.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights, share, repeats
    )
    before = Window.partitionBy("source").orderBy("order_group").rowsBetween(Window.unboundedPreceding, -1)
    named = targets.withColumnRenamed("source", "target_source")
    groups = (  # at most ORDER_GROUPS rows per source
        by_group.withColumn("group_start", F.coalesce(F.sum("group_size").over(before), F.lit(0)))
        .join(named, F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            F.col("source").alias("group_source"), F.col("order_group").alias("group_no"),
            "group_start", "source_no", "source_size", "target",
        )
    )
    inside = Window.partitionBy("source", "order_group").orderBy("doc_id", "row_hash")
    placed = written_once(
        sized.withColumn("place", F.row_number().over(inside))
        .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(groups, F.col("source").eqNullSafe(F.col("group_source")) & (F.col("order_group") == F.col("group_no")))
        .withColumn("start", F.col("start") + F.col("group_start"))
        .drop("group_source", "group_no", "group_start")
    )
    blocks = _blocks(targets, seed)
    held = (
        placed.where("size > 0")
        .select(
            "doc_id", "row_hash", "source_no", "order_group", "place", "start", "size",
            F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block"),
        )
    )
    head = F.col("block") * BLOCK_WORDS
    pieces = (
        held.join(blocks.hint("merge"), ["source_no", "block"])  # blocks grow with the input
        .withColumn("from_word", F.greatest(head - F.col("start"), F.lit(0)))
        .withColumn("to_word", F.least(head + F.col("words") - F.col("start"), F.col("size")))
        .where("from_word < to_word")
        .select("doc_id", "row_hash", "source_no", "order_group", "place", "shard", "slot", "pass", "from_word", "to_word")
    )
    return Mixture(placed, blocks, pieces)


def _blocks(targets: DataFrame, seed: int) -> DataFrame:
    """The blocks each output shard takes: ``shard, source_no, slot, pass, block, words``."""
    per_pass = f"CEIL(source_size / {BLOCK_WORDS})"
    rest = "(words_wanted - passes * source_size)"
    sources = (
        targets.where("source_size > 0")
        .withColumn("words_wanted", F.round("target").cast("long"))
        .withColumn("passes", F.expr("words_wanted div source_size"))
        .withColumn("slots", F.expr(f"passes * {per_pass} + CEIL({rest} / {BLOCK_WORDS})").cast("long"))
        .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / BLOCKS_PER_SHARD))
    )

    @F.pandas_udf("array<long>")
    def deal(source: pd.Series, slots: pd.Series, shards: pd.Series) -> pd.Series:
        draws = []
        for s, n, m in zip(source, slots, shards):
            rng = np.random.default_rng([seed, int(s)])
            draws.append(np.r_[0, np.cumsum(rng.multinomial(int(n), np.full(int(m), 1 / int(m))))])
        return pd.Series(draws)

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    dealt = (
        sources.withColumn("bounds", deal("source_no", "slots", "shards"))
        .select("*", F.posexplode("bounds").alias("shard", "slot_from"))
        .withColumn("slot_to", F.get("bounds", F.col("shard") + 1))
        .where("slot_from < slot_to").drop("bounds")
        .repartition("source_no", "shard")
        .select("*", F.explode(F.expr("sequence(slot_from, slot_to - 1)")).alias("slot"))
        .withColumn("pass", F.expr(f"slot div {per_pass}"))
        .withColumn("turn", F.expr(f"slot % {per_pass}"))
        .withColumn("full_blocks", F.expr(f"source_size div {BLOCK_WORDS}"))
    )
    key = F.xxhash64(F.lit(seed), "source_no", "pass")
    # The short block at a source's end, if any, has the last turn of each pass.
    size = F.greatest("full_blocks", F.lit(1))
    permuted = shuffled(F.least("turn", size - 1), size, key)
    block = F.when(F.col("turn") < F.col("full_blocks"), permuted).otherwise(F.col("full_blocks"))
    length = F.least(F.lit(BLOCK_WORDS), F.col("source_size") - F.col("block") * BLOCK_WORDS)
    wanted = F.when(F.col("pass") < F.col("passes"), F.lit(BLOCK_WORDS)).otherwise(F.expr(rest) - F.col("turn") * BLOCK_WORDS)
    return (
        dealt.withColumn("block", block.cast("long"))
        .select("shard", "source_no", "slot", "pass", "block", F.least(length, wanted).cast("long").alias("words"))
    )


def words_taken(mixture: Mixture) -> DataFrame:
    """For every document ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted."""
    row = ["source_no", "order_group", "place"]
    taken = mixture.pieces.groupBy(*row).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return mixture.documents.join(taken, row, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def _unused(name: str, taken: Sequence[str]) -> str:
    while name in taken:
        name += "_"
    return name


def mixed_texts(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """The mix as documents with the columns of ``documents``.

    A document appears once for each pass that takes any of its words, and its
    text holds just those words: unchanged if all are taken, else the taken
    stretches, joined by line breaks. ``n_chars`` follows the text.
    """
    names = documents.columns
    row_id, spans_of = _unused("row_hash", names), _unused("spans", names)
    taken = mixture.pieces.groupBy("row_hash", "source_no", "order_group", "place", "pass").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias(spans_of)
    ).select(F.col("row_hash").alias(row_id), spans_of)
    rows = documents.withColumn(row_id, F.xxhash64("doc_id", "source", "text"))
    distinct = rows.dropDuplicates([row_id])  # equal rows are interchangeable

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            texts = []
            for i, spans in enumerate(block.column(spans_of).to_pylist()):
                first, last = words.first[i], words.first[i + 1]
                merged: list[list[int]] = []
                for span in spans:
                    if merged and merged[-1][1] >= span["from_word"]:
                        merged[-1][1] = span["to_word"]
                    else:
                        merged.append([span["from_word"], span["to_word"]])
                if merged == [[0, last - first]]:
                    texts.append(block.column("text")[i].as_py())
                else:
                    parts = (words.data[words.starts[first + a] : words.ends[first + b - 1]] for a, b in merged)
                    texts.append("\n".join(part.tobytes().decode() for part in parts))
            columns = [pa.array(texts, pa.string()) if c == "text" else block.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = distinct.join(taken, row_id).select(*names, spans_of)
    mixed = joined.mapInArrow(cut, documents.schema)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else mixed
