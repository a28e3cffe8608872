"""Finding windows of a text that another place in the corpus also holds.

Comparing every window of every text takes one row per word or byte. Instead
each window picks the smallest hash among its short grams, its anchor. Equal
windows pick alike, so only windows whose anchor occurs elsewhere can repeat:

1. count anchors over all texts, and mark those that recur in a bitmap of bounded
   size, small enough to send to every task whatever the corpus;
2. cut out the stretches of text around marked anchors and deal them to shards
   by anchor, so that equal windows meet in one shard;
3. let each shard find its repeated windows exactly.

A bitmap that fills up marks more anchors than recur, which costs time but
never a repeat. Equal stretches of a block travel once; other uses of them are
rows without text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bitmap import mark, marked
from eventlens.llm.lineage import written_once
from eventlens.llm.rolling import Runs, Words, byte_values, mix, text_blocks, text_bytes

BITMAP_BITS = range(20, 31)
"""Recurring anchors are marked in a bitmap of 32 bits each or more, from 128 kB to 128 MB."""
SHARD_BYTES = 4 << 20
"""Text that one shard compares, on average. Sorting its suffixes takes about 60 times as much memory."""


@dataclass(frozen=True)
class Unit:
    """What a text is a sequence of, and how long a repeated window is.

    ``words``: windows of words, else of bytes. ``within``: a window repeats
    also when it starts earlier in the same document.
    """

    words: bool
    length: int
    gram: int
    within: bool

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash values of the symbols, first symbol of each text, byte starts and ends, and the bytes."""
        if self.words:
            words = Words(column)
            return words.hashes, words.first, words.starts, words.ends, words.data
        data, offsets = text_bytes(column)
        places = np.arange(len(data) + 1)
        return byte_values(data), offsets, places[:-1], places[1:], data


def anchored_runs(unit: Unit, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: anchors, run starts and stops, and the runs' texts."""
    none = np.empty(0, np.int64)
    if len(values) < unit.length:
        return none.view(np.uint64), none, none, none
    grams = Runs(values).windows(unit.gram)
    least, have, span = grams, 1, unit.length - unit.gram + 1
    while have < span:
        step = min(have, span - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    inside = np.zeros(len(values) + 1, np.int8)
    last = first[1:] - unit.length + 1
    fits = last > first[:-1]
    np.add.at(inside, first[:-1][fits], 1)
    np.add.at(inside, last[fits], -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(windows):
        return none.view(np.uint64), none, none, none
    before = windows[1:] - 1
    changes = (windows[:-1] != before) | (least[windows[1:]] != least[before]) | (grams[before] == least[before])
    changes |= np.isin(windows[1:], first, assume_unique=False) if len(first) > 2 else False
    heads = np.flatnonzero(np.r_[True, changes])
    starts = windows[heads]
    stops = windows[np.r_[heads[1:], len(windows)] - 1] + 1
    # The smallest hashes crowd at the low end; mixed again, they fill a bitmap evenly.
    return mix(least[starts]), starts, stops, np.searchsorted(first, starts, "right") - 1


def _recurring(texts: DataFrame, unit: Unit) -> DataFrame:
    """Anchors that occur more than once (in more than one text, unless repeats within a text count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, first, *_ = unit.symbols(block.column("text"))
            anchors, _, _, owner = anchored_runs(unit, values, first)
            if not unit.within:
                order = np.lexsort((owner, anchors))
                anchors, owner = anchors[order], owner[order]
                anchors = anchors[np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])][: len(anchors)]]
            anchors, n = np.unique(anchors, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counted = texts.select("text").mapInArrow(count, "anchor long, n long")
    return counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")


def _stretches(texts: DataFrame, unit: Unit, bitmap: np.ndarray) -> DataFrame:
    """The text around marked anchors, once per block, and a row for each use of it."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, first, begins, ends, data = unit.symbols(block.column("text"))
            anchors, starts, stops, owner = anchored_runs(unit, values, first)
            chosen = marked(shared.value, anchors)
            anchors, starts, stops, owner = anchors[chosen], starts[chosen], stops[chosen], owner[chosen]
            if not len(starts):
                continue
            finish = stops + unit.length - 1
            stretch = Runs(values).hashes(starts, finish)
            ids = block.column("doc_id").to_numpy()[owner]
            order = np.lexsort((starts - first[owner], ids, stretch))
            stretch, anchors, ids = stretch[order], anchors[order], ids[order]
            starts, stops, finish, owner = starts[order], stops[order], finish[order], owner[order]
            leads = np.r_[True, stretch[1:] != stretch[:-1]]
            raw = data.tobytes()
            texts = [raw[a:b] if lead else None for a, b, lead in zip(begins[starts].tolist(), ends[finish - 1].tolist(), leads.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(ids, pa.int64()),
                    pa.array(starts - first[owner]), pa.array(texts, pa.binary()),
                ],
                ["anchor", "stretch", "doc_id", "start", "piece"],
            )

    return texts.mapInArrow(cut, "anchor long, stretch long, doc_id long, start long, piece binary")


Classify = Callable[[list[bytes], Unit], tuple[np.ndarray, np.ndarray]]
"""Takes stretches of text. Returns a number for each of their windows, equal for
equal windows, and the first window of each stretch (one more for the end)."""


def _spans(stretches: Iterator[pa.RecordBatch], unit: Unit, classify: Classify) -> Iterator[pa.RecordBatch]:
    """Solve one shard: stretches with text come first, further uses of them after."""
    known: list[pa.RecordBatch] = []
    solved = None
    for batch in stretches:
        full = batch.num_rows - batch.column("piece").null_count
        if full:
            known.append(batch.slice(0, full))
        if full == batch.num_rows:
            continue
        solved = solved or _holders(pa.Table.from_batches(known), unit, classify)
        yield from _repeated(batch.slice(full), unit, *solved)
    if known:
        solved = solved or _holders(pa.Table.from_batches(known), unit, classify)
        for batch in known:
            yield from _repeated(batch, unit, *solved)


def _holders(table: pa.Table, unit: Unit, classify: Classify) -> tuple[np.ndarray, ...]:
    """Distinct stretches in order of their hash, and the first place of each of their windows."""
    stretch = table.column("stretch").to_numpy()
    ids, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    order = np.lexsort((start, ids, stretch))
    lead = order[np.r_[True, stretch[order][1:] != stretch[order][:-1]]]
    pieces = table.column("piece").take(pa.array(lead)).to_pylist()
    first = np.r_[0, np.cumsum([(len(piece.split()) if unit.words else len(piece)) - unit.length + 1 for piece in pieces])]
    # Windows of one stretch all differ, so an anchor with a single stretch has nothing to compare.
    _, group, members = np.unique(table.column("anchor").to_numpy()[lead], return_inverse=True, return_counts=True)
    contested = members[group] > 1
    classes = -1 - np.arange(first[-1])
    if contested.any():
        numbers, _ = classify([piece for piece, c in zip(pieces, contested.tolist()) if c], unit)
        classes[np.repeat(contested, np.diff(first))] = numbers - numbers.min()
    own = np.repeat(np.arange(len(lead)), np.diff(first))
    doc, at = ids[lead][own], start[lead][own] + np.arange(len(classes)) - first[own]
    by_place = np.lexsort((at, doc, classes))
    fresh = np.r_[True, np.diff(classes[by_place]) != 0][: len(classes)]
    head = by_place[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
    holder_doc, holder_at = np.empty_like(doc), np.empty_like(at)
    holder_doc[by_place], holder_at[by_place] = doc[head], at[head]
    return stretch[lead], first, holder_doc, holder_at


def _repeated(
    uses: pa.RecordBatch, unit: Unit, stretch: np.ndarray, first: np.ndarray, holder_doc: np.ndarray, holder_at: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Spans of each use whose windows have an earlier holder."""
    which = np.searchsorted(stretch, uses.column("stretch").to_numpy())
    ids, start = uses.column("doc_id").to_numpy(), uses.column("start").to_numpy()
    n = (first[1:] - first[:-1])[which]
    own = np.repeat(np.arange(len(which)), n)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
    window = first[which][own] + offset
    repeated = holder_doc[window] < ids[own]
    if unit.within:
        repeated |= (holder_doc[window] == ids[own]) & (holder_at[window] < start[own] + offset)
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return
    breaks = np.flatnonzero((np.diff(hit) != 1) | (own[hit][1:] != own[hit][:-1]))
    heads, tails = hit[np.r_[0, breaks + 1]], hit[np.r_[breaks, len(hit) - 1]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[own[heads]], pa.int64()), pa.array(start[own[heads]] + offset[heads]), pa.array(start[own[tails]] + offset[tails] + unit.length)],
        ["doc_id", "start", "stop"],
    )


def hashed_windows(pieces: list[bytes], unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Classify windows by a 64-bit hash."""
    values, first, *_ = unit.symbols(pa.array(pieces, pa.binary()).cast(pa.large_binary()))
    counts = np.diff(first) - unit.length + 1
    offsets = np.r_[0, np.cumsum(counts)]
    own = np.repeat(np.arange(len(pieces)), counts)
    at = first[own] + np.arange(len(own)) - offsets[own]
    return Runs(values).hashes(at, at + unit.length).view(np.int64), offsets


def repeated_spans(documents: DataFrame, unit: Unit, classify: Classify) -> DataFrame:
    """``doc_id`` and ``spans`` (start and stop, in words or bytes) that repeat earlier text.

    Rows without id or text take no part.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    recurring = written_once(_recurring(texts, unit))
    anchors, uses = recurring.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bitmap = mark(recurring, "anchor", min(max(anchors.bit_length() + 5, BITMAP_BITS[0]), BITMAP_BITS[-1]))
    size = uses * 2 * unit.length * (7 if unit.words else 1)
    shards = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    dealt = _stretches(texts, unit, bitmap).repartition(shards, "anchor").sortWithinPartitions(F.col("piece").isNull())
    spans = dealt.mapInArrow(
        lambda batches: _spans(batches, unit, classify), "doc_id long, start long, stop long"
    )
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
