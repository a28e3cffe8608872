"""Near-duplicate documents by an exact Jaccard join on word n-grams.

All n-grams have one global order. Two sets that are similar enough share one
of the first few n-grams of either, so those are the only ones compared across
documents. Candidates are then verified by vertical partitions: the order is
cut into fragments, each fragment counts its part of a pair's overlap, and the
parts are summed. Texts with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.bitmap import mark, marked
from eventlens.llm.components import connected
from eventlens.llm.lineage import written_once
from eventlens.llm.rolling import SMALL_BLOCK_BYTES, Runs, Words, text_blocks
from eventlens.session import small_arrow_batches

SKETCH_BITS = 25
"""The frequency sketch grows with the n-grams, up to 2**25 cells of a byte, and goes to every task."""
PART_BITS = range(4, 15)
PART_GRAMS = 1 << 20
"""N-grams are counted by hash range, about so many in each."""
PACKED_GRAMS = 1 << 19
"""A task sends its n-grams to the hash ranges whenever it has so many."""
FRAGMENT_BITS = 3
WANTED_BITS = 26
BITMAP_BITS = range(20, 31)
"""Recurring n-grams and texts to compare are marked in bitmaps of 16 bits each, from 128 kB to 128 MB."""


def _shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order of text and hash, and where each text starts.

    A text with fewer than ``n`` words has its whole word sequence as its only n-gram.
    """
    words = Words(column, lower=True)
    room, at = words.room(), np.arange(len(words))
    whole = (words.counts < n)[words.text_of()] & np.isin(at, words.first)
    start = at[(room >= n) | whole]
    hashes = Runs(words.hashes).hashes(start, start + np.minimum(n, room[start]))
    owner = words.text_of()[start]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(column) + 1))


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each text's set; documents with equal sets are one from here on."""
    return Runs(hashes).hashes(first[:-1], first[1:]).view(np.int64)


def _within(bits: int, limits: range) -> int:
    return min(max(bits, limits[0]), limits[-1])


def _bits(marks: int) -> int:
    return _within(marks.bit_length() + 4, BITMAP_BITS)


def _leads(members: DataFrame) -> Broadcast:
    """A bitmap of one document for each set, by the hash of its id."""
    first = members.groupBy("set_id").agg(F.min(F.xxhash64("doc_id")).alias("id_hash"))
    return members.sparkSession.sparkContext.broadcast(mark(first, "id_hash", _bits(members.count())))


def _distinct_blocks(batches: Iterator[pa.RecordBatch], leads: Broadcast) -> Iterator[pa.RecordBatch]:
    """Blocks of texts without those whose set another text stands for; a few of them may remain."""
    for block in text_blocks(batches, size=SMALL_BLOCK_BYTES):
        block = block.filter(pa.array(marked(leads.value, block.column("id_hash").to_numpy())))
        if block.num_rows:
            yield block


def _gathered(pieces: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The same values in arrays of PACKED_GRAMS or a little more."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= PACKED_GRAMS:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _counted(
    texts: DataFrame, leads: Broadcast, part_bits: int,
    choose: Callable[[pa.RecordBatch], np.ndarray], sum_up: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count the n-grams that ``choose`` takes from each block of texts; what ``sum_up`` makes of each hash range, end to end.

    Some blocks at a time send a range their distinct n-grams, as the 32 hash
    bits after the range's own, and their counts, so no n-gram is too common for
    a task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chosen in _gathered(choose(block) for block in _distinct_blocks(batches, leads)):
            grams, counts = np.unique(chosen, return_counts=True)
            cuts = np.searchsorted(grams >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1))
            rest = (grams << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
            parts, counts = np.flatnonzero(np.diff(cuts)), counts.astype(np.uint32)
            cut = lambda values: pa.array([values[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), cut(rest), cut(counts)], ["part", "grams", "counts"])

    def add(table: pa.Table) -> pa.Table:
        grams, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("grams", "counts"))
        order = np.argsort(grams)
        grams = grams[order]
        fresh = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        found = sum_up(grams[fresh], np.add.reduceat(counts[order].astype(np.int64), fresh))
        return pa.table({"part": table.column("part")[:1], "found": pa.array([found.tobytes()], pa.binary())})

    packed = texts.mapInArrow(pack, "part int, grams binary, counts binary")
    nothing = sum_up(np.empty(0, np.uint32), np.empty(0, np.int64))
    whole = np.tile(nothing, 1 << part_bits)
    for part, found in packed.groupBy("part").applyInArrow(add, "part int, found binary").collect():
        whole[part * len(nothing) : (part + 1) * len(nothing)] = np.frombuffer(found, nothing.dtype)
    return whole


def _frequencies(texts: DataFrame, leads: Broadcast, n: int, grams: int, part_bits: int) -> np.ndarray:
    """Order of magnitude of how many sets hold an n-gram, by the top bits of its hash; 0 for rare ones.

    Only the most frequent n-grams of each hash range enter the sketch, for an
    eighth of its cells. The many rare ones would fill it up as the input grows.
    """
    bits = max(min(grams.bit_length() - 4, SKETCH_BITS), part_bits)

    def rate(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        cells = np.zeros(1 << (bits - part_bits), np.uint8)
        levels = np.ceil(np.log2(counts + 1)).astype(np.uint8)
        above = len(levels) - np.cumsum(np.bincount(levels, minlength=65))
        often = levels > max(int(np.argmax(above <= len(cells) // 8)), 1)
        np.maximum.at(cells, found[often].astype(np.int64) >> (32 - bits + part_bits), levels[often])
        return cells

    return _counted(texts, leads, part_bits, lambda block: _shingles(block.column("text"), n)[0], rate)


def _first_grams(
    block: pa.RecordBatch, n: int, percent: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first n-grams of each set in the global order, rare ones first, and the text of each.

    Also the id, size and heat of each text's set.
    """
    hashes, first = _shingles(block.column("text"), n)
    ids, sizes = _set_ids(hashes, first), np.diff(first)
    chosen = np.zeros(len(ids), bool)
    chosen[np.unique(ids, return_index=True)[1]] = True
    chosen &= sizes > 0
    owner = np.repeat(np.arange(len(ids)), sizes)
    level = levels[hashes >> np.uint64(65 - len(levels).bit_length())]
    order = np.lexsort((hashes, level, owner))
    length = np.where(chosen, sizes - -(-percent * sizes // 100) + 1, 0)
    place = np.arange(len(hashes)) - first[owner]
    keep = order[place < length[owner]]
    own = owner[keep]
    return hashes[keep], own, ids, sizes, np.bincount(own, level[keep], len(ids)) / np.maximum(length, 1)


def _prefixes(
    texts: DataFrame, leads: Broadcast, n: int, percent: int, levels: np.ndarray, recurring: np.ndarray | None = None
) -> DataFrame:
    """The first n-grams of each set in the global order; only marked ones if ``recurring`` is given.

    ``heat`` is high for sets whose first n-grams are frequent ones: the text
    that a group of near copies has in common, not the changes of each copy.
    ``shared`` counts the rows of the set from this one on.
    """
    shared = texts.sparkSession.sparkContext.broadcast((levels, recurring))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, recurring = shared.value
        for block in _distinct_blocks(batches, leads):
            grams, own, ids, sizes, heat = _first_grams(block, n, percent, levels)
            if recurring is not None:
                again = marked(recurring, grams)
                grams, own = grams[again], own[again]
            left = np.searchsorted(own, own, "right") - np.arange(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(ids[own]), pa.array(sizes[own]), pa.array(heat[own]), pa.array(left)],
                ["gram", "set_id", "size", "heat", "shared"],
            )

    return texts.mapInArrow(cut, "gram long, set_id long, size long, heat double, shared long")


def _recurring(
    texts: DataFrame, leads: Broadcast, n: int, percent: int, levels: np.ndarray, grams: int, part_bits: int
) -> np.ndarray:
    """A bitmap of the first n-grams that several sets have; all others match nothing and stay where they are."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)
    bits = _within((grams * (100 - percent) // 100).bit_length() + 1, BITMAP_BITS)

    def mark_several(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        places = np.zeros(1 << (bits - part_bits), bool)
        places[found[counts > 1].astype(np.int64) >> (32 - bits + part_bits)] = True
        return np.packbits(places, bitorder="little").view(np.uint64)

    return _counted(texts, leads, part_bits, lambda block: _first_grams(block, n, percent, shared.value)[0], mark_several)


def _fits(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` can be similar enough, by size and by shared first n-grams.

    Apart from the first n-grams that both have, at most ``percent`` of one
    set's n-grams can be common. ``x_shared`` counts the first n-grams of ``x``,
    from the one at hand on, that any other set has among its own, or more. A
    similar pair passes at the first n-gram it has in common.
    """
    small, large = F.least("x_size", "y_size"), F.greatest("x_size", "y_size")
    most = F.least("x_shared", "y_shared") + F.ceil(percent * large / 100) - 1
    enough = (100 + percent) * most >= percent * (small + large)
    return (F.col("x") != F.col("y")) & (100 * small >= percent * large) & enough


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` with their sizes, from ``x, x_size, y, y_size``."""
    swap = F.col("x") < F.col("y")
    return rows.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
        F.when(swap, F.col("x_size")).otherwise(F.col("y_size")).alias("a_size"),
        F.when(swap, F.col("y_size")).otherwise(F.col("x_size")).alias("b_size"),
    ).distinct()


def _linked(texts: DataFrame, leads: Broadcast, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs whose overlap, counted by fragment and summed, reaches the similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    shared = texts.sparkSession.sparkContext.broadcast(mark(wanted, "set_id", WANTED_BITS))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _distinct_blocks(batches, leads):
            hashes, first = _shingles(block.column("text"), n)
            ids = _set_ids(hashes, first)
            known = marked(shared.value, ids)
            lead = np.zeros(len(ids), bool)
            lead[np.unique(ids, return_index=True)[1]] = True
            out: tuple[list, list, list] = ([], [], [])
            for i in np.flatnonzero(known & lead & (np.diff(first) > 0)):
                own = hashes[first[i] : first[i + 1]]
                cuts = np.searchsorted(own >> np.uint64(64 - FRAGMENT_BITS), np.arange((1 << FRAGMENT_BITS) + 1))
                for f in np.flatnonzero(np.diff(cuts)):
                    out[0].append(ids[i])
                    out[1].append(f)
                    out[2].append(own[cuts[f] : cuts[f + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.list_(pa.int64()))],
                ["set_id", "fragment", "grams"],
            )

    parts = texts.mapInArrow(fragments, "set_id long, fragment int, grams array<long>")
    parts = parts.dropDuplicates(["set_id", "fragment"])
    left = parts.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("a_grams"))
    right = parts.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("b_grams"))
    both = F.sum(F.size(F.array_intersect("a_grams", "b_grams")))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy("a", "b", "a_size", "b_size").agg(both.alias("overlap"))
        .where(100 * F.col("overlap") >= percent * (F.col("a_size") + F.col("b_size") - F.col("overlap")))
        .select("a", "b")
    )


def near_duplicate_groups(documents: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """For every document the size of its n-gram set and the smallest id it is linked with.

    Documents link when their sets of distinct ``n``-word runs (case of A-Z
    does not matter) overlap in ``percent`` of their union or more. Documents
    without words link with nothing. Returns ``doc_id, n_shingles, component_id``.

    The members of a bucket (one n-gram) are first compared with its hottest
    set only. Whoever is not in that set's component then meets all members of
    other components, so no link between components is lost, and no group of
    near copies is expanded into all its pairs.
    """
    with small_arrow_batches(documents.sparkSession):
        return _groups(documents, n, percent)


def _groups(documents: DataFrame, n: int, percent: int) -> DataFrame:
    texts = documents.where("text IS NOT NULL").select("text", F.xxhash64("doc_id").alias("id_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=SMALL_BLOCK_BYTES):
            hashes, first = _shingles(block.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(_set_ids(hashes, first)), pa.array(np.diff(first))],
                ["doc_id", "set_id", "n_shingles"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    members = written_once(
        documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, set_id long, n_shingles long")
    )
    leads = _leads(members)
    grams = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    part_bits = _within((grams // PART_GRAMS).bit_length(), PART_BITS)
    levels = _frequencies(texts, leads, n, grams, part_bits)
    recurring = _recurring(texts, leads, n, percent, levels, grams, part_bits)
    prefixes = _prefixes(texts, leads, n, percent, levels, recurring)
    bucket = Window.partitionBy("gram")
    buckets = written_once(
        prefixes.repartition("gram").distinct()
        .select(
            "gram", "set_id", "size", "shared", F.max(F.struct("heat", "size", "set_id", "shared")).over(bucket).alias("hub"),
            F.min("set_id").over(bucket).alias("low"), F.max("set_id").over(bucket).alias("high"),
        )
        .where("low < high")
        .selectExpr("gram", "set_id", "size", "shared", "hub.set_id hub", "hub.size hub_size", "hub.shared hub_shared")
    )
    to_hub = buckets.selectExpr(
        "set_id x", "size x_size", "shared x_shared", "hub y", "hub_size y_size", "hub_shared y_shared"
    )
    stars = written_once(_pairs(to_hub.where(_fits(percent))))
    links = written_once(_linked(texts, leads, stars, n, percent))
    groups = connected(links)
    label = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    labelled = written_once(
        buckets.join(label("set_id"), "set_id", "left").join(label("hub"), "hub", "left")
        .select(
            "gram", "set_id", "size", "shared", F.coalesce("set_id_component", "set_id").alias("own"),
            F.coalesce("hub_component", "hub").alias("main"),
        )
    )
    apart = labelled.where("own != main").selectExpr("gram", "set_id x", "size x_size", "shared x_shared", "own x_own")
    others = labelled.selectExpr("gram", "set_id y", "size y_size", "shared y_shared", "own y_own")
    meeting = apart.join(others, "gram").where(F.expr("x_own != y_own") & _fits(percent))
    across = _pairs(meeting).join(stars, ["a", "b"], "left_anti")
    more = _linked(texts, leads, written_once(across), n, percent)
    groups = connected(written_once(links.union(more)))
    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"),
    )
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
