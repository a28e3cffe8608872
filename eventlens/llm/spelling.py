"""Spelling variants: words one edit apart, and the common word that a rare one stands for.

The vocabulary is put into blocked Bloom filters, one for each word length,
which go to every task. Each task makes the single edits of its words as
hashes and looks them up there; only edits that may be words are written out
and joined with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.lineage import written_once
from eventlens.llm.rolling import mix, text_blocks, text_bytes

LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint32)
"""Code points of words once A-Z are lower-cased: a-z, and U+00C0 to U+00FF as they are."""
BITS_PER_WORD = 32
FILTER_BITS = 1 << 29
"""All filters together have at most 64 MB; a larger vocabulary is looked up part by part."""
BLOCKS_PER_GROUP = 1 << 16
WORDS_HELD = 1 << 20
EDITS_AT_ONCE = 1 << 21

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_VALUES = np.zeros(256, np.uint64)
_VALUES[LETTERS] = np.random.default_rng(7).integers(1, 1 << 63, len(LETTERS), dtype=np.uint64)


class LetterRuns:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF in a block of texts, as byte ranges of ``data``."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = text_bytes(column)
        lead = self.data == 0xC3  # first byte of U+00C0 to U+00FF, and of nothing else
        inside = lead | (((self.data | 0x20) >= 0x61) & ((self.data | 0x20) <= 0x7A) & (self.data < 0x80))
        inside[1:] |= lead[:-1]
        change = np.diff(np.r_[False, inside, False].view(np.int8))
        breaks = self.offsets[1:-1]
        breaks = np.unique(breaks[(breaks > 0) & (breaks < len(inside))])
        breaks = breaks[inside[breaks - 1] & inside[breaks]]  # one text ends and the next begins with a letter
        self.starts = np.sort(np.r_[np.flatnonzero(change == 1), breaks])
        self.ends = np.sort(np.r_[np.flatnonzero(change == -1), breaks])
        self._leads = np.r_[0, np.cumsum(lead)]

    @property
    def lower(self) -> np.ndarray:
        capital = (self.data >= 0x41) & (self.data <= 0x5A)
        return self.data + capital.view(np.uint8) * np.uint8(0x20)

    @property
    def lengths(self) -> np.ndarray:
        """Code points of each run."""
        return self.ends - self.starts - (self._leads[self.ends] - self._leads[self.starts])

    def words(self, least: int) -> pa.Array:
        """Lower-cased runs of at least ``least`` code points."""
        long = self.lengths >= least
        starts, sizes = self.starts[long], (self.ends - self.starts)[long]
        offsets = np.r_[0, np.cumsum(sizes)]
        picked = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.lower[picked])]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)


def vocabulary(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n``: how often each occurs in all texts together."""

    def counted(words: list[pa.Array]) -> pa.RecordBatch:
        found = pa.chunked_array(words, pa.large_string()).value_counts()
        return pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []
        for block in text_blocks(batches):
            held.append(LetterRuns(block.column("text")).words(least_length))
            if sum(map(len, held)) >= WORDS_HELD:
                yield counted(held)
                held = []
        yield counted(held)

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _hashes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each letter at its place, and the powers that places weigh with."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(points.shape[1], _STEP)], dtype=np.uint64)
    return _VALUES[points] * powers[:-1], powers


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word sets up to five bits, all in one block of 64."""
    mixed = mix(hashes)
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def _filters(words: DataFrame, totals: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length, at most FILTER_BITS together."""
    sizes = {length: max(1, n * BITS_PER_WORD // 64) for length, n in totals.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                own = batch.column("word").filter(pa.array(lengths == length)).to_pylist()
                block, bits = _block_and_bits(_hashes(_code_points(own))[0].sum(axis=1, dtype=np.uint64), sizes[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), length), pa.int32()), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    def pack(table: pa.Table) -> pa.Table:
        length, part = table.column("length")[0].as_py(), table.column("part")[0].as_py()
        own = np.zeros(BLOCKS_PER_GROUP, np.int64)
        own[table.column("block").to_numpy() % BLOCKS_PER_GROUP] = table.column("bits").to_numpy()
        return pa.table({"length": pa.array([length], pa.int32()), "part": pa.array([part], pa.int64()), "blocks": [own.tobytes()]})

    blocks = words.mapInArrow(fill, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    packed = blocks.withColumn("part", F.expr(f"block div {BLOCKS_PER_GROUP}")).groupBy("length", "part").applyInArrow(
        pack, "length int, part long, blocks binary"
    )
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for length, part, found in packed.toLocalIterator():  # FILTER_BITS in all
        own = filters[length][part * BLOCKS_PER_GROUP :][:BLOCKS_PER_GROUP]
        own[:] = np.frombuffer(found, np.uint64)[: len(own)]
    return filters


def _edits(points: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Single edits of words of one length that may be words: number of the word, and code points.

    Makes deletions, and replacements by a higher letter. An insertion is the
    deletion of the longer word, and a lower letter the other's replacement.
    """
    length = points.shape[1]
    shorter, same = filters.get(length - 1), filters.get(length)

    def known(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        at, bits = _block_and_bits(hashes, len(blocks))
        return blocks[at.astype(np.int64)] & bits == bits

    values, powers = _hashes(points)
    ahead = np.cumsum(values, axis=1, dtype=np.uint64)
    total = ahead[:, -1]
    if shorter is not None:
        hashes = ahead - values + (total[:, None] - ahead) * _BACK
        fresh = np.ones(points.shape, bool)  # of a double letter, either may go
        fresh[:, 1:] = points[:, 1:] != points[:, :-1]
        word, place = np.nonzero(fresh)
        hit = known(hashes[word, place], shorter)
        word, place = word[hit], place[hit]
        kept = np.arange(length - 1) + (np.arange(length - 1) >= place[:, None])
        yield word, points[word[:, None], kept]
    if same is not None:
        width = max(1, EDITS_AT_ONCE // (len(LETTERS) * len(points)))
        for start in range(0, length, width):
            higher = LETTERS > points[:, start : start + width, None]
            word, place, letter = np.nonzero(higher)
            place += start
            changed = total[word] - values[word, place] + _VALUES[LETTERS[letter]] * powers[place]
            hit = known(changed, same)
            word, place, letter = word[hit], place[hit], letter[hit]
            made = points[word]
            made[np.arange(len(made)), place] = LETTERS[letter]
            yield word, made


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every word and every other word one edit away."""
    sized = words.withColumn("length", F.char_length("word"))
    totals = {row["length"]: row["n"] for row in sized.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = math.ceil(sum(totals.values()) * BITS_PER_WORD / FILTER_BITS) or 1
    found = []
    for part in range(parts):
        own = sized.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        shared = words.sparkSession.sparkContext.broadcast(_filters(own, {k: -(-n // parts) for k, n in totals.items()}))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch.column("length").to_numpy()
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    step = max(1, EDITS_AT_ONCE // (len(LETTERS) * int(length)))
                    for start in range(0, len(rows), step):
                        some = batch.take(pa.array(rows[start : start + step]))
                        for word, made in _edits(_code_points(some.column("word").to_pylist()), shared.value):
                            texts = np.ascontiguousarray(made).view(f"<U{made.shape[1]}").ravel() if made.size else []
                            source = some.take(pa.array(word))
                            yield pa.RecordBatch.from_arrays(
                                [source.column("word"), source.column("n"), pa.array(list(texts), pa.string())], ["word", "n", "edit"]
                            )

        edits = sized.mapInArrow(probe, "word string, n long, edit string")
        found.append(edits.join(own.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"))
    pairs = reduce(DataFrame.union, found)
    both = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root``, the last word on the way from ``word`` to its form, that one's form, and so on."""
    most = forms.agg(F.max("form_n")).first()[0] or 1
    ways = forms.select("word", F.col("form").alias("root"))
    hops = int(math.log(most, ratio)) + 1  # a form is ``ratio`` times as common
    for _ in range(hops.bit_length()):
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = written_once(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return ways


def spelling_variants(documents: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of ``text`` with the common word that each rare one is probably a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of at
    least ``least_length`` letters and ``least_count`` occurrences. Words are
    near if one inserted, deleted or replaced letter separates them. A word's
    ``form`` is its most frequent near word (on a tie the first in code-point
    order), if that is at least ``ratio`` times as frequent, else null; ``root``
    is where the forms of forms end. Returns ``word, form, root, n, n_near,
    form_n``. Null and empty texts have no words; repeated rows count again.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common, or forms could lead in circles")
    words = written_once(vocabulary(documents, least_length, least_count))
    nearest = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = _neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), nearest.alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    judged = written_once(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form IS NOT NULL"), ratio)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
