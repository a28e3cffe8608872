"""Token counts of a byte-level BPE vocabulary, without producing tokens.

Each piece of text starts as one symbol per byte. Adjacent pairs wait in a
heap by merge rank, symbols stand in a linked list, and the lowest-ranked pair
merges until none is left: the count is the number of bytes minus the merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies of this family cut text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED = 700_000
"""Counts of this many short strings are kept per worker, then forgotten together."""
LONGEST_REMEMBERED = 40
_WHITE_RUN = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Remembered(dict):
    """Counts tokens of a string when first asked for it."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, text: str) -> int:
        count = self.count(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = count
        return count


class MergeCounter:
    """Counts tokens by the merge ranks of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merged.append(symbols.setdefault(left + right, len(symbols)))
            self.ranks.setdefault(symbols[left] << 32 | symbols[right], rank)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

        self.pieces = Remembered(lambda piece: self.merged_length(piece.encode()))
        self.words = Remembered(lambda word: self.count_pieces(" " + word))

    def count_pieces(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def merged_length(self, data: bytes) -> int:
        """Symbols left when no adjacent pair of them merges any more."""
        n = count = len(data)
        if n < 2:
            return n
        rank_of, merged = self.ranks.get, self.merged
        symbol = [*data, -1]
        waiting = [
            rank << 32 | i
            for i, pair in enumerate(zip(data, data[1:]))
            if (rank := rank_of(pair[0] << 32 | pair[1])) is not None
        ]
        if not waiting:
            return n
        heapq.heapify(waiting)
        following = [*range(1, n + 1), n]
        previous = [*range(-1, n)]
        while waiting:
            entry = heapq.heappop(waiting)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = following[i]
            if symbol[i] < 0 or symbol[j] < 0 or rank_of(symbol[i] << 32 | symbol[j]) != rank:
                continue  # one of the two has merged with another neighbour
            count -= 1
            symbol[i] = new = merged[rank]
            symbol[j] = -1
            following[i] = k = following[j]
            previous[k] = i
            if k < n and (rank := rank_of(new << 32 | symbol[k])) is not None:
                heapq.heappush(waiting, rank << 32 | i)
            h = previous[i]
            if h >= 0 and (rank := rank_of(symbol[h] << 32 | new)) is not None:
                heapq.heappush(waiting, rank << 32 | h)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; special strings inside it count as one token each.

        Pieces never span a lone space between two words, so each word is
        counted by itself, and once for all its uses.
        """
        parts = self.special.split(text) if self.special else [text]
        tokens = len(parts) - 1
        for part in parts:
            first, *words = _LONE_SPACE.split(part) if _WHITE_RUN.search(part) else part.split(" ")
            tokens += self.count_pieces(first) + sum(map(self.words.__getitem__, words))
        return tokens


@functools.cache
def _counter(vocabulary: str) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file (JSON with ``model.merges``)
    that every executor can open. Null texts count as empty: 0 tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            tokens = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    sized = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
