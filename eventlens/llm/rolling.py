"""Array arithmetic over batches of texts: words, and hashes of any run of symbols.

A batch of texts is one array of UTF-8 bytes with offsets. The hash of a run
``[i, j)`` comes from two prefix sums, whatever its length, so hashing every
window of a text costs a few passes over arrays and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are worked on in blocks of about this size, which bounds a task's memory."""
SMALL_BLOCK_BYTES = 1 << 18
"""For work that gains nothing from larger blocks."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20230508).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = _tables.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, SMALL_BLOCK_BYTES + 1), base)
        table[0] = 1
        _tables[int(base)] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Runs:
    """Hashes of runs of ``values``; equal runs hash alike wherever they stand."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` values, by start."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverses[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each starts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, but at least one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a block of texts: maximal runs without space, tab or line breaks.

    ``starts`` and ``ends`` are byte offsets into ``data``. Words
    ``first[d]`` to ``first[d + 1]`` belong to text ``d``.
    """

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        data, self.offsets = text_bytes(column)
        if lower:
            capital = (data >= 0x41) & (data <= 0x5A)
            data = data + capital.view(np.uint8) * np.uint8(0x20)
        self.data = data
        inside = ~_IS_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[heads] = inside[heads]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        tails = heads[1:] - 1
        finishes[tails] = inside[tails]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def hashes(self) -> np.ndarray:
        return Runs(_BYTE_VALUES[self.data]).hashes(self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """For each word how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, the symbols to hash runs of bytes with."""
    return _BYTE_VALUES[data]
