"""Suffix arrays by induced sorting, with their common prefixes.

Only suffixes that start a valley of the text are sorted first, by recursion on
a text of their names. The others follow from them: a suffix stands among those
with its first symbol in the order of what comes after that symbol. So one pass
over all suffixes in order, smallest first symbol first, induces the suffixes
that fall, and one from the other end those that rise. Suffixes wait in a
priority queue, together with the length of the prefix they share with the one
before; what the queue cannot hold in memory waits on disk.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventlens.llm.passages import Unit
from eventlens.llm.rolling import Runs, mix, text_bytes

QUEUE_BYTES = 256 << 20
"""Memory of a queue; at 8 bytes a suffix, larger texts use the disk."""
SHORT_TEXT = 1 << 23
"""Texts of names up to this length are sorted by doubling, longer ones by recursion."""

_NONE = np.empty((2, 0), np.int32)


class SuffixQueue:
    """Batches of suffixes (positions and common prefixes) by first symbol, smallest first.

    A symbol has two lists, each in the order of arrival: induced suffixes, and
    those known from the start. The file is the task's own and vanishes with it.
    """

    def __init__(self, memory: int = QUEUE_BYTES) -> None:
        self._memory, self._symbols, self._lists, self._file = memory, [], {}, None

    def push(self, symbol: int, batch: np.ndarray, known: bool = False) -> None:
        if symbol not in self._lists:
            heapq.heappush(self._symbols, symbol)
            self._lists[symbol] = ([], [])
        if batch.nbytes <= self._memory:
            self._memory -= batch.nbytes
            self._lists[symbol][known].append(batch.copy())
            return
        self._file = self._file or tempfile.TemporaryFile()
        self._lists[symbol][known].append((self._file.seek(0, 2), batch.shape[1]))
        self._file.write(batch.tobytes())

    def _read(self, batch: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(batch, np.ndarray):
            self._memory += batch.nbytes
            return batch
        self._file.seek(batch[0])
        return np.frombuffer(self._file.read(8 * batch[1]), np.int32).reshape(2, -1)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        while self._symbols:
            symbol = heapq.heappop(self._symbols)
            yield symbol, *(np.hstack([_NONE, *map(self._read, batches)]) for batches in self._lists.pop(symbol))


def _preceding(batch: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The suffixes one symbol longer than those chosen; neighbours share one symbol more than all between them."""
    at, common = batch
    longer = np.ones((2, len(chosen)), np.int32)
    longer[0] = at[chosen] - 1
    if len(chosen) > 1:
        ahead = np.flatnonzero(chosen[1:] > chosen[:-1])
        ranges = np.stack([chosen[ahead] + 1, chosen[ahead + 1] + 1], 1).ravel()
        longer[1, ahead + 1] += np.minimum.reduceat(np.r_[common, 0], ranges)[::2]
    return longer


def _induce(text: np.ndarray, run: np.ndarray, queue: SuffixQueue) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each first symbol, the suffixes followed by a smaller symbol, then the known ones.

    ``run`` is how often the symbol at each position repeats from there on.
    """
    for symbol, fresh, known in queue:
        found = [fresh]
        while fresh.shape[1]:  # a symbol before itself: longer runs of it come later
            fresh = _preceding(fresh, np.flatnonzero((fresh[0] > 0) & (text[fresh[0] - 1] == symbol)))
            if fresh.shape[1]:
                fresh[1, 0] = run[fresh[0, 0]] - 1
                found.append(fresh)
        induced = np.hstack(found)
        if induced.shape[1] and known.shape[1]:
            known[1, 0] = min(run[induced[0, -1]], run[known[0, 0]])
        batch = np.hstack([induced, known])
        before = text[batch[0] - 1]
        chosen = np.flatnonzero((batch[0] > 0) & (before > symbol))
        chosen = chosen[np.argsort(before[chosen], kind="stable")]
        target = before[chosen]
        longer = _preceding(batch, chosen)
        heads = np.flatnonzero(np.r_[True, target[1:] != target[:-1]][: len(target)])
        longer[1, heads] = 1
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(target)]):
            queue.push(int(target[a]), longer[:, a:b])
        yield symbol, induced, batch


def _from_valleys(text: np.ndarray, run: np.ndarray, valleys: np.ndarray, memory: int) -> Iterator[np.ndarray]:
    """All suffixes but the last, largest first, from the order of the valleys."""
    top = text.max()
    rising, falling = SuffixQueue(memory), SuffixQueue(memory)
    symbols = text[valleys[0]]
    heads = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(symbols)]):
        falling.push(int(symbols[a]), valleys[:, a:b], known=True)
    for symbol, induced, _ in _induce(text, run, falling):
        if induced.shape[1]:
            rising.push(int(top - symbol), np.stack([induced[0, ::-1], np.roll(induced[1, ::-1], 1)]), known=True)
    for _, _, batch in _induce(top - text, run, rising):
        batch[1, 0] = 0
        yield batch


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of different suffixes ``a`` and ``b``, at most ``depth``."""
    same, open_ = np.zeros(len(a), np.int32), np.arange(len(a))
    for step in range(depth):
        alike = text[a + step] == text[b + step]
        a, b, open_ = a[alike], b[alike], open_[alike]
        if not len(open_):
            break
        same[open_] = step + 1
    return same


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = QUEUE_BYTES, short: int = SHORT_TEXT) -> Iterator[np.ndarray]:
    """Suffixes of ``text``, largest first, in batches of positions and common prefixes with the one before.

    The last symbol must be the only 0; its suffix is left out. Order and
    common prefixes are exact for the first ``depth`` symbols.
    """
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]) + 1, len(text)]
    lengths = np.diff(np.r_[0, ends])
    run = (np.repeat(ends, lengths) - np.arange(len(text))).astype(np.int32)
    falls = np.repeat(np.r_[text[ends[:-1]] < text[ends[:-1] - 1], False], lengths)
    valleys = np.flatnonzero(~falls[1:] & falls[:-1]) + 1
    runs = Runs(mix(text.astype(np.uint64) + np.uint64(1)))

    # Name the stretches from valley to valley in their order, which induction gives from any order of valleys.
    place = np.full(len(text), -1, np.int32)
    place[valleys] = np.arange(len(valleys))
    start = valleys[np.argsort(text[valleys], kind="stable")]
    batches = _from_valleys(text, run, np.stack([start, np.zeros_like(start)]).astype(np.int32), memory)
    order = np.concatenate([np.empty(0, np.int32), *(found[found >= 0] for found in (place[batch[0]] for batch in batches))])
    order = np.r_[len(valleys) - 1, order[::-1]]
    stretch = runs.hashes(valleys, np.r_[valleys[1:] + 1, len(text)])[order]
    names = np.empty(len(valleys), np.int64)
    names[order] = np.cumsum(np.r_[False, stretch[1:] != stretch[:-1]])

    covered = 2  # symbols between valleys, at least
    while covered < depth + 2 and names.max() < len(names) - 1:
        if len(names) > short:
            order = np.concatenate([batch[0] for batch in sorted_suffixes(names, depth // 2 + 1, memory, short)])
            order = np.r_[len(names) - 1, order[::-1]]
            names[order] = np.arange(len(names))
            break
        ahead = covered // 2
        pairs = names * (len(names) + 1) + np.r_[names[ahead:] + 1, np.zeros(min(ahead, len(names)), np.int64)][: len(names)]
        order = np.argsort(pairs)
        names[order] = np.cumsum(np.r_[False, np.diff(pairs[order]) != 0])
        covered *= 2
    start = valleys[order]
    common = np.full(len(start), depth)
    differ = np.flatnonzero(np.diff(names[order]) != 0) + 1  # names still equal stand for ``depth`` equal symbols
    common[differ] = _common(text, start[differ - 1], start[differ], depth)
    yield from _from_valleys(text, run, np.stack([start, common]).astype(np.int32), memory)


def suffix_windows(pieces: list[bytes], unit: Unit, memory: int = QUEUE_BYTES, short: int = SHORT_TEXT) -> tuple[np.ndarray, np.ndarray]:
    """Number the byte windows of ``pieces``, equal windows alike, and give the first window of each piece."""
    data, first = text_bytes(pa.array(pieces, pa.large_binary()))
    sizes = np.diff(first)
    text = np.ones(len(data) + len(pieces) + 1, np.int16)  # 1 ends a piece, 0 the text
    text[np.arange(len(data)) + np.repeat(np.arange(len(pieces)), sizes)] = data.astype(np.int16) + 2
    text[-1] = 0
    number, last = np.zeros(len(text), np.int64), 0
    for at, common in sorted_suffixes(text, unit.length, memory, short):
        number[at] = last + np.cumsum(common < unit.length)
        last = number[at[-1]]
    counts = np.maximum(sizes - unit.length + 1, 0)
    offsets = np.r_[0, np.cumsum(counts)]
    start = first[:-1] + np.arange(len(pieces))
    return number[np.repeat(start - offsets[:-1], counts) + np.arange(offsets[-1])], offsets
