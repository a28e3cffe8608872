"""Locating recurring phrases with Aho-Corasick automata.

A shard holds the stretches of text whose windows may recur. Hashes confirm
which windows recur there; their words are compiled into automata of bounded
size, and every stretch that may hold them is streamed through. The automata
compare words themselves, so a hash collision never joins different phrases.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa

from eventlens.llm.passages import Unit, hashed_windows

AUTOMATON_PHRASES = 1 << 14
"""Phrases of one automaton; at 50 words each it takes about 100 MB."""


def located_phrases(pieces: list[bytes], unit: Unit, limit: int = AUTOMATON_PHRASES) -> tuple[np.ndarray, np.ndarray]:
    """Number the word windows of ``pieces``, equal windows alike, and give the first window of each piece."""
    hashes, offsets = hashed_windows(pieces, unit)
    places = -1 - np.arange(len(hashes))
    order = np.argsort(hashes, kind="stable")
    _, heads, sizes = np.unique(hashes[order], return_index=True, return_counts=True)
    confirmed = np.flatnonzero(sizes > 1)
    if not len(confirmed):
        return places, offsets

    split = [piece.split() for piece in pieces]
    first = np.r_[0, np.cumsum([len(words) for words in split])]
    words = pa.array([word for words in split for word in words], pa.binary())
    codes = words.dictionary_encode().indices.to_pylist()
    owner = np.repeat(np.arange(len(pieces)), np.diff(offsets))

    # Neighbouring phrases stand in the same pieces, so an automaton of neighbours reads few of them.
    confirmed = confirmed[np.argsort(order[heads[confirmed]])]
    for at in range(0, len(confirmed), limit):
        phrases = confirmed[at : at + limit]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for window in order[heads[phrases]].tolist():
            begin = int(first[owner[window]] + window - offsets[owner[window]])
            automaton.add_word(tuple(codes[begin : begin + unit.length]), window)
        automaton.make_automaton()
        uses = np.repeat(heads[phrases], sizes[phrases])
        uses += np.arange(len(uses)) - np.repeat(np.cumsum(sizes[phrases]) - sizes[phrases], sizes[phrases])
        for piece in np.unique(owner[order[uses]]).tolist():
            base = int(offsets[piece]) - unit.length + 1
            for end, phrase in automaton.iter(tuple(codes[first[piece] : first[piece + 1]])):
                places[base + end] = phrase
    return places, offsets
