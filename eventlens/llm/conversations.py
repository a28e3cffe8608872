"""Repair of conversations: the cheapest edits that make speakers alternate.

A conversation should be empty, or an optional system turn and then turns of
user and assistant in pairs. Turns are kept (K), given another role (R),
deleted (D) or inserted (I). Of all cheapest repairs the one whose letters come
first in the alphabet is taken.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACE = " \t\n\x0b\f\r"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
REROLE, DELETE, INSERT, MEND = 3, 4, 3, 3
PIECE = 4096
"""Long conversations are ranked in pieces of so many turns."""

# States are what the repaired conversation ends in so far: nothing, s, u or a.
_KEEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = ("user", "user", "assistant", "user")
_THEN = (2, 2, 3, 2)
_OVER = [0, 10**9, 10**9, 0]
"""Cost of ending in each state: only nothing and a finished pair are whole."""
LETTERS = "DIKR"


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(costs[q], INSERT + costs[_THEN[q]]) for q in range(4)]
    return costs


def _edits(role: str, fault: int, state: int) -> Iterator[tuple[int, int, int]]:
    """What may be done with a turn: letter, cost and next state."""
    yield 0, DELETE, state
    if fault < DUPLICATE:
        mend = MEND * (fault == TRUNCATED)
        if role in _KEEPS[state]:
            yield 2, mend, _KEEPS[state][role]
        yield 3, REROLE + mend, _THEN[state]


@functools.cache
def _moves(turn: int) -> list[list[tuple[int, int, int]]]:
    """Edits of a turn by state; ``turn`` is its fault times 4 plus its role (s, u, a, other)."""
    return [list(_edits("sua?"[turn % 4], turn // 4, state)) for state in range(4)]


def _before(turn: int, costs: list[int]) -> list[int]:
    """Least cost from each state ahead of a turn, given those behind it."""
    return _with_inserts([min(cost + costs[to] for _, cost, to in moves) for moves in _moves(turn)])


def _least_path(turns: bytes, after: list[int], state: int, last: bool) -> tuple[str, int]:
    """Letters of the cheapest edits of a piece from ``state`` on, and the state they end in.

    Nodes are a place between turns and a state there; arcs are the edits on
    cheapest ways. Arcs are ranked by the letters that follow, of twice the
    length each round, and the least-ranked way is read off the doubled pointers.
    """
    costs = [after]
    for turn in reversed(turns):
        costs.append(_before(turn, costs[-1]))
    costs.reverse()
    source, letter, target = [], [], []
    for place in range(len(turns) + 1):
        here = costs[place]
        for q in range(4):
            found = []
            if place < len(turns):
                found = [(k, 4 * (place + 1) + to) for k, cost, to in _moves(turns[place])[q] if here[q] == cost + costs[place + 1][to]]
            if (place < len(turns) or last) and here[q] == INSERT + here[_THEN[q]]:
                found.append((1, 4 * place + _THEN[q]))
            for k, to in sorted(found) or [(-1, 4 * place + q)]:  # a way that ends goes on in place
                source.append(4 * place + q)
                letter.append(k)
                target.append(to)
    source, letter, target = np.array(source), np.array(letter), np.array(target)
    rank = letter + 1
    first = np.searchsorted(source, np.arange(4 * len(turns) + 4))  # arcs of a node stand in order of rank
    ahead = [first[target]]
    while (letter[ahead[-1]] >= 0).any():
        rank = np.unique(rank * (len(rank) + 5) + rank[ahead[-1]], return_inverse=True)[1]
        ahead.append(ahead[-1][ahead[-1]])
    own = np.flatnonzero(source == state)
    way = np.array([own[rank[own].argmin()]])
    for pointer in reversed(ahead):  # from every 2nd, 4th ... arc of the way to all of them
        way = np.stack([way, pointer[way]], axis=1).ravel()
    way = way[letter[way] >= 0]
    end = int(target[way[-1]] % 4) if len(way) else state
    return "".join(LETTERS[k] for k in letter[way]), end


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the repair of a conversation, given as in ``_moves``."""
    costs = _with_inserts(_OVER)
    ends = []
    for start in reversed(range(0, max(len(turns), 1), PIECE)):
        ends.append(costs)
        for turn in reversed(turns[start : start + PIECE]):
            costs = _before(turn, costs)
    state, letters = 0, []
    for start in range(0, max(len(turns), 1), PIECE):
        found, state = _least_path(turns[start : start + PIECE], ends.pop(), state, not ends)
        letters.append(found)
    return costs[0], "".join(letters)


@functools.lru_cache(1 << 16)
def _short_edits(turns: bytes) -> tuple[int, str]:
    return cheapest_edits(turns)


def _text_order() -> tuple[Column, Column]:
    """Stand-ins for the text where equal turns are put in order."""
    return F.substring("text", 1, 100).alias("head"), F.md5("text").alias("digest")


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, by turn; equal turns by role and text."""
    kind = ["kind"] if "kind" in turns.columns else []
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *kind, "turn", "role", "head", "digest")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _id_field(turns: DataFrame) -> tuple[str, pa.Field]:
    kind = turns.schema["conv_id"].dataType
    return kind.simpleString(), pa.field("conv_id", to_arrow_type(kind))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as
    one space. Turns are read in order of ``turn``, nulls first, then of role
    and text. A turn counts once, as the first of these that it is: ``blank``
    (nothing but white space), ``duplicate`` (role and text came before) or
    ``truncated`` (does not end in one of ``.!?``). ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles do not alternate. Blank and
    duplicate turns are always deleted. Roles count by their first letter; any
    but s, u and a must change. Returns a row per conversation with ``cost``
    and ``audit`` (the letters of the edits); no conversation, no row.

    Repeated turns are found by role and text, so a very long conversation is
    spread over tasks for that. One task then reads it in order, without its
    texts, and keeps one byte a turn.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    body = F.btrim("text", F.lit(SPACE))
    ends = F.right(body, F.lit(1)).isin(".", "!", "?")
    alone = F.when(body == "", BLANK).when(~ends, TRUNCATED).otherwise(SOUND)
    slim = clean.select("conv_id", "turn", "role", alone.alias("alone"), *_text_order())
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    slim = slim.withColumn("again", F.row_number().over(same) > 1)
    fault = F.when((F.col("alone") != BLANK) & F.col("again"), DUPLICATE).otherwise(F.col("alone"))
    slim = slim.withColumn("fault", fault)
    id_type, id_field = _id_field(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([id_field, *(pa.field(c, pa.int64()) for c in counts), pa.field("audit", pa.string())])

    def audited(conv_id: object, rows: Iterable[tuple]) -> tuple:
        codes, faults, numbers, illegal = bytearray(), [0, 0, 0, 0], 0, 0
        lowest = highest = before = None
        for _, turn, initial, fault in rows:
            if turn is not None and turn != highest:  # turns come in order
                lowest = turn if lowest is None else lowest
                highest, numbers = turn, numbers + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            codes.append(4 * fault + ("sua".index(initial) if initial and initial in "sua" else 3))
        cost, audit = (_short_edits if len(codes) <= 64 else cheapest_edits)(bytes(codes))
        gaps = 0 if lowest is None else highest - lowest + 1 - numbers
        return conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((audited(i, rows) for i, rows in groupby(_rows(batches), itemgetter(0))), schema)

    read = _in_order(slim).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return read.mapInArrow(audit, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of what the edits in ``audits`` leave or add, in order.

    Inserted turns have an empty text. ``turns`` and ``audits`` are as in
    ``audit_conversations``. Texts pass one by one, however long the conversation.
    """
    text = F.coalesce("text", F.lit(" "))
    own = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    edits = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = own.unionByName(edits)
    id_type, id_field = _id_field(turns)
    schema = pa.schema([id_field, pa.field("place", pa.int64()), pa.field("role", pa.string()), pa.field("text", pa.string())])

    def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = 0
        for letter in next(rows)[3]:
            _, _, role, text = (None, None, "", "") if letter == "I" else next(rows)
            if letter == "K":
                state = _KEEPS[state][role[0]]
            elif letter != "D":
                role, state = _WANTED[state], _THEN[state]
            if letter != "D":
                yield role, text

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = groupby(_rows(batches), itemgetter(0))
        yield from _batches(((i, place, *turn) for i, rows in whole for place, turn in enumerate(edited(rows))), schema)

    read = _in_order(both.select("*", *_text_order())).select("conv_id", "kind", "role", "text")
    return read.mapInArrow(repair, f"conv_id {id_type}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of ``role:text`` lines, straight from ``repaired_turns``."""
    id_type, id_field = _id_field(repaired)
    schema = pa.schema([id_field, pa.field("sha256", pa.string())])

    def digested(rows: Iterator[tuple]) -> str:
        seen = hashlib.sha256()
        for _, place, role, text in rows:
            seen.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return seen.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((i, digested(rows)) for i, rows in groupby(_rows(batches), itemgetter(0))), schema)

    return repaired.mapInArrow(digest, f"conv_id {id_type}, sha256 string")
