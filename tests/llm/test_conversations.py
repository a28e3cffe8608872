"""Conversation repair against a search over all edits, on turns made up for the test."""

import heapq
import random
from itertools import groupby

import pytest

from eventlens.llm import conversations

SPACE = " \t\n\x0b\f\r"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_repair(turns):
    """Cost, letters and outcome of the cheapest edits, found in order of cost and letters."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, letters, i, last, kept = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return faults, cost, letters, list(kept)
        for role in ("user", "assistant"):
            if role[0] in AFTER[last]:
                heapq.heappush(waiting, (cost + 3, letters + "I", i, role[0], (*kept, (role, ""))))
        if i == len(turns):
            continue
        heapq.heappush(waiting, (cost + 4, letters + "D", i + 1, last, kept))
        if faults[i] in ("blank", "duplicate"):
            continue
        old, text = turns[i]
        for letter, role, more in (("K", old, 0), ("R", "user", 3), ("R", "assistant", 3)):
            if role and role[0] in AFTER[last]:
                price = cost + more + 3 * (faults[i] == "truncated")
                heapq.heappush(waiting, (price, letters + letter, i + 1, role[0], (*kept, (role, text))))


@pytest.fixture(scope="module")
def turns():
    """Invented conversations with every fault, turns without number, role or text, and repeated rows."""
    draw = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Yes.", "No!", "Well?", "cut off", "", " \n", None, "Fine.  ", "Même chose."]
    rows = [(i, n, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Line {n}.") for i in range(60) for n in range(i % 9)]
    rows += [(100, None, "user", "Where?"), (100, None, "user", "Where?"), (100, 7, "assistant", "Here."), (100, 3, "user", "Why?")]
    rows += [(None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 2_000_000 + ".")]
    return rows


def _in_order(turns):
    clean = [(i, n, " " if role is None else role, " " if text is None else text) for i, n, role, text in turns]
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0, t[2], t[3])
    return {i: list(rows) for i, rows in groupby(sorted(clean, key=key), lambda t: t[0])}


def test_repairs_are_the_cheapest_and_first_ones(spark, turns):
    schema = "conv_id long, turn long, role string, text string, place string, audit int"
    rows = spark.createDataFrame([(*t, "?", 0) for t in turns], schema).repartition(5)  # extra columns with clashing names
    audits = conversations.audit_conversations(rows)
    found = {r["conv_id"]: r for r in audits.collect()}
    repaired = conversations.repaired_turns(rows, audits)
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    expected = _in_order(turns)
    assert set(found) == set(expected)
    for i, own in expected.items():
        faults, cost, letters, kept = best_repair([t[2:] for t in own])
        numbers = [t[1] for t in own if t[1] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert tuple(found[i])[1:] == (gaps, *counts, illegal, cost, letters), i
        assert left.get(i, []) == kept, i


def test_pieces_of_a_long_conversation_fit_together(monkeypatch):
    draw = random.Random(2)
    for _ in range(150):
        turns = bytes(draw.choice([0, 1, 2, 1, 2, 3, 5, 6, 8, 9, 12]) for _ in range(draw.randint(0, 40)))
        monkeypatch.setattr(conversations, "PIECE", 4096)
        whole = conversations.cheapest_edits(turns)
        monkeypatch.setattr(conversations, "PIECE", draw.randint(1, 9))
        assert conversations.cheapest_edits(turns) == whole


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversations.audit_conversations(none)
    assert audits.count() == 0
    assert conversations.conversation_digests(conversations.repaired_turns(none, audits)).count() == 0
