"""Blocked scans equal a brute-force model, with blocks small enough to split streams."""

import random

import pytest

from eventlens.operators.progress import running_count, running_max_before
from eventlens.operators.sequences import first_follow, followed_within
from pyspark.sql import functions as F


def _brute_max_before(rows):
    out = {}
    by_stream = {}
    for stream, pos, value in rows:
        by_stream.setdefault(stream, []).append((pos, value))
    for stream, items in by_stream.items():
        best = None
        for pos, value in sorted(items):
            out[(stream, pos)] = best
            if value is not None:
                best = value if best is None else max(best, value)
    return out


@pytest.mark.parametrize("seed,block", [(1, 3), (2, 7), (3, 1000)])
def test_running_max_before(spark, seed, block):
    rnd = random.Random(seed)
    rows = []
    for stream in ["a", "b", "hot"]:
        n = 200 if stream == "hot" else 15
        for pos in range(1, n + 1):
            rows.append((stream, pos, None if rnd.random() < 0.05 else rnd.randint(0, 1000)))
    df = spark.createDataFrame(rows, "s string, pos long, v long")
    got = {
        (r.s, r.pos): r.max_before
        for r in running_max_before(df, ["s"], "pos", "v", block_rows=block).collect()
    }
    assert got == _brute_max_before(rows)


@pytest.mark.parametrize("seed,block", [(4, 2), (5, 11)])
def test_running_count(spark, seed, block):
    rnd = random.Random(seed)
    rows = [(seq, pos, rnd.choice(["the", "the", "the", "a", "b"])) for seq in range(60) for pos in range(1, rnd.randint(1, 4) + 1)]
    df = spark.createDataFrame(rows, "seq long, pos long, word string")
    got = {(r.seq, r.pos): r.running_n for r in running_count(df, ["word"], "seq", ["seq", "pos"], block_rows=block).collect()}
    seen = {}
    expected = {}
    for seq, pos, word in sorted(rows):
        seen[word] = seen.get(word, 0) + 1
        expected[(seq, pos)] = seen[word]
    assert got == expected


def _brute_first_follow(rows):
    """rows: (key, t, line, kind); returns {(key, line): (t, line) of first later pay or None}."""
    out = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((t, line, kind) for k, t, line, kind in rows if k == key)
        for i, (t, line, kind) in enumerate(ordered):
            if kind != "create":
                continue
            follow = next(((t2, l2) for t2, l2, k2 in ordered[i + 1:] if k2 == "pay"), None)
            out[(key, line)] = follow
    return out


@pytest.mark.parametrize("seed,bucket", [(6, 5), (7, 40), (8, 10_000), (9, 1), (10, 20)])
def test_first_follow(spark, seed, bucket):
    rnd = random.Random(seed)
    rows = []
    line = 0
    for key in [1, 2, 3, 99]:
        n = 150 if key == 99 else 12
        for _ in range(n):
            line += 1
            rows.append((key, rnd.randint(0, 100), line, rnd.choice(["create", "pay", "cancel"])))
    df = spark.createDataFrame(rows, "k long, t long, line long, kind string")
    got = first_follow(
        df, "k", "t", ["line"], F.col("kind") == "create", F.col("kind") == "pay", [],
        bucket_ms=bucket,
    )
    observed = {
        (r.k, r.line): (None if r.follow is None else (r.follow.t, r.follow.line)) for r in got.collect()
    }
    assert observed == _brute_first_follow(rows)


@pytest.mark.parametrize("limit", [1, 7, 30, 1000])
def test_followed_within(spark, limit):
    rnd = random.Random(limit)
    rows = [(rnd.choice([1, 2, 99]), rnd.randint(-60, 60), line, rnd.choice(["create", "pay", "cancel"])) for line in range(200)]
    df = spark.createDataFrame(rows, "k long, t long, line long, kind string")
    got = followed_within(df, "k", "t", ["line"], F.col("kind") == "create", F.col("kind") == "pay", limit)
    times = {(k, line): t for k, t, line, _ in rows}
    expected = {
        place: follow is not None and follow[0] - times[place] < limit for place, follow in _brute_first_follow(rows).items()
    }
    assert {(r.k, r.line): r.followed for r in got.collect()} == expected
