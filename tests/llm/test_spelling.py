"""Spelling variants against a comparison of all words, on invented texts."""

import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_brute_force(texts, ratio=10):
    words = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words with misspellings, chains of forms, ties, double letters and accents."""
    draw = np.random.default_rng(8)
    common = ["balloons", "ballroom", "téléphone", "straßenbahn", "Écossais", "abcdefg", "x" * 3000]
    many = [w for w in common for _ in range(300)]
    for word in many[:1800:3]:
        i = draw.integers(len(word))
        many += [word[:i] + word[i + 1 :]] * 2
        many += [word[:i] + draw.choice(list("ablé÷")) + word[i:], word[:i].upper() + "o" + word[i + 1 :]]
    many += ["chained"] * 400 + ["chainedy"] * 40 + ["chainedyz"] * 4
    draw.shuffle(many)
    return [" ".join(many[i::7]) for i in range(7)] + [None, "", "123 漢字", "touching", "touching"]


@pytest.mark.parametrize("filter_bits", [spelling.FILTER_BITS, 1 << 11])
def test_variants_equal_brute_force(spark, texts, monkeypatch, filter_bits):
    monkeypatch.setattr(spelling, "FILTER_BITS", filter_bits)
    rows = spark.createDataFrame([(i, t, "?", 0) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_brute_force(texts), key=str)
    assert ("chainedyz", "chainedy", "chained") in {tuple(r)[:3] for r in found.collect()}


def test_texts_end_words(spark):
    rows = spark.createDataFrame([("abcdefgh",), ("ijklmnop",), ("abcdefgh",), ("ijklmnop",)], "text string").coalesce(1)
    assert {tuple(r)[:4:3] for r in spelling.spelling_variants(rows).collect()} == {("abcdefgh", 2), ("ijklmnop", 2)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
