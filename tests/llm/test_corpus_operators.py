"""Corpus operators against brute force, on small invented texts with odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import (
    decontaminate, duplicates, language, line_dedup, mixture, near_duplicates, repetition, sharding, token_counts,
)
from eventlens.llm.components import connected
from eventlens.llm.passages import Unit, anchored_runs, hashed_windows
from eventlens.llm.phrases import located_phrases
from eventlens.llm.suffixes import sorted_suffixes, suffix_windows

SCHEMA = "doc_id long, text string, lang string, source string, size string, spans string, shard int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts():
    """Invented texts: copies, near copies, shared passages, repeats inside a text, and odd values."""
    rng = np.random.default_rng(3)
    vocabulary = ["ba", "co", "du", "fé", "Gi", "漢字", "k#", "lo,", "mu.", "ne"] + [f"w{i}" for i in range(200)]
    fresh = lambda n: " ".join(rng.choice(vocabulary, n))
    base, passage = fresh(300), fresh(60)
    near = base.split()
    near[150] = "changed"
    return {
        1: base, 2: " ".join(near), 3: base, 4: fresh(40) + "\n" + passage + "\n" + fresh(30),
        5: passage + " " + fresh(20), 6: "ab" * 400, 7: "x y " * 80, 8: "x y " * 80, 9: None, 10: "", 11: " \t\n ",
        12: "one", 13: "One", 14: "A shared line here\nown line of text\na shared line here  ", 15: "a SHARED line here",
        16: "...!!! 123", 17: fresh(3000), 18: passage.replace("ba", "BA"),
    }


@pytest.fixture(scope="module")
def texts():
    return _texts()


def _frame(spark, texts):
    # Extra columns carry names that operators also use.
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], "?", "?", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def documents(spark, texts):
    return _frame(spark, texts).cache()


def _by_brute_force(texts, length, words):
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        units = _words(text) if words else (text or "").encode()
        gone, own = [False] * len(units), []
        for j in range(len(units) - length + 1):
            key = tuple(units[j : j + length])
            if key in first and (first[key] < i or not words):
                gone[j : j + length] = [True] * length
            elif words:
                own.append(key)
            else:
                first[key] = i
        for key in own:
            first.setdefault(key, i)
        kept = [u for u, g in zip(units, gone) if not g]
        out[i] = (len(units), sum(gone), " ".join(kept).encode() if words else bytes(kept))
    return out


@pytest.mark.parametrize("length,words", [(50, True), (100, False)])
def test_repeated_passages(documents, texts, length, words):
    remove = duplicates.drop_repeated_phrases if words else duplicates.drop_repeated_substrings
    got = {r.doc_id: (r["size"], r.n_removed, bytes(r.kept)) for r in remove(documents, length).collect()}
    assert got == _by_brute_force(texts, length, words)


def test_repeats_inside_a_text(documents, texts):
    got = {r.doc_id: r for r in repetition.repetition_rules(documents).collect()}
    for i, text in texts.items():
        words = _words(text)
        runs = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        covered = {p for j in range(len(words) - 7) if runs[tuple(words[j : j + 8])] > 1 for p in range(j, j + 8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered)), i
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert got[i].word_chars == sum(map(len, words))
    assert got[7].longest_repeat == 158 and got[17].kept


def test_anchors_spread_over_a_bitmap():
    """Anchors that crowd in one part of the bitmap fill it, and texts without repeats are compared too."""
    values = np.random.default_rng(4).integers(1, 1 << 63, 50_000, np.uint64)
    anchors, *_ = anchored_runs(Unit(words=False, length=100, gram=20, within=True), values, np.array([0, len(values)]))
    parts = np.bincount((anchors >> np.uint64(61)).astype(np.int64), minlength=8)
    assert parts.min() > len(anchors) / 16


def test_stuttered_words_are_not_kept(spark):
    """Words said six times in a row repeat no 8-word run. The texts are made up for the test."""
    words = [f"w{i}" for i in range(60)]
    texts = {1: " ".join(w for w in words[:10] for _ in range(6)), 2: " ".join(words + words[:4] + words[10:13])}
    got = {r.doc_id: r for r in repetition.repetition_rules(_frame(spark, texts)).collect()}
    assert [(got[i].n_repeat_words, got[i].base_failed, got[i].kept) for i in (1, 2)] == [(0, False, False), (0, False, True)]
    assert got[1].covered_share == 1 and got[2].covered_share == pytest.approx(8 * 2 / 187)


def test_benchmark_windows(spark, documents, texts):
    items = [(1, " ".join(_words(texts[4])[45:60])), (2, "one"), (3, None), (4, "!!"), (5, "zz " * 12), (5, "123")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(LOWER))
    windows = {}
    for i, text in items:
        found = split(text)
        n = min(10, len(found))
        for j in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[j : j + n]), set()).add(str(i))
    expected = {}
    for i, text in texts.items():
        found, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(found) - n + 1):
                if own := windows.get(tuple(found[j : j + n])):
                    hit |= set(range(j, j + n))
                    names |= own
        expected[i] = (len(found), len(hit), sorted(names))
    result = decontaminate.contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result.collect()} == expected
    assert expected[4][1] >= 15 and expected[12][2] == ["2"]


def test_near_duplicates(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = _words((text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[2][1] == got[3][1] == 1 and got[13][1] == 12


def test_copies_are_compared_once(spark, texts):
    """Equal texts in many partitions send the n-grams of one of them."""
    copies = spark.createDataFrame([(i, texts[1]) for i in range(20)], "doc_id long, text string").repartition(4)
    members = copies.selectExpr("doc_id", "7L AS set_id")
    hashed = copies.select("text", F.xxhash64("doc_id").alias("id_hash"))
    levels = np.zeros(1 << near_duplicates.SKETCH_BITS, np.uint8)
    sent = near_duplicates._prefixes(hashed, near_duplicates._leads(members), 4, 85, levels)
    assert 0 < sent.count() == sent.select("gram").distinct().count()


def test_long_texts_reach_python_in_small_batches(spark):
    """The first text of each batch gets as many words as the batch has rows."""

    def tell(batches):
        for batch in batches:
            texts = [" ".join(map(str, range(batch.num_rows))), *["same"] * (batch.num_rows - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts)], ["doc_id", "text"])

    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    long_texts = spark.range(0, 1000, 1, 1).selectExpr("id doc_id", "repeat('x', 10000) text")
    groups = near_duplicates.near_duplicate_groups(long_texts.mapInArrow(tell, "doc_id long, text string"))
    assert groups.agg(F.max("n_shingles")).first()[0] < 200
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit


def test_rare_ngrams_do_not_fill_the_frequency_sketch(spark):
    """Of invented texts that have only a passage in common, its n-grams alone count as frequent."""
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(200)) + " " + passage) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    leads = near_duplicates._leads(docs.selectExpr("doc_id", "doc_id AS set_id"))
    hashed = docs.select("text", F.xxhash64("doc_id").alias("id_hash"))
    levels = near_duplicates._frequencies(hashed, leads, 4, 40 * 217, 4)
    assert 0 < np.count_nonzero(levels) <= 17
    assert set(levels[levels > 0]) == {6}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 90)], "a long, b long")
    assert {r.node: r.component for r in connected(links).collect()} == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_languages(spark, documents):
    rng = np.random.default_rng(1)
    sound = {"xx": ["the", "and", "thing", "with"], "yy": ["über", "schön", "nicht", "zeit"]}
    rows = [(i, " ".join(rng.choice(sound[lang], 60)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = language.fit(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    held = spark.createDataFrame(rows[60:], "doc_id long, text string, lang string")
    assert language.identify(held, model, ("lang",)).where("lang = lang_pred AND NOT rejected").count() == 20
    odd = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 and odd[i].rejected for i in (9, 10, 11, 16))
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_a_kept_text_travels_once(documents):
    """Texts are the bulk of a batch; a second copy doubles the memory of each task."""
    kept = language.identify(documents, language.fit(documents), ("text",))
    assert len(re.findall(r"text#\d+ AS", kept._jdf.queryExecution().analyzed().toString())) == 1
    assert {r.doc_id: r.text for r in kept.collect()} == {r.doc_id: r.text for r in documents.collect()}


def test_mixture_meets_its_targets(documents, texts):
    mixed = mixture.mix_sources(documents)
    rows = mixture.words_taken(mixed).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        target, taken = by_source.get(r.source, (r.target, 0))
        by_source[r.source] = (target, taken + r.taken)
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = mixture.words_taken(mixture.mix_sources(documents.repartition(5))).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    written = mixture.mixed_texts(documents, mixed)
    assert written.columns == documents.columns
    assert sum(len(_words(r.text)) for r in written.collect()) == sum(r.taken for r in rows)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_hits_every_index_once(size):
    index = np.arange(size)
    assert sorted(mixture.permute(index, np.full(size, size), np.full(size, -7))) == list(range(size))


def test_repeated_lines(documents, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    first = {}
    for i, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert got == expected and got[15][1] == 1


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b\n\n c", "it's <|endoftext|> x<|endoftext|>", "\x1c\x1d a \x85", "é²漢 ١٢", "a" * 5000, "   ", "　 z"]
    every = texts | {100 + i: t for i, t in enumerate(odd)}
    tokenizer = Tokenizer.from_file(path)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in every.items()}
    got = token_counts.count_tokens(_frame(spark, every), path, 1024).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = sharding.assign_shards(rows, 16).toPandas()
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 100 < len(moved) < 260
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert duplicates.drop_repeated_phrases(none).count() == 0
    assert duplicates.drop_repeated_substrings(none).count() == 0
    assert repetition.repetition_rules(none).count() == 0
    assert decontaminate.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert language.identify(none, language.fit(none)).count() == 0
    assert mixture.words_taken(mixture.mix_sources(none)).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert token_counts.count_tokens(none, path, 10).count() == 0
    assert sharding.assign_shards(none, 16).count() == 0


def test_rows_without_an_id_or_repeated(spark, texts):
    twice = spark.createDataFrame([(None, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[1])], "doc_id long, text string")
    for remove in (duplicates.drop_repeated_phrases, duplicates.drop_repeated_substrings):
        gone = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed > 0) for r in remove(twice).collect())
        assert gone == [(False, 1, False), (False, 1, False), (False, 2, True), (True, 0, False)]
    assert line_dedup.drop_repeated_lines(twice).where("n_dropped > 0").count() == 1
    assert near_duplicates.near_duplicate_groups(twice).count() == 4
    assert sharding.assign_shards(twice, 16).count() == 4


@pytest.mark.parametrize("limit", [1, 7, 1000])
def test_automata_number_equal_windows_alike(limit):
    rng = np.random.default_rng(5)
    words = [rng.choice(["a", "bb", "é"], rng.integers(4, 40)).tolist() for _ in range(30)]
    numbers, offsets = located_phrases(
        [" \t".join(w).encode() for w in words], Unit(words=True, length=4, gram=2, within=False), limit
    )
    windows = [tuple(w[i : i + 4]) for w in words for i in range(len(w) - 3)]
    assert offsets.tolist() == np.cumsum([0] + [len(w) - 3 for w in words]).tolist()
    assert len(set(zip(windows, numbers.tolist()))) == len(set(windows)) == len(set(numbers.tolist()))


@pytest.mark.parametrize("memory, short", [(0, 1), (500, 4), (1 << 20, 1 << 20)])
def test_suffixes_are_in_order(memory, short):
    """Whether queues are on disk or in memory, and names sorted by recursion or doubling."""
    rng = np.random.default_rng(5)
    for symbols in (1, 2, 4) * 5:
        text = np.r_[rng.integers(1, symbols + 1, 120), 0].astype(np.int16)
        found = np.hstack(list(sorted_suffixes(text, len(text), memory, short)))
        suffixes = [text[at:].tolist() for at in found[0]]
        assert suffixes == sorted((text[at:].tolist() for at in range(120)), reverse=True)
        shared = [next(k for k, (x, y) in enumerate(zip(a, b)) if x != y) for a, b in zip(suffixes, suffixes[1:])]
        assert found[1, 1:].tolist() == shared


def test_suffixes_number_equal_windows_alike():
    rng = np.random.default_rng(6)
    pieces = [rng.integers(97, 99, n, np.uint8).tobytes() for n in (6, 40, 200, 7, 90)] + [b"a" * 60, b"a" * 70]
    unit = Unit(words=False, length=6, gram=1, within=True)
    numbers, offsets = suffix_windows(pieces, unit)
    hashes, expected = hashed_windows(pieces, unit)
    assert offsets.tolist() == expected.tolist()
    assert len(set(zip(numbers.tolist(), hashes.tolist()))) == len(set(numbers.tolist())) == len(set(hashes.tolist()))
