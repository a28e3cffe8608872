"""Toxicity scores on invented texts: held-out documents, and rows that are odd."""

import numpy as np
import pytest

from eventlens.llm import toxicity

# Made-up words that stand for insults in these tests.
INSULTS = ["grobnik", "zumpelhead", "flarnwit", "drogglescum"]


def _texts(seed, n):
    draw = np.random.default_rng(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "so", "ve", "ri", "dun", "pel"]
    word = lambda: "".join(draw.choice(syllables, draw.integers(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.integers(20, 200))]
        toxic = i % 4 == 0
        if toxic:
            for at in draw.integers(0, len(words), 2 + len(words) // 20):
                words[at] = draw.choice(INSULTS)
        rows.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(1, 400)
    documents = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + [(1, None, 1), (2, "", 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, 1), (3, 1), (10_001, None)], "doc_id long, toxic int")
    return toxicity.fit(documents, labels)


def test_unseen_documents_are_told_apart(spark, model):
    rows = _texts(2, 200)
    documents = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double").repartition(3)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    toxic = [score[i] for i, _, y in rows if y]
    clean = [score[i] for i, _, y in rows if not y]
    assert np.mean(np.array(toxic) >= 0.5) > 0.9
    assert np.mean(np.array(clean) < 0.5) > 0.97


def test_odd_rows_score(spark, model):
    insult = " ".join(INSULTS * 20)
    texts = [None, "", " ", "ka", "漢字 \U0001f600", insult, insult, "ka lo mi " * 300_000]
    documents = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    scores = [r["score"] for r in toxicity.score_toxicity(documents, model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert scores[5] == scores[6] > 0.5 > scores[7]
    assert scores[0] == scores[1]
    assert toxicity.score_toxicity(documents.where("false"), model).count() == 0


def test_one_label_alone_scores_its_share(spark):
    documents = spark.createDataFrame([(i, "some text here") for i in range(8)], "doc_id long, text string")
    for toxic in (0, 1):
        labels = spark.createDataFrame([(i, toxic) for i in range(5)], "doc_id long, toxic int")
        known = toxicity.score_toxicity(documents, toxicity.fit(documents, labels)).first()["score"]
        assert known == pytest.approx(toxic, abs=1e-6)
