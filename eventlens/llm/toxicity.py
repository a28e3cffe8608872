"""Toxicity by compression distance: which of two dictionaries shortens a text more.

One zstandard dictionary is trained on ordinary text and one on what toxic
text has of its own. Every text is cut into short windows, each is compressed
once with the ordinary dictionary and once with both, and the bytes saved by
the toxic part become a score. Limits for the savings are calibrated on
labelled documents, each measured with dictionaries that have not seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LABEL = 2000
"""At most this many documents of each label are learnt from."""
PARTS = 3
"""The documents learnt from are measured in so many parts, by dictionaries of the other parts."""
LONGEST_SAMPLED = 20_000
"""Longer texts, in bytes, are scored but not learnt from."""
WINDOW, OVERLAP = 64, 16
GRAM = 5
SEGMENT = 20
ORDINARY_BYTES, TOXIC_BYTES = 8192, 2048
SHARE, RATIO = 0.02, 8
"""Strings in this share of toxic texts, and so many times as common as in ordinary ones, are toxic text's own."""


def _windows(text: str | None) -> list[bytes]:
    """Overlapping windows of the whole text; an empty text has one empty window."""
    data = (text or "").encode()
    return [data[i : i + WINDOW] for i in range(0, max(len(data) - OVERLAP, 1), WINDOW - OVERLAP)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=GRAM, window_log=17, hash_log=15, chain_log=15, search_log=3,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=known)


def _trained(size: int, samples: list[bytes], segment: int, match: int) -> bytes:
    """A trained dictionary; too little text to train on is the dictionary itself."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=match).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, and how savings per window turn into a score."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __getstate__(self) -> dict:  # compressors stay with their process
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

    def savings(self, text: str | None) -> np.ndarray:
        """How many bytes the toxic dictionary saves: at most, on average, how often how many."""
        plain, both = (c.compress for c in self._compressors)
        saved = np.array([len(plain(w)) - len(both(w)) for w in _windows(text)], np.float64)
        most = np.sort(saved)[-4:]
        often = [(saved >= limit).mean() for limit in (1, 2, 3)]
        return np.array([saved.max(), saved.mean(), *often, most.mean(), np.log(len(saved))])

    def scores(self, savings: np.ndarray) -> np.ndarray:
        scaled = np.c_[np.ones(len(savings)), (savings - self.centre) / self.spread]
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights, -30, 30)))


def _grams(data: bytes) -> np.ndarray:
    """All strings of GRAM bytes as numbers, by start."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(len(values) - GRAM + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(GRAM):
        found = found << np.uint64(8) | values[i : i + n]
    return found


def _own_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Passages of toxic texts made of strings that are rare in ordinary ones."""
    holding = lambda texts: np.unique(np.concatenate([np.unique(_grams(t)) for t in texts]), return_counts=True)
    (grams, n), (others, m) = holding(toxic), holding(ordinary)
    at = np.minimum(np.searchsorted(others, grams), len(others) - 1)
    elsewhere = np.where(others[at] == grams, m[at], 0)
    often = n >= max(3, SHARE * len(toxic))
    own = grams[often & (n / len(toxic) >= RATIO * (elsewhere + 0.5) / len(ordinary))]
    passages = []
    for text in toxic:
        hit = np.flatnonzero(np.isin(_grams(text), own))
        change = np.bincount(hit, minlength=len(text) + 1) - np.bincount(hit + GRAM, minlength=len(text) + 1)
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0, 0]))
        passages += [text[i:j] for i, j in zip(edges[::2], edges[1::2])]
    return passages


def _calibrated(savings: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method; ``counts`` says how many documents each row stands for."""
    centre, spread = savings.mean(axis=0), savings.std(axis=0) + 1e-9
    rows = np.c_[np.ones(len(savings)), (savings - centre) / spread]
    weights = np.zeros(rows.shape[1])
    counts = counts / counts.mean()
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (counts * guess * (1 - guess))[:, None]).T @ rows + np.eye(len(weights))
        weights += np.linalg.solve(bend, rows.T @ (counts * (toxic - guess)) - weights)
    return centre, spread, weights


def _dictionaries(rows: list[tuple[int, str]]) -> ToxicityModel:
    """Both dictionaries, trained on ``(label, text)``, without limits yet."""
    texts = {label: [f" {text} ".encode() for own, text in rows if own == label] for label in (0, 1)}
    plain = [t[i : i + WINDOW] for t in texts[0] for i in range(0, len(t), WINDOW)]
    own = b"".join(_own_passages(texts[1], texts[0])) or b" "
    toxic = _trained(TOXIC_BYTES, [own[i : i + 64] for i in range(0, len(own), 64)], SEGMENT, 6)
    return ToxicityModel(_trained(ORDINARY_BYTES, plain, 64, 8), toxic, np.zeros(7), np.ones(7), np.zeros(8))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` (0 or 1); rows without text or label are ignored.

    Takes the SAMPLE_PER_LABEL documents of each label whose ids hash lowest,
    so the same rows give the same model. With fewer than PARTS documents
    of a label, every text scores the share of toxic documents (0 without labels).
    """
    usable = documents.where(F.octet_length("text") <= LONGEST_SAMPLED).select("doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label IN (0, 1)")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    known = known.join(usable, "doc_id", "left_semi").distinct()
    lowest = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
    drawn = F.broadcast(lowest(0).union(lowest(1)))
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(drawn, "doc_id").orderBy(F.xxhash64("doc_id"), "text")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in rows.collect():  # bounded by SAMPLE_PER_LABEL and LONGEST_SAMPLED
        texts[row["label"]].append(row["text"])
    if min(map(len, texts.values())) < PARTS:
        share = totals.get(1, 0) / max(sum(totals.values()), 1)
        odds = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return ToxicityModel(b" ", b" ", np.zeros(7), np.ones(7), np.r_[odds, np.zeros(7)])
    rows = [(label, text) for label, found in texts.items() for text in found]
    part = np.array([i % PARTS for found in texts.values() for i in range(len(found))])
    savings = np.zeros((len(rows), 7))
    for p in range(PARTS):
        unseen = _dictionaries([row for row, own in zip(rows, part) if own != p])
        for i in np.flatnonzero(part == p):
            savings[i] = unseen.savings(rows[i][1])
    toxic = np.array([label for label, _ in rows], np.float64)
    stands_for = np.where(toxic == 1, totals[1] / toxic.sum(), totals[0] / (1 - toxic).sum())
    model = _dictionaries(rows)
    return ToxicityModel(model.ordinary, model.toxic, *_calibrated(savings, toxic, stands_for))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; only the text counts, and null counts as empty.

    Whole texts are scored, window by window, however long they are. Equal
    texts score alike, and repeated rows each give a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few kilobytes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            savings = np.array([shared.value.savings(t.as_py()) for t in batch.column("text")]).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(savings))], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
