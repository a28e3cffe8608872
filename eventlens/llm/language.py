"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.rolling import SMALL_BLOCK_BYTES, mix, text_blocks, text_bytes

UNKNOWN = "und"
DIMENSIONS = 4096
"""Letter n-grams are hashed to this many dimensions."""
SAMPLE_PER_LANGUAGE = 500
"""Centroids are fitted on at most this many labelled documents of each language."""
CENTROIDS_PER_LANGUAGE = 4
FEWEST_GRAMS = 200
"""Rejection looks only at documents long enough for a settled distance."""

_FOLD = np.zeros(256, np.uint8)  # everything but letters becomes 0
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def gram_counts(column: pa.Array) -> np.ndarray:
    """Texts by dimensions: how often each byte trigram of letters and word ends occurs."""
    data, offsets = text_bytes(column)
    texts = len(offsets) - 1
    folded = _FOLD[data]
    if len(data) > 1:  # capital Latin-1 letters as two UTF-8 bytes
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        folded[1:] += capital.astype(np.uint8) * np.uint8(0x20)
    padded = np.zeros(len(folded) + 2 * texts + 2, np.uint32)  # texts end in two word ends
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    padded[np.arange(len(folded)) + 2 * owner + 1] = folded
    gram = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    spans = np.repeat(np.arange(texts), np.diff(offsets) + 2)
    useful = (gram[: len(spans)] & 0xFFFF00 != 0) & (gram[: len(spans)] & 0x00FFFF != 0)
    bins = mix(gram[: len(spans)][useful].astype(np.uint64)) % np.uint64(DIMENSIONS)
    cells = spans[useful] * DIMENSIONS + bins.astype(np.int64)
    return np.bincount(cells, minlength=texts * DIMENSIONS).reshape(texts, DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and the least cosine of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and the cosine with it."""
        if not len(self.centroids):
            return np.full(len(counts), -1), np.zeros(len(counts))
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors that are far from each other."""
    chosen = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = [i for i in range(len(centroids)) if (nearest == i).any()]
        centroids = _unit(np.array([vectors[nearest == i].mean(axis=0) for i in used]))
    return centroids


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or language are ignored.

    Document frequencies cover all labelled rows. Centroids are fitted on the
    SAMPLE_PER_LANGUAGE documents of each language whose id hashes lowest.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(DIMENSIONS, np.int64)
        for block in text_blocks(batches, size=SMALL_BLOCK_BYTES):
            total += block.num_rows
            found += (gram_counts(block.column("text")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.r_[total, found])], ["dimension", "n"]
        )

    sums = labelled.select("text").mapInArrow(frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n"))
    found = np.zeros(DIMENSIONS + 1)
    for dimension, n in sums.collect():  # one row per dimension
        found[dimension + 1] = n
    weights = np.log((1 + found[0]) / (1 + found[1:])).astype(np.float32) + np.float32(0.1)

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct()
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=SMALL_BLOCK_BYTES):
            rows = [np.minimum(r, 65535).astype(np.uint16).tobytes() for r in gram_counts(block.column("text"))]
            yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(rows, pa.binary())], ["lang", "counts"])

    drawn = (
        labelled.join(F.broadcast(sample), "doc_id", "left_semi").select("text", "lang")
        .mapInArrow(vectorise, "lang string, counts binary").toPandas()
    )
    model = LanguageModel(weights, np.empty((0, DIMENSIONS), np.float32), [], np.empty(0))
    centroids, languages, least = [], [], []
    for language, rows in drawn.sort_values(["lang", "counts"]).groupby("lang"):
        counts = np.array([np.frombuffer(c, np.uint16) for c in rows["counts"]], np.float32)
        long_enough = counts[counts.sum(axis=1) >= FEWEST_GRAMS]
        vectors = model.vectors(long_enough if len(long_enough) else counts)
        own = _cluster(vectors, CENTROIDS_PER_LANGUAGE)
        near = (vectors @ own.T).max(axis=1)
        centroids.append(own)
        languages += [str(language)] * len(own)
        least += [float(np.quantile(near, 0.01)) / 2] * len(own)
    if centroids:
        model = LanguageModel(weights, np.concatenate(centroids).astype(np.float32), languages, np.array(least))
    return model


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected`` for every text.

    Only the text counts. Null texts and texts without a letter are ``und``
    with score 0 and rejected. Other texts get the language of the nearest
    centroid; they are rejected when they have at least FEWEST_GRAMS n-grams
    and lie more than twice as far off as nearly all documents learnt from.
    ``keep`` names columns to pass on besides ``doc_id``.
    """
    passed = ["doc_id", *keep]
    seen_text = f"kept_{passed.index('text')}" if "text" in passed else "seen_text"  # a kept text travels once
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size per language
    names = pa.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, seen_text, SMALL_BLOCK_BYTES):
            counts = gram_counts(block.column(seen_text))
            best, score = shared.value.nearest(counts)
            letters = np.asarray(block.column("letters").to_numpy(zero_copy_only=False), bool)
            unknown = ~letters | (best < 0)
            floor = np.r_[shared.value.least, 0.0][best]
            far = (counts.sum(axis=1) >= FEWEST_GRAMS) & (score < floor)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(f"kept_{i}") for i in range(len(passed))),
                    names.take(pa.array(np.where(unknown, len(names) - 1, best))),
                    pa.array(np.where(unknown, 0.0, score)),
                    pa.array(unknown | far),
                ],
                [*passed, "lang_pred", "score", "rejected"],
            )

    own = [] if "text" in passed else [F.col("text").alias(seen_text)]
    seen = documents.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(passed)), *own, has_letter().alias("letters"))
    types = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in passed)
    return seen.mapInArrow(predict, f"{types}, lang_pred string, score double, rejected boolean")
