"""Removal of long passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bitmap import mark, marked
from eventlens.llm.lineage import written_once
from eventlens.llm.passages import Classify, Unit, repeated_spans
from eventlens.llm.phrases import located_phrases
from eventlens.llm.rolling import text_blocks
from eventlens.llm.suffixes import suffix_windows


TOUCHED_BITS = 26


def _covered(spans: pa.Array, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which symbols of a block the spans of its texts cover."""
    change = np.zeros(int(first[-1]) + 1, np.int32)
    flat = spans.flatten()
    if len(flat):
        base = first[pc.list_parent_indices(spans).to_numpy()]
        np.add.at(change, base + flat.field("start").to_numpy(), 1)
        np.add.at(change, base + flat.field("stop").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _removal(documents: DataFrame, unit: Unit, classify: Classify) -> DataFrame:
    """``doc_id``, ``size`` and ``n_removed`` in units, ``n_spans`` removed and the ``kept`` bytes."""
    found = written_once(repeated_spans(documents, unit, classify))
    bitmap = documents.sparkSession.sparkContext.broadcast(
        mark(found.select(F.xxhash64("doc_id").alias("id_hash")), "id_hash", TOUCHED_BITS)
    )

    @F.pandas_udf("boolean")
    def touched(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap.value, hashes.to_numpy()))

    # Only documents that lose something need their spans, so only they are shuffled.
    texts = documents.select("doc_id", "text").withColumn("touched", touched(F.xxhash64(F.col("doc_id").cast("long"))))
    none = F.lit(None).cast(found.schema["spans"].dataType)
    joined = (
        texts.where("touched").join(found, "doc_id", "left").select("doc_id", "text", "spans")
        .union(texts.where("NOT touched").select("doc_id", "text", none.alias("spans")))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, first, begins, ends, data = unit.symbols(block.column("text"))
            gone = _covered(block.column("spans"), np.diff(first), first)
            removed = np.diff(np.r_[0, np.cumsum(gone)][first])
            heads = gone & ~np.r_[False, gone[:-1]]
            heads[first[:-1][first[:-1] < first[1:]]] = gone[first[:-1][first[:-1] < first[1:]]]
            n_spans = np.diff(np.r_[0, np.cumsum(heads)][first])
            kept = []
            for i in range(block.num_rows):
                a, b = first[i], first[i + 1]
                stay = ~gone[a:b]
                if unit.words:
                    raw = data[begins[a] : ends[b - 1]].tobytes() if b > a else b""
                    words = raw.split()
                    kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay.tolist()) if s]))
                else:
                    kept.append(data[a:b][stay].tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(first)), pa.array(removed), pa.array(n_spans), pa.array(kept, pa.binary())],
                ["doc_id", "size", "n_removed", "n_spans", "kept"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, size long, n_removed long, n_spans long, kept binary")


def drop_repeated_phrases(documents: DataFrame, words: int = 50) -> DataFrame:
    """Remove words inside passages of ``words`` words that a document with a smaller id also holds.

    Passages are judged on the input, not on what is left. Kept words are
    joined by one space. Null texts have no words; rows without an id keep all.
    """
    return _removal(documents, Unit(words=True, length=words, gram=max(words // 5, 1), within=False), located_phrases)


def drop_repeated_substrings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove bytes inside strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Null texts are empty; rows without an id keep all.
    """
    return _removal(documents, Unit(words=False, length=length, gram=max(length // 5, 1), within=True), suffix_windows)
