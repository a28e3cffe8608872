"""Bitmaps of hashes: of fixed size whatever the input, so they can go to every task.

A bitmap may say yes to a value that was never marked, more often as it fills
up, but never no to one that was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits with the top bits of a 64-bit hash column marked."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, marks = (batch.column(c).to_numpy().tobytes() for c in ("word", "bits"))
            yield pa.RecordBatch.from_arrays([pa.array([word], pa.binary()), pa.array([marks], pa.binary())], ["word", "bits"])

    words = (
        rows.groupBy(F.shiftrightunsigned(column, 64 - bits + 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) % 64 as int))")).alias("bits"))
        .mapInArrow(pack, "word binary, bits binary")
    )
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    for word, marks in words.collect():  # 12 bytes for each of at most 2**(bits - 6) words
        bitmap[np.frombuffer(word, np.int32)] = np.frombuffer(marks, np.uint64)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (64-bit integers) may have been marked."""
    place = hashes.view(np.uint64) >> np.uint64(64 - (len(bitmap).bit_length() - 1 + 6))
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
