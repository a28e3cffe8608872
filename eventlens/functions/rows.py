"""Row selection that evaluates a costly parse only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(parsed: DataFrame, condition: Column, columns: Sequence[str], otherwise: Column | None = None) -> DataFrame:
    """Rows of ``parsed`` where ``condition`` holds, projected to ``columns``.

    This is a filter written as a flat map of zero or one rows on purpose: a
    plain ``where`` on columns derived by an expensive expression (splitting a
    line, parsing JSON) is pushed below the projection by the optimizer and
    evaluates that expression once more for the test; here the test and the
    output read the same, once-computed columns. ``otherwise`` replaces the
    empty result for rows that fail, e.g. with ``raise_error`` for strict reads.
    """
    fallback = F.array() if otherwise is None else otherwise
    picked = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns]))).otherwise(fallback)
    return parsed.select(F.inline(picked))
