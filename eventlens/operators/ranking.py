"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rnk",
) -> DataFrame:
    """Keep the first ``n`` rows of every group, numbered from 1.

    Ties get different numbers, broken by the later entries of ``order``; a
    group with fewer than ``n`` rows keeps all of them, independently of other
    groups. ``row_number() <= n`` lets Spark insert a partial group limit
    before the shuffle, so only ``n`` rows per group and task cross the
    network however large a group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = rows.withColumn(rank_name, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_name) <= n)


def top_n(rows: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rnk") -> DataFrame:
    """The first ``n`` rows of the whole input, numbered from 1.

    ``orderBy().limit()`` is planned as a per-task top-n followed by a merge
    of at most ``n`` rows per task, so no task sees the whole input; the rank
    is then numbered over those ``n`` rows only.
    """
    head = rows.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w).cast("long"))
