"""Relational table output through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_new_keys(
    batch: DataFrame,
    url: str,
    table: str,
    key_cols: Sequence[str],
    properties: dict[str, str] | None = None,
) -> None:
    """Append the rows of ``batch`` whose key is not in ``table`` yet.

    A streaming job emits each closed window once, keyed by its start; when a
    micro-batch is replayed after a failure its rows are already there and are
    skipped, so the table never gets duplicates. Only keys within the batch's
    own key range are read back from the database.
    """
    props = dict(properties or {})
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        first = key_cols[0]
        bounds = batch.agg(F.min(first).alias("lo"), F.max(first).alias("hi")).first()
        reader = batch.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in props.items():
            reader = reader.option(k, v)
        try:
            existing = reader.load().where(F.col(first).between(bounds.lo, bounds.hi)).select(*key_cols)
            fresh = batch.join(existing, list(key_cols), "left_anti")
        except Exception as exc:
            if "exist" not in str(exc).lower():
                raise
            fresh = batch
        fresh.write.jdbc(url, table, mode="append", properties=props)
    finally:
        batch.unpersist()
