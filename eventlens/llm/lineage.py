"""Cutting a DataFrame's lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import checkpoint_root


def written_once(rows: DataFrame) -> DataFrame:
    """The same rows, worked out once and then read from the checkpoint folder.

    The files survive lost executors. Spark removes them with the DataFrame
    when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
