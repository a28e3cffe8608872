"""Session-level helpers shared by queries and jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach, so
    lineage cuts and stream state survive the loss of an executor. When the
    setting is absent a local session, as in tests, gets a fresh private folder,
    recorded in the session so later calls agree; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's files."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_arrow_batches(spark: SparkSession, size: str = "1m") -> Iterator[None]:
    """Jobs that run inside send their rows to Python in Arrow batches of about ``size`` at most.

    By default a batch has up to 10,000 rows, and each task holds it several
    times over: in the JVM's buffers and in the Python worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions and classes to Python workers by value.

    Executor-side code of this library (sink writers, the replay source) then
    runs on workers that have only PySpark installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
