"""Replay an archived table as a live stream, one arrival slice per micro-batch.

Archived logs and topics carry their arrival order (file hour, broker time).
Replaying them in that order, a slice at a time, shows what a continuously
running job would have produced, including which rows its watermark drops.

Spark stages the table once, partitioned by slice number, in the shared
checkpoint folder. A small streaming source then releases one slice per
micro-batch; each slice's files are read inside the tasks as Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventlens.session import scratch_path, ship_by_value

REPLAY_FORMAT = "arrival_replay"

FILE_ROWS = 250_000


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _ReplayReader(DataSourceStreamReader):
    """Releases one staged slice per micro-batch; each of its files is a task."""

    def __init__(self, path: str, slices: list[int], columns: list[str]):
        self.path = path.rstrip("/")
        self.slices = slices
        self.columns = columns
        self._released = 0

    def _open(self, path: str):
        import pyarrow.fs as pafs

        return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))

    def initialOffset(self) -> dict:
        return {"released": 0}

    def latestOffset(self) -> dict:
        self._released = min(self._released + 1, len(self.slices))
        return {"released": self._released}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        import pyarrow.fs as pafs

        found = []
        for number in self.slices[start["released"] : end["released"]]:
            folder = f"{self.path}/_slice={number}"
            fs, where = self._open(folder)
            for info in fs.get_file_info(pafs.FileSelector(where)):
                if info.is_file and not info.base_name.startswith(("_", ".")):
                    found.append(_File(f"{folder}/{info.base_name}"))
        return found

    def commit(self, end: dict) -> None:
        self._released = max(self._released, end["released"])

    def read(self, partition: _File):
        import pyarrow as pa
        import pyarrow.dataset as ds

        fs, where = self._open(partition.path)
        for batch in ds.dataset(where, filesystem=fs, format="parquet").to_batches(columns=self.columns):
            yield _micros_utc(batch, pa)


def _micros_utc(batch, pa):
    """Timestamps as microseconds in UTC, the Arrow form of Spark's timestamp type."""
    arrays = []
    for field, column in zip(batch.schema, batch.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us", tz="UTC"))
        arrays.append(column)
    return pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)


class ArrivalReplaySource(DataSource):
    """Streaming source over a table staged by :func:`stage_slices`.

    Options: ``path`` (staged folder), ``slices`` (their numbers in order, with
    commas) and ``schema`` (DDL of the rows).
    """

    @classmethod
    def name(cls) -> str:
        return REPLAY_FORMAT

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        slices = [int(n) for n in self.options["slices"].split(",") if n]
        return _ReplayReader(self.options["path"], slices, schema.fieldNames())


def stage_slices(frame: DataFrame, slice_no: Column, folder: str) -> list[int]:
    """Write ``frame`` partitioned by arrival slice number; return the slices that exist, in order.

    Files hold at most FILE_ROWS rows, so that many tasks read a large slice.
    """
    staged = frame.withColumn("_slice", slice_no.cast("long"))
    staged.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("_slice").parquet(folder)
    numbers = frame.sparkSession.read.parquet(folder).select("_slice").distinct().collect()
    return sorted(int(n) for (n,) in numbers)


def replay_updates(
    spark: SparkSession,
    frame: DataFrame,
    slice_no: Column,
    build: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Run ``build`` over ``frame`` replayed slice by slice, in update mode.

    ``build`` turns the replayed raw rows into a streaming aggregation. Every
    micro-batch's updated rows are written under the checkpoint folder
    (a replayed batch overwrites its own output); the result holds each key's
    last update, i.e. what the running job held when the replay ended.
    """
    work = scratch_path(spark, name)
    slices = stage_slices(frame, slice_no, f"{work}/in")
    ship_by_value(__name__)
    spark.dataSource.register(ArrivalReplaySource)
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    stream = (
        spark.readStream.format(REPLAY_FORMAT)
        .option("path", f"{work}/in")
        .option("slices", ",".join(map(str, slices)))
        .option("schema", schema_ddl)
        .load()
    )
    out = f"{work}/out"
    updates_stream = build(stream)
    if not slices:
        return spark.createDataFrame([], updates_stream.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        updates_stream.writeStream.queryName(f"{name}_replay")
        .outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(sink)
        .trigger(processingTime="0 seconds")
        .start()
    )
    try:
        while True:
            query.processAllAvailable()
            progress = query.lastProgress
            if progress and progress["sources"] and _released(progress["sources"][0]["endOffset"]) >= len(slices):
                break
    finally:
        query.stop()
    updates = spark.read.parquet(out).drop("batch")
    last = [F.max_by(F.col(c), F.col("_batch")).alias(c) for c in updates.columns if c not in (*key_cols, "_batch")]
    return updates.groupBy(*key_cols).agg(*last)


def _released(offset) -> int:
    """How many slices a progress report's end offset (a dict, or its text) has released."""
    if isinstance(offset, dict):
        return int(offset["released"])
    match = re.search(r"released\W+(\d+)", str(offset))
    return int(match.group(1)) if match else -1
