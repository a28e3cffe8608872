"""Streaming readers for raw inputs.

Raw line and message tables can be streamed from a folder of Parquet files
(``read_raw_stream``), which is how archived logs are replayed and how the
jobs are tested. Live inputs come from a Kafka topic or a text socket; those
readers need the Kafka connector on the classpath or a listening socket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import TABLE_SCHEMAS


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Stream new Parquet files of a raw table from ``folder`` (schema declared, never inferred)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
) -> DataFrame:
    """Messages of a Kafka topic as raw topic rows (topic, part_no, msg_offset, kafka_ts, msg_key, value).

    ``earliest`` replays the topic from its start, ``latest`` reads only
    messages that arrive after the job starts.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        "topic",
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of text from a socket, numbered in arrival order by their capture time.

    A socket cannot be replayed after a failure, so it suits demonstrations
    only; durable jobs read a topic or files.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).option(
        "includeTimestamp", True
    ).load()
    return lines.select(F.col("timestamp").alias("received_ts"), F.col("value").alias("line"))
