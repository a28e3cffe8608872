"""Rows that a windowed job loses to its watermark, kept visible.

A stream drops late rows silently. This job runs beside it on the same input:
it writes the rows that arrive behind the watermark to a table of their own,
and counts them per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.behavior import HOT_SLIDE_MS, HOT_WINDOW_MS
from eventlens.sources.lines import SKIP, parse_behavior_lines
from eventlens.streaming.tables import define_table, replace_partition

DELAY_MS = 5_000
LATE, COUNTS = "late_rows", "late_counts"


def define_late_tables(spark: SparkSession, database: str, location: str) -> None:
    """Declare the side output and its counts in ``database``; what they hold stays."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    late = "file_name string, line_no long, user_id long, item_id long, behavior string, event_ms long, watermark_ms long, lost_windows long"
    define_table(spark, f"`{database}`.{LATE}", f"{late}, batch long", f"{location}/{LATE}", ("batch",))
    counts = "events long, late long, lost long, latest_ms long"
    define_table(spark, f"`{database}`.{COUNTS}", f"{counts}, batch long", f"{location}/{COUNTS}", ("batch",))


def record_late_rows(
    events: DataFrame, batch_id: int, database: str, delay_ms: int = DELAY_MS, size_ms: int = HOT_WINDOW_MS, slide_ms: int = HOT_SLIDE_MS
) -> None:
    """Write the rows of one micro-batch that are behind the watermark, and how many there are.

    The watermark is the latest event time of all earlier batches less
    ``delay_ms``, as the stream had it when the batch began. A late row still
    counts in windows that are open; ``lost_windows`` says in how many of its
    sliding windows it no longer does. Doing a batch again changes nothing.
    """
    spark = events.sparkSession
    latest = spark.table(f"`{database}`.{COUNTS}").where(F.col("batch") < batch_id).agg(F.max("latest_ms")).first()[0]
    mark = F.lit(None if latest is None else latest - delay_ms).cast("long")
    began = F.col("event_ms") - F.pmod("event_ms", F.lit(slide_ms))
    closed = F.floor((mark - began) / slide_ms)
    judged = events.where(F.col("ts").isNotNull()).select(
        "file_name", "line_no", "user_id", "item_id", "behavior", "event_ms", mark.alias("watermark_ms"),
        F.greatest(F.least(closed, F.lit(size_ms // slide_ms)), F.lit(0)).cast("long").alias("lost_windows"),
    ).persist()
    late = F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False))
    replace_partition(judged.where(late), f"`{database}`.{LATE}", f"batch = {int(batch_id)}")
    counts = judged.agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"), F.count_if(late & (F.col("lost_windows") > 0)).alias("lost"),
        F.max("event_ms").alias("latest_ms"),
    )
    replace_partition(counts, f"`{database}`.{COUNTS}", f"batch = {int(batch_id)}")
    judged.unpersist()


def late_rows_stream(
    lines: DataFrame, database: str, checkpoint: str, decode_mode: str = SKIP, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the late rows of raw behaviour lines in the tables of ``define_late_tables``."""
    writer = (
        parse_behavior_lines(lines).rows(decode_mode).writeStream.queryName("late_rows")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda events, batch_id: record_late_rows(events, batch_id, database))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
