"""Audits across both message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import millis_to_ts, ts_to_millis
from eventlens.operators.progress import with_watermark_ms
from eventlens.plans.books import book_actions
from eventlens.plans.registrations import registration_rows

LATE_DELAY_MS = 5_000


def topic_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages behind a 5 s watermark kept per topic partition, in offset order."""
    cols = ["topic", "part_no", "msg_offset", "ts"]
    timed = (
        book_actions(spark, data_dir).select(*cols)
        .unionByName(registration_rows(spark, data_dir).select(*cols))
        .where(F.col("ts").isNotNull())
        .withColumn("_ms", ts_to_millis(F.col("ts")))
    )
    audited = with_watermark_ms(timed, ["topic", "part_no"], "msg_offset", "_ms", LATE_DELAY_MS)
    return audited.where("is_late").select(
        "topic",
        "part_no",
        "msg_offset",
        "ts",
        millis_to_ts(F.col("watermark_ms")).alias("watermark"),
        (F.col("watermark_ms") - F.col("_ms")).alias("behind_ms"),
    )
