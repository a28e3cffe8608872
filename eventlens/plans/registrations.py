"""Registration topic: lenient decoding, quarantine and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import DAY_MS, MINUTE_MS, distinct_per_window, has_window, tumbling_window
from eventlens.sources import messages
from eventlens.sources.tables import read_table

REGISTER_WINDOW_MS = 5 * MINUTE_MS
# Relative standard deviation asked of the distinct-count sketch.
APPROX_RSD = 0.01


def registration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_registrations(read_table(spark, data_dir, "registrations"))


def decode_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration messages that are complete JSON objects, typed."""
    return registration_rows(spark, data_dir).select(
        "part_no", "msg_offset", "id", "username", "create_time", "ts"
    )


def registration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration messages the lenient decoder skips, unchanged."""
    return messages.registration_rejects(read_table(spark, data_dir, "registrations"))


def register_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered ids per 5-minute window."""
    rows = registration_rows(spark, data_dir).select("id", "ts")
    return distinct_per_window(rows, "id", "ts", REGISTER_WINDOW_MS, "user_count")


def daily_distinct_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered ids per UTC day."""
    rows = registration_rows(spark, data_dir).select("id", "ts")
    return distinct_per_window(rows, "id", "ts", DAY_MS, "user_count")


def approx_distinct_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct registered ids per 5-minute window.

    A HyperLogLog++ sketch keeps a bounded state per window whatever the
    number of ids, and duplicates never raise it.
    """
    rows = registration_rows(spark, data_dir).where(has_window("ts", REGISTER_WINDOW_MS))
    counted = rows.groupBy(tumbling_window("ts", REGISTER_WINDOW_MS).alias("_w")).agg(
        F.approx_count_distinct("id", APPROX_RSD).cast("double").alias("approx_user_count")
    )
    return counted.select(
        F.col("_w.start").alias("start_time"), F.col("_w.end").alias("end_time"), "approx_user_count"
    )
