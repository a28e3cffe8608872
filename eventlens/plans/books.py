"""Book action topic: strict decoding and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import hour_of_day, ts_to_millis
from eventlens.operators.windows import HOUR_MS, tumbling_counts
from eventlens.sources.messages import decode_book_actions as decode_book_messages
from eventlens.sources.tables import read_table

THUMBS = "thumbs"
THUMBS_INDEX = "book_thumbs_per_hour"


def book_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded book actions (a malformed message fails the query)."""
    return decode_book_messages(read_table(spark, data_dir, "book_actions"))


def decode_book_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed book action rows with the event time truncated to seconds."""
    return book_actions(spark, data_dir).select(
        "part_no", "msg_offset", "user_id", "book_id", "book_type_id", "behavior", "create_time", "ts"
    )


def thumbs_per_hour(actions: DataFrame, behavior: str = THUMBS) -> DataFrame:
    """Matching actions per 1 h window: window_start, hour_of_day, book_thumbs."""
    thumbs = actions.where(F.col("behavior") == behavior).select("ts")
    counted = tumbling_counts(thumbs, [], "ts", HOUR_MS, "book_thumbs")
    return counted.select("window_start", hour_of_day(F.col("window_start")).alias("hour_of_day"), "book_thumbs")


def book_thumbs_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """'thumbs' actions per hour window, labelled by the UTC hour of day."""
    return thumbs_per_hour(book_actions(spark, data_dir))


def hourly_book_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of every kind per hour window and behaviour value."""
    actions = book_actions(spark, data_dir).select("behavior", "ts")
    counted = tumbling_counts(actions, ["behavior"], "ts", HOUR_MS, "action_count")
    return counted.select(
        "window_start", hour_of_day(F.col("window_start")).alias("hour_of_day"), "behavior", "action_count"
    )


def index_documents(hourly: DataFrame, index_name: str = THUMBS_INDEX) -> DataFrame:
    """Search-index documents for hourly counts.

    The document id is the window start in epoch milliseconds, so writing the
    same window again overwrites its document instead of adding a copy (the
    hour of day alone would collide across days).
    """
    source = F.to_json(F.struct("hour_of_day", "book_thumbs"))
    return hourly.select(
        F.lit(index_name).alias("index_name"),
        ts_to_millis(F.col("window_start")).cast("string").alias("doc_id"),
        "hour_of_day",
        "book_thumbs",
        source.alias("source"),
    )


def thumbs_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents the hourly thumbs job indexes, one per hour window."""
    return index_documents(book_thumbs_per_hour_job(spark, data_dir))
