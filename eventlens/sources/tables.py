"""Batch readers for the raw inputs, stored as one Parquet dataset per table.

Each raw table keeps its text exactly as it arrived (log lines, message
values) together with the columns that say where it came from (file and line
number, or topic partition and offset). Decoding is the jobs' business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw log lines: one row per line of a text file.
LOG_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Raw topic messages, as a message broker hands them out.
TOPIC_MESSAGES_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("part_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

# Captured text lines, numbered in arrival order.
TEXT_FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_ts", TimestampType()),
        StructField("line", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "behavior_log": LOG_LINES_SCHEMA,
    "order_log": LOG_LINES_SCHEMA,
    "user_export": LOG_LINES_SCHEMA,
    "book_actions": TOPIC_MESSAGES_SCHEMA,
    "registrations": TOPIC_MESSAGES_SCHEMA,
    "text_feed": TEXT_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    sep = "" if data_dir.endswith("/") else "/"
    return f"{data_dir}{sep}{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
