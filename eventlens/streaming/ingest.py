"""Loading plain text logs into named tables, with a quarantine and a ledger.

One stream picks up the files of all logs. Every micro-batch decodes its lines
once and writes three things under its own number: the rows that decode to the
log's table, the other lines to the quarantine, and a count per file to the
ledger. A batch that runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.lines import parse_behavior_lines, parse_order_lines, parse_user_lines
from eventlens.sources.text_files import block_offsets, number_lines, stream_log_lines
from eventlens.streaming.tables import define_table, replace_partition

PARSERS = {"behavior_log": parse_behavior_lines, "order_log": parse_order_lines, "user_export": parse_user_lines}
LOADED_COLUMNS = {
    "behavior_log": "file_name string, line_no long, user_id long, item_id long, type_id int, behavior string, event_ms long, ts timestamp",
    "order_log": "file_name string, line_no long, order_id long, event_type string, tx_id string, event_ms long, ts timestamp",
    "user_export": "file_name string, line_no long, id long, username string, password string",
}
REJECTED, LEDGER = "rejected_lines", "load_ledger"


def define_ingest_tables(spark: SparkSession, database: str, location: str) -> None:
    """Declare the tables of the job in ``database``, over files below ``location``; what they hold stays."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for log, columns in LOADED_COLUMNS.items():
        define_table(spark, f"`{database}`.{log}", f"{columns}, batch long", f"{location}/{log}", ("batch",))
    lines = "file_name string, line_no long, line string, reason string, log string, batch long"
    define_table(spark, f"`{database}`.{REJECTED}", lines, f"{location}/{REJECTED}", ("log", "batch"))
    counts = "file_name string, lines long, loaded long, rejected long, log string, batch long"
    define_table(spark, f"`{database}`.{LEDGER}", counts, f"{location}/{LEDGER}", ("log", "batch"))


def load_batch(lines: DataFrame, batch_id: int, database: str) -> None:
    """Write one micro-batch of ``log, file_name, block, line``; doing so again changes nothing."""

    def replace(rows: DataFrame, table: str, part: str = "") -> None:
        replace_partition(rows, f"`{database}`.{table}", f"{part}batch = {int(batch_id)}")

    lines = lines.persist()  # numbering needs two passes; only the first one reads the files
    for log, parser in PARSERS.items():
        own = lines.where(F.col("log") == log)
        offsets = block_offsets(own).persist()
        offsets.count()  # with their size known, Spark broadcasts them if they are few, and need not shuffle the lines
        decoded = parser(number_lines(own, offsets))
        parsed = decoded.parsed.persist()
        sound = F.col("reason").isNull()
        replace(parsed.where(sound).select(*decoded.columns), log)
        replace(parsed.where(~sound).select(*decoded.reject_columns), REJECTED, f"log = '{log}', ")
        counts = parsed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(sound).alias("loaded"), F.count_if(~sound).alias("rejected")
        )
        replace(counts, LEDGER, f"log = '{log}', ")
        parsed.unpersist()
        offsets.unpersist()
    lines.unpersist()


def ingest_logs_stream(
    spark: SparkSession,
    folders: dict[str, str],
    database: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load the files that arrive below each log's folder into the tables of ``define_ingest_tables``."""
    logs = [stream_log_lines(spark, folder, max_files_per_trigger).withColumn("log", F.lit(log)) for log, folder in folders.items()]
    writer = (
        reduce(DataFrame.unionByName, logs).writeStream.queryName("log_ingest")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda lines, batch_id: load_batch(lines, batch_id, database))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def load_ledger(spark: SparkSession, database: str) -> DataFrame:
    """Per log and file: its lines, and how many were loaded and rejected."""
    counts = spark.table(f"`{database}`.{LEDGER}").groupBy("log", "file_name")
    return counts.agg(*(F.sum(c).alias(c) for c in ("lines", "loaded", "rejected")))
