"""Read plain text log files as raw line tables with exact line numbers.

Spark's text reader splits large files into blocks and has no line numbers.
Each line gets a position inside its read task from
``monotonically_increasing_id`` (consecutive within a task) and its block's
start offset from ``input_file_block_start``. A small table of lines per
(file, block) gives, per file, how many lines precede each block; adding the
two yields the 1-based line number. The lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def block_offsets(lines: DataFrame) -> DataFrame:
    """Per file and block of ``number_lines``' input: the position of its first line, and how many lines precede it."""
    blocks = lines.withColumn("_pos", F.monotonically_increasing_id()).groupBy("file_name", "block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "file_name", "block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )


def number_lines(lines: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``line_no`` to text lines that carry their ``file_name`` and ``block``, the offset their read task began at.

    The lines must still be in the order and the partitions they were read in.
    ``offsets`` are their ``block_offsets``, if the caller has computed them already.
    """
    placed = lines.withColumn("_pos", F.monotonically_increasing_id())
    offsets = block_offsets(lines) if offsets is None else offsets
    line_no = F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    kept = [c for c in lines.columns if c != "block"]
    return placed.join(offsets, ["file_name", "block"]).select(*kept, line_no.cast("long").alias("line_no"))


def read_log_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Text files under ``path`` as rows of (file_name, line_no, line)."""
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    lines = reader.load(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("block"), F.col("value").alias("line")
    )
    return number_lines(lines).select("file_name", "line_no", "line")


def _path_below(folder: str) -> Column:
    """The path of the file a row comes from, from ``folder`` on, as it was written."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    tail = folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
    return F.substring_index(path, tail, -1)


def stream_log_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files that arrive anywhere below ``folder``: ``file_name, block, line``.

    Each file is read once, when it appears, so a log must be moved there when
    it is complete. Names are paths below ``folder``. ``number_lines`` gives the
    lines of a micro-batch their numbers.
    """
    reader = spark.readStream.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        _path_below(folder).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
