"""Named streaming tables and continuous SQL.

A job can declare its decoded input as a named view and its result as a SQL
``SELECT`` over that view; the select then runs continuously into a sink, the
way an ``INSERT INTO sink SELECT ... FROM source`` statement would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def use_database(spark: SparkSession, name: str) -> None:
    """Create a catalog database if needed and make it the current one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def define_view(spark: SparkSession, name: str, frame: DataFrame) -> None:
    """(Re)define a named view, replacing any older definition of the same name.

    A watermark declared on ``frame`` stays in force for queries on the view.
    """
    spark.catalog.dropTempView(name)
    frame.createOrReplaceTempView(name)


def define_table(
    spark: SparkSession, name: str, columns: str, location: str, partitioned_by: tuple[str, ...] = ()
) -> None:
    """(Re)define a named Parquet table over the files in ``location``.

    Only the definition is replaced: files stay, so a job that restarts and
    declares its tables again finds what it wrote. A table whose files Spark
    owns is left alone, since dropping it would delete them.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; dropping it would delete its rows")
        spark.sql(f"DROP TABLE {name}")
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partitioned_by:
        spark.createDataFrame([], columns).write.mode("append").partitionBy(*partitioned_by).parquet(location)  # makes the folder
        spark.catalog.recoverPartitions(name)


def replace_partition(rows: DataFrame, table: str, partition: str) -> None:
    """Make ``rows`` the whole content of one partition, e.g. ``batch = 7``, however often that is repeated."""
    rows.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION ({partition}) SELECT * FROM {{rows}}", rows=rows)


def insert_stream(frame: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to a named table, exactly once (``INSERT INTO table SELECT ...``)."""
    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.toTable(table)


def continuous_select(
    spark: SparkSession,
    select_sql: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a SQL select over streaming views continuously, handing every micro-batch to ``sink``."""
    writer = (
        spark.sql(select_sql)
        .writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Hourly thumbs over the named view of decoded book actions. Non-thumbs rows
# are counted as zero rather than filtered out, so they still advance event
# time and close windows.
BOOK_THUMBS_PER_HOUR_SELECT = """
SELECT window.start AS window_start,
       CAST(pmod(floor(unix_seconds(window.start) / 3600), 24) AS BIGINT) AS hour_of_day,
       book_thumbs
FROM (
  SELECT window(ts, '1 hour') AS window, count_if(behavior = 'thumbs') AS book_thumbs
  FROM {source}
  GROUP BY window(ts, '1 hour')
)
WHERE book_thumbs > 0
"""
