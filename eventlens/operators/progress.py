"""Event-time progress audits: watermarks per arrival stream and late rows.

A stream's watermark after a row is the largest event time seen so far minus
an allowed delay. A row is late when its event time is at or behind the
watermark left by the rows that arrived before it. This models a watermark
after every row, so it bounds what a real stream (which advances its
watermark once per micro-batch) can drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def running_max_before(
    rows: DataFrame,
    stream_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str = "max_before",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among earlier rows of the stream.

    Streams are identified by ``stream_cols`` and read in ``order_col`` order
    (an integer position such as a line number or an offset); the first row of
    a stream gets null. Rows with null values do not count.

    A stream may hold a large share of all rows, so it is cut into blocks of
    ``block_rows`` positions: a running maximum is taken inside each block
    (spread over many tasks), the maximum of every earlier block is carried
    over a small per-block table, and the two are combined.
    """
    keys = [*stream_cols, "_blk"]
    blocked = rows.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_rows)))
    within = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_in", F.max(value_col).over(within))

    blocks = scanned.groupBy(*keys).agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*stream_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, F.max("_bmax").over(earlier).alias("_before"))

    joined = scanned.join(carried, keys, "left")
    return joined.select(*rows.columns, F.greatest("_in", "_before").alias(out_col))


def with_watermark_ms(
    rows: DataFrame,
    stream_cols: Sequence[str],
    order_col: str,
    event_ms_col: str,
    delay_ms: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``watermark_ms`` (null for a stream's first row) and ``is_late``."""
    with_max = running_max_before(rows, stream_cols, order_col, event_ms_col, "_max", block_rows)
    wm = F.try_subtract(F.col("_max"), F.lit(delay_ms))
    late = F.coalesce(F.col(event_ms_col) <= wm, F.lit(False))
    return with_max.select(*rows.columns, wm.alias("watermark_ms"), late.alias("is_late"))


def running_count(
    rows: DataFrame,
    key_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    out_col: str = "running_n",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``out_col``: how many rows of the same key come up to and including this one.

    Rows are ordered by ``order_cols``, whose first column ``block_col`` is an
    integer position (an arrival sequence number). A frequent key is cut into
    blocks of ``block_rows`` positions, counted inside each block in parallel,
    and shifted by the total of its earlier blocks.
    """
    keys = [*key_cols, "_blk"]
    blocked = rows.withColumn("_blk", F.floor(F.col(block_col) / F.lit(block_rows)))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    scanned = blocked.withColumn("_in", F.row_number().over(within))

    blocks = scanned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*key_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, F.sum("_bn").over(earlier).alias("_before"))

    joined = scanned.join(carried, keys, "left")
    total = (F.col("_in") + F.coalesce(F.col("_before"), F.lit(0))).cast("long")
    return joined.select(*rows.columns, total.alias(out_col))
