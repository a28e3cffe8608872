"""Synthetic behaviour log lines for trials and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def page_view_lines(
    spark: SparkSession,
    n: int,
    user_id: int = 1,
    item_id: int = 1,
    category_id: int = 1,
    start_ms: int = 1_600_000_000_000,
    step_ms: int = 1_000,
    file_name: str = "generated.log",
) -> DataFrame:
    """``n`` page-view lines ``user,item,category,pv,event_ms`` of one user and item.

    Times come from the row number (``start_ms + i * step_ms``), never from the
    clock, so the output is the same on every run and on every executor.
    """
    i = F.col("id")
    line = F.concat_ws(
        ",",
        F.lit(str(user_id)),
        F.lit(str(item_id)),
        F.lit(str(category_id)),
        F.lit("pv"),
        (F.lit(start_ms) + i * F.lit(step_ms)).cast("string"),
    )
    return spark.range(n).select(F.lit(file_name).alias("file_name"), (i + 1).alias("line_no"), line.alias("line"))
