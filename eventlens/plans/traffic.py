"""Site traffic: views, distinct viewers and distinct items of every sliding hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import sliding_window_merges
from eventlens.plans.behavior import HOT_SLIDE_MS, HOT_WINDOW_MS, VIEW, behavior_events

SKETCH_LOG2 = 14
"""Distinct counts keep 2**14 cells, at most 16 kB, and are off by under 1% as a rule."""


def distinct_sketch(column: str) -> Column:
    """A mergeable sketch of the distinct values of ``column`` among views."""
    return F.hll_sketch_agg(F.when(F.col("behavior") == VIEW, F.col(column)), F.lit(SKETCH_LOG2))


def traffic_figures(windows: DataFrame) -> DataFrame:
    """Estimates from the merged sketches of each window that had a view."""
    return windows.where(F.col("views") > 0).select(
        "window_start", "window_end", F.col("views").alias("view_count"),
        F.hll_sketch_estimate("viewers").alias("viewer_count"), F.hll_sketch_estimate("items").alias("item_count"),
    )


def site_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, and about how many users and items they were of, in every hour that slides by 5 minutes."""
    views = behavior_events(spark, data_dir, columns=("user_id", "item_id", "behavior", "ts")).where(F.col("behavior") == VIEW)
    windows = sliding_window_merges(
        views, [], "ts", HOT_WINDOW_MS, HOT_SLIDE_MS,
        {
            "views": (F.count(F.lit(1)), F.sum),
            "viewers": (distinct_sketch("user_id"), F.hll_union_agg),
            "items": (distinct_sketch("item_id"), F.hll_union_agg),
        },
    )
    return traffic_figures(windows)
