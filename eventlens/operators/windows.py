"""Event-time window aggregations.

Windows are epoch-aligned and half-open, ``[start, end)``, like Spark's
``window()``; a window with no rows produces no output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MAX_MILLIS

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _duration(ms: int) -> str:
    return f"{ms} milliseconds"


def sliding_window_counts(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_ms: int,
    slide_ms: int,
    count_name: str = "count",
    weight: Column | None = None,
    limit: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Count rows per key in every sliding window ``[start, start + size)``.

    Output: ``window_start``, ``window_end``, the keys and ``count_name``.

    Rows are first counted per key and slide-sized slice (one hash probe per
    input row, merged map-side before the shuffle); only those partial counts
    are then spread over the ``size / slide`` windows each slice belongs to.
    Expanding raw rows instead would multiply the hottest stage's work by the
    number of windows per row. ``weight`` counts a row that many times (a
    zero weight lets a stream count only some rows while every row still
    advances event time).

    For top-N queries over stored rows, ``limit`` drops counts before they are
    spread. It gets the ``_constant_runs`` and the names of the columns that say
    which windows a run covers. Runs over the same windows compete in all of
    them, so it may drop those behind the first N of such a group.
    """
    if size_ms % slide_ms != 0:
        raise ValueError("window size must be a whole number of slides")
    w = F.lit(1) if weight is None else weight
    ms = F.unix_millis(F.col(ts_col))
    per_slice = (
        rows.where(F.col(ts_col).isNotNull())
        .groupBy(*keys, (ms - F.pmod(ms, F.lit(slide_ms))).alias("_slice"))
        .agg(F.sum(w).alias("_n"))
    )
    if weight is not None:
        per_slice = per_slice.where(F.col("_n") > 0)
    in_range = F.col("_end").between(size_ms - MAX_MILLIS, MAX_MILLIS)  # both bounds are timestamps
    if limit is None:
        # A slice starting at s lies in the windows ending at s + k * slide, k = 1..size/slide.
        spread = per_slice.select(
            *keys, "_n", "_slice", F.explode(F.sequence(F.lit(1), F.lit(size_ms // slide_ms))).alias("_k")
        ).select(*keys, "_n", (F.col("_slice") + F.col("_k") * F.lit(slide_ms)).alias("_end"))
        counted = spread.where(in_range).groupBy("_end", *keys).agg(F.sum("_n").cast("long").alias(count_name))
    else:
        runs = limit(_constant_runs(per_slice, keys, size_ms, slide_ms, count_name), ["_first_end", "_next_end"])
        ends = F.sequence("_first_end", F.col("_next_end") - F.lit(slide_ms), F.lit(slide_ms))
        counted = runs.select(*keys, count_name, F.explode(ends).alias("_end")).where(in_range)
    return counted.select(
        F.timestamp_millis(F.col("_end") - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis("_end").alias("window_end"),
        *keys,
        count_name,
    )


def _constant_runs(per_slice: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, count_name: str) -> DataFrame:
    """Per key, the runs of windows with one and the same count: those ending from ``_first_end`` to before ``_next_end``.

    A slice adds its rows to the first window that ends after it, and they leave
    again one window size later. A running total of these changes gives the counts.
    """
    end = F.col("_slice") + F.lit(slide_ms)
    enter = F.struct(end.alias("_first_end"), F.col("_n").alias("_change"))
    leave = F.struct((end + F.lit(size_ms)).alias("_first_end"), (-F.col("_n")).alias("_change"))
    changes = per_slice.repartition(*keys).select(*keys, F.inline(F.array(enter, leave)))
    in_order = Window.partitionBy(*keys).orderBy("_first_end")  # the sum includes all changes at the same end
    runs = changes.select(
        *keys,
        "_first_end",
        F.lead("_first_end").over(in_order).alias("_next_end"),
        F.sum("_change").over(in_order).cast("long").alias(count_name),
    )
    return runs.where((F.col("_next_end") > F.col("_first_end")) & (F.col(count_name) > 0))


def sliding_window_merges(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_ms: int,
    slide_ms: int,
    aggregates: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Any mergeable aggregate per key and sliding window, such as a sum, a maximum or a sketch.

    ``aggregates`` maps a name to how rows of one slide-sized slice are
    aggregated and how such partial results merge, e.g.
    ``{"users": (F.hll_sketch_agg("user_id"), F.hll_union_agg)}``. Raw rows are
    aggregated once; only partial results are spread over the windows. Output:
    ``window_start``, ``window_end``, the keys and the merged results.
    """
    if size_ms % slide_ms != 0:
        raise ValueError("window size must be a whole number of slides")
    ms = F.unix_millis(F.col(ts_col))
    slices = rows.where(F.col(ts_col).isNotNull()).groupBy(*keys, (ms - F.pmod(ms, F.lit(slide_ms))).alias("_slice")).agg(
        *(partial.alias(name) for name, (partial, _) in aggregates.items())
    )
    ends = F.transform(F.sequence(F.lit(1), F.lit(size_ms // slide_ms)), lambda k: F.col("_slice") + k * F.lit(slide_ms))
    spread = slices.select("*", F.explode(ends).alias("_end")).where(F.col("_end").between(size_ms - MAX_MILLIS, MAX_MILLIS))
    merged = spread.groupBy("_end", *keys).agg(*(merge(name).alias(name) for name, (_, merge) in aggregates.items()))
    return merged.select(
        F.timestamp_millis(F.col("_end") - F.lit(size_ms)).alias("window_start"), F.timestamp_millis("_end").alias("window_end"),
        *keys, *aggregates,
    )


def tumbling_window(ts_col: str, size_ms: int) -> Column:
    """The tumbling window ``struct<start, end>`` that holds each row's time."""
    return F.window(ts_col, _duration(size_ms))


def has_window(ts_col: str, size_ms: int) -> Column:
    """Whether a row has a time and both bounds of its tumbling window are timestamps."""
    return F.unix_millis(ts_col).between(size_ms - MAX_MILLIS, MAX_MILLIS - size_ms)


def tumbling_counts(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_ms: int,
    count_name: str = "count",
) -> DataFrame:
    """Rows per key and tumbling window: window_start, window_end, keys, count."""
    counted = (
        rows.where(has_window(ts_col, size_ms))
        .groupBy(tumbling_window(ts_col, size_ms).alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counted.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *keys,
        count_name,
    )


def distinct_per_window(
    rows: DataFrame,
    id_col: str,
    ts_col: str,
    size_ms: int,
    distinct_name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Exact distinct non-null ``id_col`` values per tumbling window.

    Output: start_time, end_time, ``distinct_name`` and, when ``count_name`` is
    given, the number of rows. A window whose ids are all null counts 0.
    Spark plans the distinct count as a partial aggregation on (window, id)
    followed by a shuffle on (window, id), so one busy window is spread over
    many tasks before the final per-window count.
    """
    aggs = [F.count_distinct(F.col(id_col)).alias(distinct_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    counted = (
        rows.where(has_window(ts_col, size_ms))
        .groupBy(tumbling_window(ts_col, size_ms).alias("_w"))
        .agg(*aggs)
    )
    out = [F.col("_w.start").alias("start_time"), F.col("_w.end").alias("end_time"), distinct_name]
    if count_name:
        out.append(count_name)
    return counted.select(*out)
