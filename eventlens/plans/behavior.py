"""Queries over the behaviour log: decoding, hot items, hourly and per-window counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MAX_MILLIS, ts_to_millis, utc_text
from eventlens.operators.progress import with_watermark_ms
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.windows import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    distinct_per_window,
    has_window,
    sliding_window_counts,
    tumbling_counts,
)
from eventlens.sources.lines import SKIP, parse_behavior_lines
from eventlens.sources.tables import read_table

VIEW = "pv"
HOT_WINDOW_MS = HOUR_MS
HOT_SLIDE_MS = 5 * MINUTE_MS
HOT_N = 3

# Labels of the text report: time, item id and views.
REPORT_TIME_LABEL = "时间："
REPORT_ITEM_LABEL = " 商品ID="
REPORT_VIEWS_LABEL = " 浏览量="
REPORT_RULE = "=" * 27

# Decoded columns that view counting needs.
VIEW_COLUMNS = ("item_id", "behavior", "ts")


def behavior_events(
    spark: SparkSession, data_dir: str, mode: str = SKIP, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed behaviour events from the behaviour log (optionally only some columns)."""
    return parse_behavior_lines(read_table(spark, data_dir, "behavior_log")).rows(mode, columns)


def decode_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behaviour log line that decodes, as typed events."""
    return behavior_events(spark, data_dir)


def behavior_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour log lines that do not decode, unchanged, with a reason."""
    return parse_behavior_lines(read_table(spark, data_dir, "behavior_log")).rejects()


def item_view_counts(
    events: DataFrame,
    size_ms: int = HOT_WINDOW_MS,
    slide_ms: int = HOT_SLIDE_MS,
    behavior: str = VIEW,
) -> DataFrame:
    """Views per item in every sliding window: window_start, window_end, item_id, view_count."""
    views = events.where(F.col("behavior") == behavior).select("item_id", "ts")
    return sliding_window_counts(views, ["item_id"], "ts", size_ms, slide_ms, "view_count")


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in every 1 h window sliding by 5 min."""
    return item_view_counts(behavior_events(spark, data_dir, columns=VIEW_COLUMNS))


def rank_hot_items(
    counts: DataFrame, n: int = HOT_N, extra_keys: tuple[str, ...] = (), window: Sequence[str] = ("window_end",)
) -> DataFrame:
    """Top ``n`` items per window (and extra keys) by count, then item id."""
    return top_n_per_group(
        counts,
        [*window, *extra_keys],
        [F.col("view_count").desc(), F.col("item_id").asc()],
        n,
    )


def hot_items(events: DataFrame, n: int = HOT_N) -> DataFrame:
    """window_end, rnk, item_id, view_count of the top ``n`` viewed items."""
    ranked = rank_hot_items(item_view_counts(events), n)
    return ranked.select("window_end", "rnk", "item_id", "view_count")


def hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed items of every sliding hour window."""
    return hot_items(behavior_events(spark, data_dir, columns=VIEW_COLUMNS))


def report_text(window_end: Column, items: Column) -> Column:
    """The report of a window: its end in UTC, one line per item in order, and a rule.

    ``items`` is an array of structs with ``item_id`` and ``view_count``.
    """
    line = lambda item, i: F.concat(
        F.lit("No."), (i + 1).cast("string"), F.lit(REPORT_ITEM_LABEL), item["item_id"].cast("string"),
        F.lit(REPORT_VIEWS_LABEL), item["view_count"].cast("string"),
    )
    header = F.concat(F.lit(REPORT_TIME_LABEL), utc_text(ts_to_millis(window_end), "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))
    return F.concat_ws("\n", header, F.array_join(F.transform(items, line), "\n"), F.lit(REPORT_RULE))


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text report per window from ranked rows (window_end, rnk, item_id, view_count).

    A window contributes at most N rows, so the per-window list is bounded.
    """
    grouped = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "item_id", "view_count"))).alias("_items")
    )
    return grouped.select("window_end", report_text(F.col("window_end"), F.col("_items")).alias("report"))


def hot_items_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text reports of the three most viewed items per sliding hour window."""
    return hot_items_report(hot_items(behavior_events(spark, data_dir, columns=VIEW_COLUMNS)))


def hot_items_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three items per sliding hour window for every behaviour value."""
    events = behavior_events(spark, data_dir, columns=VIEW_COLUMNS)
    counts = sliding_window_counts(
        events, ["behavior", "item_id"], "ts", HOT_WINDOW_MS, HOT_SLIDE_MS, "view_count",
        limit=lambda runs, windows: rank_hot_items(runs, HOT_N, ("behavior",), windows),
    )
    ranked = rank_hot_items(counts, HOT_N, ("behavior",))
    return ranked.select(
        "behavior", "window_end", "rnk", "item_id", F.col("view_count").alias("action_count")
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three viewed items within each category per sliding hour window."""
    views = behavior_events(spark, data_dir, columns=("type_id", *VIEW_COLUMNS)).where(F.col("behavior") == VIEW)
    counts = sliding_window_counts(
        views.select("type_id", "item_id", "ts"),
        ["type_id", "item_id"],
        "ts",
        HOT_WINDOW_MS,
        HOT_SLIDE_MS,
        "view_count",
        limit=lambda runs, windows: rank_hot_items(runs, HOT_N, ("type_id",), windows),
    )
    # Most categories have few items in a window. Sorting them for a limit ahead of the shuffle would cost more than it drops.
    ranked = rank_hot_items(counts.repartition("window_end", "type_id"), HOT_N, ("type_id",))
    return ranked.select("window_end", "type_id", "rnk", "item_id", "view_count")


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour window and behaviour value."""
    events = behavior_events(spark, data_dir, columns=("behavior", "ts"))
    counted = tumbling_counts(events, ["behavior"], "ts", HOUR_MS, "event_count")
    return counted.select("window_start", "behavior", "event_count")


def distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and events in every 5-minute window."""
    events = behavior_events(spark, data_dir, columns=("user_id", "ts"))
    return distinct_per_window(events, "user_id", "ts", 5 * MINUTE_MS, "user_count", "event_count")


LATE_DELAY_MS = 5_000


def behavior_watermarks(events: DataFrame, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Behaviour events with each row's per-file watermark and lateness."""
    return with_watermark_ms(events, ["file_name"], "line_no", "event_ms", delay_ms)


def behavior_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows behind a 5 s watermark kept per log file, and by how much."""
    events = behavior_events(spark, data_dir, columns=("file_name", "line_no", "item_id", "behavior", "event_ms"))
    audited = behavior_watermarks(events).where("is_late")
    return audited.select(
        "file_name",
        "line_no",
        "item_id",
        "behavior",
        "event_ms",
        "watermark_ms",
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
    )


def late_views_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding hour window: views, and views a 5 s watermark would drop.

    A view is lost for a window when the watermark at its arrival has reached
    the window's last millisecond, i.e. the window had already closed.
    """
    events = behavior_events(spark, data_dir, columns=("file_name", "line_no", "behavior", "event_ms", "ts"))
    audited = behavior_watermarks(events).where((F.col("behavior") == VIEW) & F.col("ts").isNotNull())
    # A view's windows close one slide apart, so the lost ones are always its first few.
    begin = F.col("event_ms") - F.pmod("event_ms", F.lit(HOT_SLIDE_MS))
    passed = F.least("watermark_ms", F.lit(MAX_MILLIS)) + 1 - F.col("_slice")
    n_lost = F.when(F.col("watermark_ms").isNotNull() & (passed > 0), F.floor(passed / HOT_SLIDE_MS)).otherwise(0)
    per_slice = audited.withColumn("_slice", begin).groupBy("_slice", n_lost.alias("_lost")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    spread = per_slice.select("*", F.explode(F.sequence(F.lit(1), F.lit(HOT_WINDOW_MS // HOT_SLIDE_MS))).alias("_k"))
    end = F.col("_slice") + F.col("_k") * HOT_SLIDE_MS
    counted = spread.where(end.between(HOT_WINDOW_MS - MAX_MILLIS, MAX_MILLIS)).groupBy(end.alias("_end")).agg(
        F.sum("_n").alias("views"),
        F.sum(F.when(F.col("_k") <= F.col("_lost"), F.col("_n")).otherwise(0)).alias("lost_views"),
    )
    return counted.select(F.timestamp_millis("_end").alias("window_end"), "views", "lost_views")


# Items tracked by the frequent-items sketch of one window; the count error
# is a small fraction (about 3.5 / tracked) of the window's views.
APPROX_TRACKED_ITEMS = 10_000
APPROX_CANDIDATES = 10
# A full sketch leaves out items rarer than its error. Each slice also names one
# item per hash bucket, to fill ranks that the sketch leaves empty.
APPROX_SPARE_ITEMS = 8


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top three viewed items per sliding hour window.

    Views are summarised per 5-minute slice into mergeable frequent-items
    sketches (bounded memory whatever the number of items); each window
    merges the sketches of its twelve slices and reports the top items.
    """
    views = behavior_events(spark, data_dir, columns=VIEW_COLUMNS).where(
        (F.col("behavior") == VIEW) & F.unix_millis("ts").between(HOT_WINDOW_MS - MAX_MILLIS, MAX_MILLIS - HOT_WINDOW_MS)
    )
    ms = F.unix_millis(F.col("ts"))
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(APPROX_SPARE_ITEMS))
    spare = F.array(*[F.min(F.when(bucket == i, F.col("item_id"))) for i in range(APPROX_SPARE_ITEMS)])
    slices = views.groupBy(F.timestamp_millis(ms - F.pmod(ms, F.lit(HOT_SLIDE_MS))).alias("_slice")).agg(
        F.expr(f"approx_top_k_accumulate(item_id, {APPROX_TRACKED_ITEMS})").alias("_sketch"),
        F.array_compact(spare).alias("_spare"),
    )
    win = F.window("_slice", f"{HOT_WINDOW_MS} milliseconds", f"{HOT_SLIDE_MS} milliseconds")
    merged = slices.groupBy(win.alias("_w")).agg(
        F.expr(f"approx_top_k_combine(_sketch, {APPROX_TRACKED_ITEMS})").alias("_sketch"),
        F.flatten(F.collect_list("_spare")).alias("_spare"),
    )
    counted = lambda item, n: F.struct(item.alias("item"), n.cast("long").alias("count"))
    frequent = merged.select(
        F.col("_w.end").alias("window_end"),
        F.transform(
            F.expr(f"approx_top_k_estimate(_sketch, {APPROX_CANDIDATES})"), lambda t: counted(t["item"], t["count"])
        ).alias("_top"),
        "_spare",
    )
    others = F.array_except("_spare", F.transform("_top", lambda t: t["item"]))
    missing = F.greatest(F.lit(HOT_N) - F.size("_top"), F.lit(0))
    fill = F.transform(F.slice(others, F.lit(1), missing), lambda item: counted(item, F.lit(1)))
    top = frequent.select("window_end", F.explode(F.concat("_top", fill)).alias("_t")).select(
        "window_end", F.col("_t.item").alias("item_id"), F.col("_t.count").alias("approx_count")
    )
    ranked = top_n_per_group(
        top, ["window_end"], [F.col("approx_count").desc(), F.col("item_id").asc()], HOT_N
    )
    return ranked.select("window_end", "rnk", "item_id", "approx_count")


FUNNEL_STEPS = ("pv", "cart", "fav", "buy")


def behavior_funnel_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and item: views, carts, favourites, buys and the view-to-buy rate.

    One pass with conditional counts; the aggregation is merged map-side, so
    a very popular item costs one partial row per task.
    """
    events = behavior_events(spark, data_dir, columns=VIEW_COLUMNS).where(has_window("ts", DAY_MS))
    day = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / F.lit(86_400)) * F.lit(86_400))
    counted = events.groupBy(day.alias("day_start"), "item_id").agg(
        *[F.count_if(F.col("behavior") == step).alias(f"{step}_count") for step in FUNNEL_STEPS]
    )
    rate = F.when(F.col("pv_count") > 0, F.col("buy_count") / F.col("pv_count"))
    return counted.where(sum(F.col(f"{s}_count") for s in FUNNEL_STEPS) > 0).select(
        "day_start", "item_id", *[f"{s}_count" for s in FUNNEL_STEPS], rate.alias("buy_rate")
    )


def hot_categories_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed categories (type_id) of every sliding hour window."""
    views = behavior_events(spark, data_dir, columns=("type_id", "behavior", "ts")).where(
        F.col("behavior") == VIEW
    )
    counts = sliding_window_counts(views, ["type_id"], "ts", HOT_WINDOW_MS, HOT_SLIDE_MS, "view_count")
    ranked = top_n_per_group(
        counts, ["window_end"], [F.col("view_count").desc(), F.col("type_id").asc()], HOT_N
    )
    return ranked.select("window_end", "rnk", "type_id", "view_count")


# Behaviour log files are named ``.../collector-NNN.log`` after the collector that wrote them.
COLLECTOR_PATTERN = r"collector-(\d+)"


def late_rows_per_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and UTC day of arrival file: rows, and rows behind the 5 s watermark."""
    events = behavior_events(spark, data_dir, columns=("file_name", "line_no", "event_ms"))
    audited = behavior_watermarks(events)
    collector = F.regexp_extract(F.col("file_name"), COLLECTOR_PATTERN, 1)
    day = F.regexp_extract(F.col("file_name"), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return audited.groupBy(
        F.when(collector != "", collector).alias("collector"), F.when(day != "", day).alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late_rows"))
