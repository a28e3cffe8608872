"""What the live jobs produce when their input arrives slice by slice.

The archived tables are replayed in arrival order, one arrival slice per
micro-batch, through the same streaming aggregations the live jobs run.
Rows that arrive behind the 5-second watermark are dropped from windows that
have closed, so these results can differ from the batch queries, which see
every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MAX_MILLIS
from eventlens.operators.ranking import top_n_per_group
from eventlens.plans.behavior import HOT_N, HOT_SLIDE_MS, HOT_WINDOW_MS, VIEW
from eventlens.plans.registrations import REGISTER_WINDOW_MS
from eventlens.session import checkpoint_root
from eventlens.sources.lines import parse_behavior_lines
from eventlens.sources.messages import decode_registrations
from eventlens.sources.tables import read_table
from eventlens.streaming.jobs import WATERMARK_DELAY
from eventlens.streaming.replay import replay_updates

HOUR_SECONDS = 3600
# Behaviour log files are named ``.../dt=YYYY-MM-DD/hr=HH/...`` by arrival hour.
ARRIVAL_HOUR_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})/hr=(\d{2})"


def _slice_numbers(arrival_seconds: Column, slice_seconds: int) -> Column:
    """Slice number of each row: whole ``slice_seconds`` since the epoch (0 if unknown)."""
    return F.coalesce(F.floor(arrival_seconds / F.lit(slice_seconds)), F.lit(0))


def log_arrival_seconds(file_name: Column) -> Column:
    """The arrival hour encoded in a behaviour log file name, as UTC epoch seconds."""
    day = F.try_to_date(F.regexp_extract(file_name, ARRIVAL_HOUR_PATTERN, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(file_name, ARRIVAL_HOUR_PATTERN, 2).try_cast("int")
    return F.unix_date(day).cast("long") * F.lit(86_400) + hour * F.lit(HOUR_SECONDS)


def _newest_before(events: DataFrame, slice_no: Column) -> DataFrame:
    """For every arrival slice (``slice``) the latest event time that earlier slices hold (``newest``)."""
    checkpoint_root(events.sparkSession)
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = events.groupBy(slice_no.alias("slice")).agg(F.max("ts").alias("latest"))
    return latest.select("slice", F.max("latest").over(earlier).alias("newest")).checkpoint()  # every micro-batch reads it


def hot_items_with_late_drops(spark: SparkSession, data_dir: str, slice_hours: int = 12) -> DataFrame:
    """Top three viewed items per sliding hour window as a live job ends up with them.

    The behaviour log is replayed in arrival order, ``slice_hours`` hours of
    log files per micro-batch.

    A row at least as new as all before its slice is ahead of the watermark, so
    none of its windows drops it. Such rows are counted once, in the window
    that ends first, and spread over the others after the replay. Only older
    rows are counted window by window, as any of those may have closed.
    """
    raw = read_table(spark, data_dir, "behavior_log")
    slice_no = _slice_numbers(log_arrival_seconds(F.col("file_name")), slice_hours * HOUR_SECONDS)
    newest = _newest_before(parse_behavior_lines(raw).rows(columns=("file_name", "ts")), slice_no)

    def build(lines: DataFrame) -> DataFrame:
        events = parse_behavior_lines(lines).rows().withWatermark("ts", WATERMARK_DELAY)
        win = F.window("ts", f"{HOT_WINDOW_MS} milliseconds", f"{HOT_SLIDE_MS} milliseconds")
        placed = (
            events.withColumn("slice", slice_no).join(F.broadcast(newest), "slice", "left")
            .select("ts", "item_id", "behavior", F.coalesce(F.col("ts") < F.col("newest"), F.lit(False)).alias("older"))
            .withColumn("window", win)
        )
        ends_first = F.unix_millis("window.end") - F.unix_millis("ts") <= HOT_SLIDE_MS
        counts = placed.where(F.col("older") | ends_first).groupBy("window", "item_id", "older").agg(
            F.count_if(F.col("behavior") == VIEW).alias("view_count")
        )
        return counts.select(F.col("window.end").alias("window_end"), "item_id", "older", "view_count")

    final = replay_updates(spark, raw, slice_no, build, ["window_end", "item_id", "older"], "hot_items_late_drops")
    later = F.when(F.col("older"), 0).otherwise(HOT_WINDOW_MS // HOT_SLIDE_MS - 1)
    ends = F.transform(F.sequence(F.lit(0), later), lambda k: F.unix_millis("window_end") + k * F.lit(HOT_SLIDE_MS))
    by_item = final.where(F.col("view_count") > 0).repartition("item_id")  # so that spread counts meet without a shuffle
    spread = by_item.select(F.explode(ends).alias("end_ms"), "item_id", "view_count")
    counts = (
        spread.where(F.col("end_ms") <= MAX_MILLIS).groupBy("end_ms", "item_id").agg(F.sum("view_count").alias("view_count"))
        .select(F.timestamp_millis("end_ms").alias("window_end"), "item_id", "view_count")
    )
    ranked = top_n_per_group(
        counts,
        ["window_end"],
        [F.col("view_count").desc(), F.col("item_id").asc()],
        HOT_N,
    )
    return ranked.select("window_end", "rnk", "item_id", "view_count")


def register_count_with_late_drops(spark: SparkSession, data_dir: str, slice_minutes: int = 720) -> DataFrame:
    """Distinct registered ids per 5-minute window as a live job ends up with them.

    The topic is replayed in broker-time order, ``slice_minutes`` of broker
    time per micro-batch.
    """
    raw = read_table(spark, data_dir, "registrations")
    slice_no = _slice_numbers(F.unix_seconds(F.col("kafka_ts")), slice_minutes * 60)

    def build(messages: DataFrame) -> DataFrame:
        regs = decode_registrations(messages).where(F.col("ts").isNotNull()).withWatermark("ts", WATERMARK_DELAY)
        per_id = regs.groupBy(F.window("ts", f"{REGISTER_WINDOW_MS} milliseconds").alias("window"), "id").agg(
            F.count(F.lit(1)).alias("messages")
        )
        return per_id.select(
            F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"), "id", "messages"
        )

    final = replay_updates(
        spark, raw, slice_no, build, ["start_time", "end_time", "id"], "register_count_late_drops"
    )
    return final.groupBy("start_time", "end_time").agg(F.count("id").alias("user_count"))
