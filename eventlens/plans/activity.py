"""What users do over time: events without re-sent copies, sessions and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.windows import MINUTE_MS
from eventlens.plans.behavior import behavior_events

BUY = "buy"
CART = "cart"
SESSION_GAP_MS = 30 * MINUTE_MS


def behavior_events_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each behaviour event once, where it first arrived, with the number of its copies."""
    event = ["user_id", "item_id", "type_id", "behavior", "event_ms"]
    once = behavior_events(spark, data_dir, columns=("file_name", "line_no", *event)).groupBy(*event).agg(
        F.min(F.struct("file_name", "line_no")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return once.select("_first.file_name", "_first.line_no", *event, "copies")


def _session_items(events: DataFrame, gap_ms: int) -> DataFrame:
    """What each user did with each item in a session, by slot: ``user_id, _start, item_id`` and counts.

    Sessions end when nothing follows for more than ``gap_ms``, so events of a
    user in one slot of ``gap_ms`` always share one. So only slots are put in
    order, one row each, however busy the user is.
    """
    timed = events.where(F.col("ts").isNotNull()).withColumn(
        "_slot", F.col("event_ms") - F.pmod("event_ms", F.lit(gap_ms))
    )
    slots = timed.groupBy("user_id", "_slot").agg(F.min("event_ms").alias("_from"), F.max("event_ms").alias("_to"))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    before = F.lag("_to").over(by_time)
    opens = F.when(before.isNull() | (F.col("_from") - before > gap_ms), F.col("_from"))
    # The latest opening up to a slot is the start of its session.
    starts = slots.select("user_id", "_slot", opens.alias("_opens")).select(
        "user_id", "_slot", F.max("_opens").over(by_time).alias("_start")
    )
    latest = lambda behavior: F.max(F.when(F.col("behavior") == behavior, F.col("event_ms")))
    per_item = timed.groupBy("user_id", "_slot", "item_id").agg(
        F.max("event_ms").alias("_to"), F.count(F.lit(1)).alias("_n"), F.count_if(F.col("behavior") == BUY).alias("_buys"),
        latest(CART).alias("_carted"), latest(BUY).alias("_bought"),
    )
    return per_item.join(starts, ["user_id", "_slot"])


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user, which end when nothing follows for more than ``gap_ms``."""
    return _session_items(events, gap_ms).groupBy("user_id", "_start").agg(
        F.timestamp_millis(F.max("_to")).alias("session_end"),
        F.sum("_n").alias("event_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.sum("_buys").alias("buy_count"),
    ).select(
        "user_id", F.timestamp_millis("_start").alias("session_start"), "session_end", "event_count", "item_count", "buy_count"
    )


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user, cut after 30 minutes without activity."""
    return user_sessions(behavior_events(spark, data_dir, columns=("user_id", "item_id", "behavior", "event_ms", "ts")))


def cart_reminders(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per session the items put in the cart and not bought at or after that; none, no row."""
    items = _session_items(events, gap_ms).groupBy("user_id", "_start", "item_id").agg(
        F.max("_to").alias("_to"), F.max("_carted").alias("_carted"), F.max("_bought").alias("_bought")
    )
    left = F.col("_carted").isNotNull() & (F.col("_bought").isNull() | (F.col("_bought") < F.col("_carted")))
    sessions = items.groupBy("user_id", "_start").agg(
        F.timestamp_millis(F.max("_to")).alias("session_end"), F.sort_array(F.collect_list(F.when(left, F.col("item_id")))).alias("item_ids")
    )
    return sessions.where(F.size("item_ids") > 0).select(
        "user_id", F.timestamp_millis("_start").alias("session_start"), "session_end", "item_ids"
    )


def cart_reminder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every session left in the cart."""
    return cart_reminders(behavior_events(spark, data_dir, columns=("user_id", "item_id", "behavior", "event_ms", "ts")))


def user_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first active on a day, how many are active again on each later day."""
    events = behavior_events(spark, data_dir, columns=("user_id", "event_ms", "ts")).where(F.col("ts").isNotNull())
    days = events.select("user_id", utc_day(F.col("event_ms")).alias("_day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("_day").over(Window.partitionBy("user_id")))
    counted = cohorts.groupBy("cohort_day", F.date_diff("_day", "cohort_day").cast("long").alias("days_later")).agg(
        F.count(F.lit(1)).alias("user_count")
    )
    size = F.max(F.when(F.col("days_later") == 0, F.col("user_count"))).over(Window.partitionBy("cohort_day"))
    return counted.select("*", (F.col("user_count") / size).alias("retention"))
