"""Live sessions: state per user, closed by event-time timers.

A session's events are folded into small per-item counts as they arrive. A
timer waits for the end of each session; when the watermark passes it, the
session is reported once and forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventlens.functions.time import MAX_MILLIS
from eventlens.plans.activity import BUY, CART, SESSION_GAP_MS
from eventlens.session import ship_by_value
from eventlens.sources.lines import SKIP, parse_behavior_lines
from eventlens.streaming.tables import insert_stream

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SESSION_SCHEMA = "user_id long, start_ms long, end_ms long, event_count long, item_count long, buy_count long, left_items array<long>"


class SessionProcessor(StatefulProcessor):
    """Folds a user's events into sessions that end after ``gap_ms`` without an event.

    Events within one slot of ``gap_ms`` always share a session, so state is kept
    by slot: when its events begin and end, and what happened to each item.
    """

    def __init__(self, gap_ms: int) -> None:
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.slots = handle.getMapState("slots", "slot long", "first long, last long")
        self.items = handle.getMapState("items", "slot long, item_id long", "events long, buys long, carted long, bought long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        slots: dict[int, tuple[int, int]] = {}
        items: dict[tuple[int, int], tuple] = {}
        for row in rows:
            ms = row.event_ms
            slot = ms // self.gap_ms
            first, last = slots.get(slot, (ms, ms))
            slots[slot] = min(first, ms), max(last, ms)
            new = (1, int(row.behavior == BUY), ms if row.behavior == CART else None, ms if row.behavior == BUY else None)
            items[slot, row.item_id] = _folded(items.get((slot, row.item_id)), new)
        for slot, (first, last) in slots.items():
            known = self.slots.getValue((slot,))
            if known:
                first = min(first, known[0])
                if last > known[1]:
                    self.handle.deleteTimer(known[1] + self.gap_ms + 1)
                last = max(last, known[1])
            self.slots.updateValue((slot,), (first, last))
            self.handle.registerTimer(last + self.gap_ms + 1)
        for place, new in items.items():
            self.items.updateValue(place, _folded(self.items.getValue(place), new))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        sessions: list[tuple[int, int, list[int]]] = []
        for (slot,), (first, last) in sorted(self.slots.iterator()):
            if sessions and first - sessions[-1][1] <= self.gap_ms:
                start, _, own = sessions[-1]
                sessions[-1] = start, last, [*own, slot]
            else:
                sessions.append((first, last, [slot]))
        closed = [s for s in sessions if s[1] + self.gap_ms < now]
        if not closed:
            return
        place_of = {slot: i for i, (_, _, own) in enumerate(closed) for slot in own}
        found: list[dict[int, tuple]] = [{} for _ in closed]
        for (slot, item), new in list(self.items.iterator()):
            if slot in place_of:
                found[place_of[slot]][item] = _folded(found[place_of[slot]].get(item), new)
                self.items.removeKey((slot, item))
        for (start, end, own), items in zip(closed, found):
            for slot in own:
                self.slots.removeKey((slot,))
            left = sorted(i for i, (_, _, carted, bought) in items.items() if carted is not None and (bought is None or bought < carted))
            events, buys = (sum(counts[i] for counts in items.values()) for i in (0, 1))
            yield Row(
                user_id=key[0], start_ms=start, end_ms=end, event_count=events, item_count=len(items), buy_count=buys, left_items=left
            )

    def close(self) -> None:
        pass


def _folded(one: tuple | None, other: tuple) -> tuple:
    """Events and buys add up; of cart and buy times the latest counts."""
    if one is None:
        return tuple(other)
    latest = lambda a, b: b if a is None else a if b is None else max(a, b)
    return one[0] + other[0], one[1] + other[1], latest(one[2], other[2]), latest(one[3], other[3])


def closed_sessions(lines: DataFrame, gap_ms: int = SESSION_GAP_MS, decode_mode: str = SKIP, delay: str = "5 seconds") -> DataFrame:
    """Each session of raw behaviour lines once, when it has ended.

    The query must keep its state in RocksDB, as the jobs below do. Events
    behind the watermark are left out.
    """
    ship_by_value(__name__)
    events = parse_behavior_lines(lines).rows(decode_mode, ("user_id", "item_id", "behavior", "event_ms", "ts"))
    timed = events.where(F.col("event_ms").between(-MAX_MILLIS, MAX_MILLIS - gap_ms - 1)).withWatermark("ts", delay)
    closed = timed.groupBy("user_id").transformWithState(SessionProcessor(gap_ms), SESSION_SCHEMA, "append", "eventTime")
    return closed.select(
        "user_id", F.timestamp_millis("start_ms").alias("session_start"), F.timestamp_millis("end_ms").alias("session_end"),
        "event_count", "item_count", "buy_count", "left_items",
    )


def start_with_rocksdb(spark: SparkSession, start) -> StreamingQuery:
    """Start a query with its state in RocksDB; other queries of the session keep their provider."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return start()
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def user_sessions_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every ended session to a named table, exactly once."""
    sessions = closed_sessions(lines).drop("left_items")
    return start_with_rocksdb(lines.sparkSession, lambda: insert_stream(sessions, table, checkpoint, trigger))


def cart_reminders_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """When a session ends, append what it left in the cart to a named table, exactly once."""
    reminders = closed_sessions(lines).where(F.size("left_items") > 0).select(
        "user_id", "session_start", "session_end", F.col("left_items").alias("item_ids")
    )
    return start_with_rocksdb(lines.sparkSession, lambda: insert_stream(reminders, table, checkpoint, trigger))
