"""A live order timeout job that corrects itself when a pay arrives late.

Event-time state never sees rows behind the watermark, but a late pay is what a
correction is about. So state is kept in processing time here: late rows get
through, the watermark only says when a limit has passed, and an order is
forgotten some time after its last event.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventlens.plans.orders import CREATE, MATCHED_MSG, PAY, PAY_LIMIT_MS, TIMED_OUT_MSG
from eventlens.session import ship_by_value
from eventlens.sources.lines import SKIP, parse_order_lines
from eventlens.streaming.sessions import start_with_rocksdb
from eventlens.streaming.tables import insert_stream

DAY_MS = 86_400_000
REPORT_SCHEMA = "file_name string, line_no long, order_id long, revision long, result_msg string"


class TimeoutProcessor(StatefulProcessor):
    """Reports each create of an order when it is paid or its limit has passed, and again if a later pay changes that."""

    def __init__(self, limit_ms: int, remember_ms: int) -> None:
        self.limit_ms = limit_ms
        self.remember_ms = remember_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.creates = handle.getMapState("creates", "file_name string, line_no long", "event_ms long, reported boolean", self.remember_ms)
        self.pays = handle.getMapState("pays", "file_name string, line_no long", "event_ms long", self.remember_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        for row in rows:
            if row.event_type == CREATE:
                self.creates.updateValue((row.file_name, row.line_no), (row.event_ms, False))
            elif row.event_type == PAY:
                self.pays.updateValue((row.file_name, row.line_no), (row.event_ms,))
        yield from self._reports(key[0], timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        yield from self._reports(key[0], timerValues)

    def _reports(self, order_id: int, now: TimerValues) -> Iterator[Row]:
        pays = [(ms, *place) for place, (ms,) in self.pays.iterator()]
        waiting = False
        for place, (ms, reported) in list(self.creates.iterator()):
            report = {"file_name": place[0], "line_no": place[1], "order_id": order_id, "revision": 2 if reported else 1}
            if any(pay > (ms, *place) and pay[0] - ms < self.limit_ms for pay in pays):
                self.creates.removeKey(place)
                yield Row(**report, result_msg=MATCHED_MSG)
            elif not reported and now.getCurrentWatermarkInMs() >= ms + self.limit_ms:
                self.creates.updateValue(place, (ms, True))
                yield Row(**report, result_msg=TIMED_OUT_MSG)
            else:
                waiting |= not reported
        if waiting:  # look again with the next micro-batch
            self.handle.registerTimer(now.getCurrentProcessingTimeInMs() + 1)

    def close(self) -> None:
        pass


def timeout_reports_stream(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    decode_mode: str = SKIP,
    limit_ms: int = PAY_LIMIT_MS,
    remember_ms: int = DAY_MS,
    delay: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append reports and corrections for raw order lines to a named table, exactly once.

    Corrections are possible until ``remember_ms`` after an order's last event arrived.
    """
    ship_by_value(__name__)
    columns = ("file_name", "line_no", "order_id", "event_type", "event_ms", "ts")
    events = parse_order_lines(lines).rows(decode_mode, columns).withWatermark("ts", delay)
    reports = events.groupBy("order_id").transformWithState(
        TimeoutProcessor(limit_ms, remember_ms), REPORT_SCHEMA, "append", "processingTime"
    )
    return start_with_rocksdb(lines.sparkSession, lambda: insert_stream(reports, table, checkpoint, trigger))
