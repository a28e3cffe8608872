"""The live timeout job sends corrections, also over a restart."""

import time
import uuid

from eventlens.streaming.sources import read_raw_stream
from eventlens.streaming.tables import define_table
from eventlens.streaming.timeouts import REPORT_SCHEMA, timeout_reports_stream
from tests.streams import LINES_SCHEMA, append_files

START = 1_683_504_000_000
PAID, LATE = "payed successfully", "timeOut"
# Invented orders: order, event and seconds after START, with the reports that each file brings.
FILES = [
    ([(1, "create", 0), (2, "create", 1), (3, "create", 2), (2, "pay", 3)], {(2, 1, PAID)}),
    ([(9, "cancel", 60)], {(1, 1, LATE), (3, 1, LATE)}),
    ([(1, "pay", 14), (3, "pay", 17), (4, "pay", 5), (4, "create", 5), (5, "create", 59)], {(1, 2, PAID), (4, 1, LATE)}),
    ([(1, "pay", 13), (5, "pay", 61)], {(5, 1, PAID)}),
]


def test_a_late_pay_revises_its_report(spark, tmp_path):
    table = f"reports_{uuid.uuid4().hex[:8]}"
    expected = set()
    for number, (events, reports) in enumerate(FILES):
        define_table(spark, table, REPORT_SCHEMA, f"{tmp_path}/out")
        rows = [(f"{number}.log", i, f"{order}, {event}, , {START + 1000 * s}") for i, (order, event, s) in enumerate(events)]
        append_files(spark.createDataFrame(rows, LINES_SCHEMA), f"{tmp_path}/in")
        query = timeout_reports_stream(
            read_raw_stream(spark, f"{tmp_path}/in", "order_log", 1), table, f"{tmp_path}/checkpoint", trigger={"processingTime": "0 seconds"}
        )
        expected |= reports
        until = time.monotonic() + 60
        while time.monotonic() < until:
            spark.catalog.refreshTable(table)
            found = [(r.order_id, r.revision, r.result_msg) for r in spark.table(table).collect()]
            if set(found) >= expected:
                break
            time.sleep(0.5)
        query.stop()
        assert sorted(found) == sorted(expected), number
