"""Sessions: worked-out rows, and live sessions that equal the batch ones."""

import uuid

from pyspark.sql import functions as F

from eventlens.plans import activity
from eventlens.sources.lines import parse_behavior_lines
from eventlens.sources.tables import read_table
from eventlens.streaming import sessions
from eventlens.streaming.sources import read_raw_stream
from eventlens.streaming.tables import define_table
from tests.compare import spark_rows
from tests.streams import FAR_FUTURE_MS, LINES_SCHEMA, append_files

START = 1_683_500_000_000
GAP = activity.SESSION_GAP_MS
# Invented: user, item, behaviour and milliseconds after START.
EVENTS = [
    (1, 10, "cart", 0), (1, 11, "cart", 5), (1, 10, "buy", GAP), (1, 11, "pv", 2 * GAP), (1, 12, "cart", 3 * GAP + 1),
    (2, 10, "buy", 7), (2, 10, "cart", 8), (2, 13, "cart", 9), (2, 13, "buy", 9), (2, 14, "CART", 9), (2, 10, "cart", 8),
]


def _lines(rows):
    return [("a.log", i, f"{user},{item},1,{behavior},{START + ms}") for i, (user, item, behavior, ms) in enumerate(rows, 1)]


def test_sessions_and_reminders_worked_out_by_hand(spark):
    events = parse_behavior_lines(spark.createDataFrame(_lines(EVENTS), LINES_SCHEMA)).rows()
    ms = lambda c: (F.unix_millis(c) - START).alias(c)
    found = activity.user_sessions(events).select("user_id", ms("session_start"), ms("session_end"), "event_count", "item_count", "buy_count")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 2 * GAP, 4, 2, 1), (1, 3 * GAP + 1, 3 * GAP + 1, 1, 1, 0), (2, 7, 9, 6, 3, 2)]
    left = activity.cart_reminders(events).select("user_id", ms("session_start"), "item_ids")
    assert sorted(map(tuple, left.collect())) == [(1, 0, [11]), (1, 3 * GAP + 1, [12]), (2, 7, [10])]


def _run(spark, job, folder, columns, batches):
    """Let the job read one file at a time, restarted from its checkpoint for each."""
    name = f"sessions_{uuid.uuid4().hex[:8]}"
    for number, rows in enumerate(batches):
        append_files(rows, f"{folder}/in")
        define_table(spark, name, columns, f"{folder}/out")  # as a restarted job would
        query = job(read_raw_stream(spark, f"{folder}/in", "behavior_log", 1), name, f"{folder}/checkpoint", {"availableNow": True})
        query.awaitTermination()
    return spark.table(name)


def test_live_sessions_equal_batch_over_restarts(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.001", "behavior_log")
    events = parse_behavior_lines(lines).rows().where(F.pmod("user_id", F.lit(4)) == 0).where("event_ms > 1e12")
    bounds = events.selectExpr("percentile(event_ms, array(0.3, 0.6))").first()[0]
    part = F.when(F.col("event_ms") <= bounds[0], 0).when(F.col("event_ms") <= bounds[1], 1).otherwise(2)
    rows = events.select(
        part.alias("part"), "file_name", "line_no",
        F.concat_ws(",", "user_id", "item_id", "type_id", "behavior", "event_ms").alias("line"),
    ).cache()
    end = spark.createDataFrame([("z.log", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA)
    batches = [*(rows.where(F.col("part") == i).drop("part") for i in range(3)), end]
    columns = "user_id long, session_start timestamp, session_end timestamp, event_count long, item_count long, buy_count long"
    live = _run(spark, sessions.user_sessions_stream, str(tmp_path), columns, batches)
    expected = activity.user_sessions(events)
    assert expected.count() > 50
    assert sorted(spark_rows(live)) == sorted(spark_rows(expected))


def test_each_reminder_is_sent_once(spark, tmp_path):
    lines = spark.createDataFrame(_lines(EVENTS), LINES_SCHEMA)
    end = spark.createDataFrame([("z.log", i, f"9,0,0,close,{FAR_FUTURE_MS + i}") for i in (1, 2)], LINES_SCHEMA)
    columns = "user_id long, session_start timestamp, session_end timestamp, item_ids array<long>"
    batches = [lines, end.where("line_no = 1"), end.where("line_no = 2")]
    live = _run(spark, sessions.cart_reminders_stream, str(tmp_path), columns, batches)
    assert sorted(spark_rows(live)) == sorted(spark_rows(activity.cart_reminders(parse_behavior_lines(lines).rows())))
