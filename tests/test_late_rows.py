"""Late rows become visible, and what a live job lost is exactly what they say."""

import uuid

from pyspark.sql import functions as F

from eventlens.plans import traffic
from eventlens.streaming.jobs import site_traffic_stream, windowed_view_counts
from eventlens.streaming.late import define_late_tables, late_rows_stream
from eventlens.streaming.sources import read_raw_stream
from eventlens.streaming.tables import define_table, insert_stream
from tests.compare import spark_rows
from tests.streams import FAR_FUTURE_MS, LINES_SCHEMA, append_files

START = 1_683_504_000_000  # on the hour
MINUTE = 60_000
# Invented views: one list a micro-batch, in minutes after START; each of its own item.
BATCHES = [[0, 1, 30], [29.9, 30, 31, 2], [150, 90], [31, 89, 144.9, 145, 149.99]]
# Late items, and how many of their 12 windows had closed before they came.
LOST = {4: 0, 7: 5, 10: 12, 11: 12, 12: 1, 13: 0}


def _files(spark):
    items = iter(range(1, 100))
    for number, minutes in enumerate(BATCHES):
        rows = [(f"{number}.log", i, f"1,{next(items)},1,pv,{START + int(m * MINUTE)}") for i, m in enumerate(minutes)]
        yield spark.createDataFrame(rows, LINES_SCHEMA)


def _now(query):
    query.awaitTermination()


def test_late_rows_account_for_every_lost_view(spark, tmp_path):
    database, live = f"late_{uuid.uuid4().hex[:8]}", f"live_{uuid.uuid4().hex[:8]}"
    now = {"availableNow": True}
    define_table(spark, live, "window_end timestamp, item_id long, view_count long", f"{tmp_path}/live")
    for rows in _files(spark):  # both jobs restart for every file
        append_files(rows, f"{tmp_path}/in")
        define_late_tables(spark, database, f"{tmp_path}/late")
        lines = read_raw_stream(spark, f"{tmp_path}/in", "behavior_log", 1)
        _now(late_rows_stream(lines, database, f"{tmp_path}/late-checkpoint", trigger=now))
        _now(insert_stream(windowed_view_counts(lines), live, f"{tmp_path}/live-checkpoint", now))
    append_files(spark.createDataFrame([("z", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA), f"{tmp_path}/in")
    _now(insert_stream(windowed_view_counts(read_raw_stream(spark, f"{tmp_path}/in", "behavior_log", 1)), live, f"{tmp_path}/live-checkpoint", now))

    late = {r.item_id: r.lost_windows for r in spark.table(f"{database}.late_rows").collect()}
    assert late == LOST
    counted = {r.item_id: r.n for r in spark.table(live).groupBy("item_id").agg(F.sum("view_count").alias("n")).collect()}
    views = sum(map(len, BATCHES))
    assert {i: counted.get(i, 0) + late.get(i, 0) for i in range(1, views + 1)} == dict.fromkeys(range(1, views + 1), 12)
    counts = spark.table(f"{database}.late_counts").orderBy("batch").select("events", "late").collect()
    assert [tuple(r) for r in counts] == [(3, 0), (4, 2), (2, 0), (5, 4)]


def test_live_traffic_equals_batch(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/behavior_log.parquet").select("file_name", "line_no", "line")
    table = f"traffic_{uuid.uuid4().hex[:8]}"
    define_table(spark, table, "window_start timestamp, window_end timestamp, view_count long, viewer_count long, item_count long", f"{tmp_path}/out")
    for rows in (source, spark.createDataFrame([("z", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA)):
        append_files(rows, f"{tmp_path}/in")
        stream = site_traffic_stream(read_raw_stream(spark, f"{tmp_path}/in", "behavior_log", 1))
        _now(insert_stream(stream, table, f"{tmp_path}/checkpoint", {"availableNow": True}))
    assert sorted(spark_rows(spark.table(table))) == sorted(spark_rows(traffic.site_traffic_job(spark, f"{data_root}/sf0.001")))
