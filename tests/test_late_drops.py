"""Replaying a table slice by slice through a live job: late rows drop, on-time results stay."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventlens.plans import behavior, late_drops, registrations
from eventlens.streaming.replay import replay_updates


def test_replay_of_in_order_rows_equals_batch(spark):
    rows = [("a", i, i * 10) for i in range(30)]
    frame = spark.createDataFrame(rows, "k string, pos long, v long")

    def build(stream):
        return stream.groupBy("k").agg(F.sum("v").alias("total"))

    got = replay_updates(spark, frame, F.floor(F.col("pos") / 7), build, ["k"], "replay_test").collect()
    assert [(r.k, r.total) for r in got] == [("a", sum(v for _, _, v in rows))]


def test_late_drops_only_remove_views(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    live = late_drops.hot_items_with_late_drops(spark, data_dir)
    batch = behavior.hot_items_topn(spark, data_dir)
    assert live.columns == batch.columns
    # A live window never holds more views of an item than the full batch count.
    joined = live.alias("l").join(
        behavior.sliding_item_counts(spark, data_dir).alias("b"),
        ["window_end", "item_id"],
    )
    assert joined.where(F.col("l.view_count") > F.col("b.view_count")).count() == 0
    assert live.select("window_end").distinct().count() <= batch.select("window_end").distinct().count()


def test_registration_replay_never_exceeds_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    live = late_drops.register_count_with_late_drops(spark, data_dir)
    batch = registrations.register_count_job(spark, data_dir)
    joined = live.alias("l").join(batch.alias("b"), ["start_time", "end_time"])
    assert joined.count() == live.count()
    assert joined.where(F.col("l.user_count") > F.col("b.user_count")).count() == 0


def test_hot_items_replay_counts_on_time_views_once(spark, tmp_path, monkeypatch):
    """A late view is lost to closed windows only; an on-time one takes a single count for all its twelve windows."""
    views = [  # made up: arrival hour, item, time of the view
        ("dt=2023-05-08/hr=01", 1, "2023-05-08 01:02:00"),
        ("dt=2023-05-08/hr=12", 1, "2023-05-08 12:33:00"),
        ("dt=2023-05-09/hr=00", 2, "2023-05-09 00:10:00"),
        ("dt=2023-05-09/hr=12", 1, "2023-05-08 12:01:00"),
    ]
    at = lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    lines = [(f"behavior/{hour}/a.log", 1, f"7,{item},1,pv,{int(at(time).timestamp() * 1000)}") for hour, item, time in views]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/behavior_log.parquet")
    replays = []
    monkeypatch.setattr(late_drops, "replay_updates", lambda *args: replays.append(replay_updates(*args)) or replays[-1])
    found = late_drops.hot_items_with_late_drops(spark, str(tmp_path)).select(F.unix_seconds("window_end"), "item_id", "view_count").collect()

    def ends(first, last):
        return range(int(at(first).timestamp()), int(at(last).timestamp()) + 1, 300)

    expected = {(end, 1): 1 for end in [*ends("2023-05-08 01:05:00", "2023-05-08 02:00:00"), *ends("2023-05-08 12:35:00", "2023-05-08 13:30:00")]}
    expected |= {(end, 1): 2 for end in ends("2023-05-08 12:35:00", "2023-05-08 13:00:00")}
    expected |= {(end, 2): 1 for end in ends("2023-05-09 00:15:00", "2023-05-09 01:10:00")}
    assert {(end, item): n for end, item, n in found} == expected
    assert replays[0].count() == 3 + 6  # three views on time, and the late one in six open windows
