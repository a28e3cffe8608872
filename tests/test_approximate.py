"""Approximate queries stay within their error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from eventlens.plans import behavior, registrations


def test_approx_distinct_within_ten_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = registrations.approx_distinct_registrations(spark, data_dir)
    exact = registrations.register_count_job(spark, data_dir)
    joined = approx.join(exact, ["start_time", "end_time"], "full_outer")
    assert joined.where(F.col("approx_user_count").isNull() | F.col("user_count").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("approx_user_count") - F.col("user_count")) > 0.1 * F.col("user_count"))
    assert bad.count() == 0


def test_approx_hot_items_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = behavior.approx_hot_items(spark, data_dir).collect()
    counts = behavior.sliding_item_counts(spark, data_dir).collect()
    exact: dict = {}
    for r in counts:
        exact.setdefault(r.window_end, {})[r.item_id] = r.view_count
    reported: dict = {}
    for r in approx:
        reported.setdefault(r.window_end, []).append(r)
    assert set(reported) == set(exact)
    for window, items in exact.items():
        views = sum(items.values())
        err = 0.001 * views
        got = sorted(reported[window], key=lambda r: r.rnk)
        assert [r.rnk for r in got] == list(range(1, min(3, len(items)) + 1))
        assert len({r.item_id for r in got}) == len(got)
        third = sorted(items.values(), reverse=True)[: 3][-1]
        for r in got:
            assert abs(r.approx_count - items[r.item_id]) <= err
            assert items[r.item_id] >= third - 2 * err


def test_approx_hot_items_fills_every_rank(spark, tmp_path):
    """Items viewed once each are all rarer than the sketch's error, but three are still reported."""
    line = F.concat_ws(",", F.lit("1"), F.col("id"), F.lit("5"), F.lit("pv"), F.lit("1683504000000"))
    spark.range(60_000).select(
        F.lit("a.log").alias("file_name"), (F.col("id") + 1).alias("line_no"), line.alias("line")
    ).write.parquet(f"{tmp_path}/behavior_log.parquet")
    rows = behavior.approx_hot_items(spark, str(tmp_path)).collect()
    assert len(rows) == 36 and len({(r.window_end, r.item_id) for r in rows}) == 36
    assert {r.rnk for r in rows} == {1, 2, 3} and all(1 <= r.approx_count <= 60 for r in rows)


def test_pay_latency_quantiles_close_to_exact(spark, data_root):
    from eventlens.plans import orders

    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r.day_start: r for r in orders.order_pay_latency_by_day(spark, data_dir).collect()}
    pairs = orders.order_pay_pairs(spark, data_dir)
    decoded = orders.decode_order_lines(spark, data_dir).select("file_name", "line_no", "event_ms")
    rows = pairs.join(decoded, ["file_name", "line_no"]).collect()
    by_day: dict = {}
    for r in rows:
        by_day.setdefault(r.event_ms // 86_400_000, []).append(r.latency_ms)
    assert len(by_day) == len(approx)
    for r in approx.values():
        values = sorted(by_day[int(r.day_start.timestamp()) // 86_400])
        assert r.paid_creates == len(values)
        assert r.paid_within_limit == sum(v < 15_000 for v in values)
        for q, got in [(0.5, r.p50_latency_ms), (0.9, r.p90_latency_ms), (0.99, r.p99_latency_ms)]:
            rank = values.index(got) if got in values else None
            assert rank is not None
            assert abs(rank / len(values) - q) <= 0.01 + 1 / len(values)
