"""Hot items on a few invented views with hand-worked windows, and edge cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.windows import sliding_window_counts
from eventlens.plans import behavior
from eventlens.plans.behavior import hot_items, hot_items_report, item_view_counts, rank_hot_items
from eventlens.sources.lines import parse_behavior_lines

DAY = dt.datetime(2024, 3, 5)

# Invented page views of two moments: {item: views}.
VIEWS = {"09:02": {41: 3, 42: 1}, "09:31": {42: 3, 43: 2, 44: 1}}

# Worked out by hand: the top three for each range of window ends.
EXPECTED = [
    ("09:05", "09:30", [(41, 3), (42, 1)]),
    ("09:35", "10:00", [(42, 4), (41, 3), (43, 2)]),
    ("10:05", "10:30", [(42, 3), (43, 2), (44, 1)]),
]


def _lines(spark, rows):
    data = [("sample.log", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


def _at(hhmm: str) -> dt.datetime:
    hour, minute = map(int, hhmm.split(":"))
    return DAY.replace(hour=hour, minute=minute)


def _sample_lines():
    out = []
    for moment, counts in VIEWS.items():
        ms = int(_at(moment).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        out += [f"{k},{item},1,pv,{ms}" for item, n in counts.items() for k in range(n)]
    return out


def _expected_rows():
    rows = []
    for first, last, top in EXPECTED:
        t = _at(first)
        while t <= _at(last):
            for rank, (item, n) in enumerate(top, start=1):
                rows.append((t, rank, item, n))
            t += dt.timedelta(minutes=5)
    return rows


def _collect(df):
    return sorted(
        (r.window_end.replace(tzinfo=None), r.rnk, r.item_id, r.view_count) for r in df.collect()
    )


def test_every_window_of_the_sample(spark):
    events = parse_behavior_lines(_lines(spark, _sample_lines())).rows()
    got = _collect(hot_items(events))
    assert len({r[0] for r in got}) == 18
    assert got == sorted(_expected_rows())


def test_report_text_of_first_window(spark):
    events = parse_behavior_lines(_lines(spark, _sample_lines())).rows()
    first = hot_items_report(hot_items(events)).orderBy("window_end").first()
    assert first.report == (
        "时间：2024-03-05 09:05:00.0\n"
        "No.1 商品ID=41 浏览量=3\n"
        "No.2 商品ID=42 浏览量=1\n"
        "==========================="
    )


def test_short_window_does_not_limit_later_ones(spark):
    base = 1_600_000_200_000
    rows = [f"1,9,1,pv,{base}"] + [f"1,{i},1,pv,{base + 4 * 3_600_000}" for i in (1, 2, 3, 4)]
    got = hot_items(parse_behavior_lines(_lines(spark, rows)).rows())
    per_window = {r["window_end"]: r["count"] for r in got.groupBy("window_end").count().collect()}
    assert sorted(set(per_window.values())) == [1, 3]


def test_ties_rank_lower_item_first(spark):
    base = 1_600_000_200_000
    rows = [f"1,7,1,pv,{base}", f"1,5,1,pv,{base}"]
    got = hot_items(parse_behavior_lines(_lines(spark, rows)).rows()).where("rnk = 1")
    assert {r.item_id for r in got.collect()} == {5}


def test_boundary_event_belongs_to_window_starting_there(spark):
    start = 1_600_000_200_000 - 1_600_000_200_000 % 300_000
    counts = item_view_counts(parse_behavior_lines(_lines(spark, [f"1,1,1,pv,{start}"])).rows())
    starts = [r.window_start for r in counts.select(F.unix_millis("window_start").alias("window_start")).collect()]
    assert len(starts) == 12
    assert max(starts) == start
    assert min(starts) == start - 55 * 60_000


def test_only_exact_pv_counts(spark):
    base = 1_600_000_200_000
    rows = [f"1,1,1,pv,{base}", f"1,1,1,PV,{base}", f"1,1,1,,{base}", f"1,1,1, pv ,{base}"]
    counts = item_view_counts(parse_behavior_lines(_lines(spark, rows)).rows())
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * 2


MINUTE = 60_000


def _limited(rows, group, limited=True):
    """Counts per group and item in every sliding hour, with or without a limit of three items."""
    limit = (lambda runs, windows: rank_hot_items(runs, 3, (group,), windows)) if limited else None
    return sliding_window_counts(rows, [group, "item_id"], "ts", 60 * MINUTE, 5 * MINUTE, "view_count", limit=limit)


def _views(spark, views):
    return spark.createDataFrame(views, "g string, item_id long, ms long").select("g", "item_id", F.timestamp_millis("ms").alias("ts"))


def test_limit_keeps_the_top_items_of_every_window(spark):
    rnd = random.Random(5)
    largest = 9_223_372_036_854_775  # milliseconds of the last timestamp
    # Invented views: busy and quiet hours, repeats, ties, missing groups, items and times, and the last hour that exists.
    views = [(rnd.choice(["a", "b", "", None]), rnd.choice([*range(12), None]), rnd.randrange(400) * MINUTE) for _ in range(900)]
    views += [("a", 1, None), *views[:40], *(("c", i % 5, t * MINUTE) for i in range(9) for t in (-7, 0, 55, 60, 5000))]
    views += [("a", i, largest - i * 7 * MINUTE) for i in range(9)]
    rows = _views(spark, views)
    full, limited = (
        rank_hot_items(_limited(rows, "g", x), 3, ("g",)).select("g", F.unix_millis("window_end"), "rnk", "item_id", "view_count")
        for x in (False, True)
    )
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, limited.collect()), key=key) == sorted(map(tuple, full.collect()), key=key)


def test_items_that_cannot_rank_are_not_spread(spark):
    rows = _views(spark, [("a", item, 0) for item in range(50)])
    assert _limited(rows, "g", False).count() == 50 * 12
    assert _limited(rows, "g").count() == 3 * 12


@pytest.mark.parametrize("query", [behavior.hot_items_per_category, behavior.hot_items_by_behavior])
def test_no_task_holds_every_item_of_every_window(spark, data_root, capsys, query):
    query(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[" in plan and "HashAggregate(keys=[_end#" not in plan
