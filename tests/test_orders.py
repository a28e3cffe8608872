"""Order pay matching on an invented log with disorder and ties, and edge cases."""

import pytest

from eventlens.plans.orders import (
    MATCHED_MSG,
    TIMED_OUT_MSG,
    creates_with_first_pay,
    order_outcomes,
    order_pay_pairs,
    order_timeout_job,
)
from eventlens.operators.progress import with_watermark_ms
from eventlens.sources.lines import parse_order_lines

BASE = 1_709_600_000_000

# An invented log: (offset from BASE in ms, order, type, tx) in arrival order.
SAMPLE = [
    (40_000, 7, "create", ""),
    (52_500, 7, "pay", "a7"),  # 12.5 s after its create
    (41_000, 8, "create", ""),  # never paid
    (30_000, 9, "pay", "a9"),  # arrives ahead of its create, but happened later
    (29_000, 9, "create", ""),
    (60_000, 10, "create", ""),
    (75_000, 10, "pay", "a10"),  # exactly at the limit: too late
    (61_000, 11, "create", ""),
    (62_000, 11, "cancel", "-"),
    (90_000, 12, "create", ""),
    (90_000, 12, "pay", "a12"),  # same millisecond, next line
]


def _orders(spark, rows, file_name="input.txt"):
    lines = [
        (file_name, i + 1, f"{order}, {kind}, {tx}, {BASE + offset}") for i, (offset, order, kind, tx) in enumerate(rows)
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return parse_order_lines(df).rows()


def _results(spark, rows):
    return {(r.order_id, r.line_no): r.result_msg for r in order_outcomes(_orders(spark, rows)).collect()}


def test_sample_outcomes(spark):
    got = {order: msg for (order, _), msg in _results(spark, SAMPLE).items()}
    assert got == {
        7: MATCHED_MSG, 8: TIMED_OUT_MSG, 9: MATCHED_MSG, 10: TIMED_OUT_MSG, 11: TIMED_OUT_MSG, 12: MATCHED_MSG,
    }


@pytest.mark.parametrize("delay,expected", [(14_999, MATCHED_MSG), (15_000, TIMED_OUT_MSG)])
def test_limit_is_exclusive(spark, delay, expected):
    got = _results(spark, [(0, 1, "create", ""), (delay, 1, "pay", "x")])
    assert list(got.values()) == [expected]


def test_two_creates_share_one_pay(spark):
    got = _results(spark, [(0, 1, "create", ""), (10, 1, "create", ""), (20, 1, "pay", "x")])
    assert sorted(got.values()) == [MATCHED_MSG, MATCHED_MSG]


def test_first_pay_after_skipping_other_events(spark):
    rows = [(0, 1, "create", ""), (5, 1, "cancel", "-"), (10, 1, "pay", "a"), (20, 1, "pay", "b")]
    pairs = creates_with_first_pay(_orders(spark, rows)).collect()
    assert len(pairs) == 1 and pairs[0].follow.tx_id == "a"


def test_pay_alone_gives_no_row(spark):
    assert _results(spark, [(0, 1, "pay", "x")]) == {}


def test_pay_arriving_before_create_at_same_time_times_out(spark):
    got = _results(spark, [(0, 1, "pay", "x"), (0, 1, "create", "")])
    assert list(got.values()) == [TIMED_OUT_MSG]


def test_upper_case_events_are_not_creates_or_pays(spark):
    got = _results(spark, [(0, 1, "CREATE", ""), (0, 2, "create", ""), (5, 2, "PAY", "x")])
    assert list(got.values()) == [TIMED_OUT_MSG]


@pytest.mark.parametrize("delay", [3_000, 5_000])
def test_watermark_audit_flags_rows_behind_the_latest(spark, delay):
    audited = with_watermark_ms(_orders(spark, SAMPLE), ["file_name"], "line_no", "event_ms", delay)
    late = sorted(r.line_no for r in audited.where("is_late").collect())
    assert late == [3, 4, 5, 8, 9]


def test_pairs_at_times_beyond_any_timestamp(spark, tmp_path):
    """Pairs and outcomes agree on every create whose time decodes, however far off."""
    top = 2**63 - 1
    times = [(1, top - 9, top), (2, -top, -top + 20_000), (3, -top, top), (4, BASE, BASE + 5)]
    lines = [line for order, *at in times for line in (f"{order}, create, , {at[0]}", f"{order}, pay, x, {at[1]}")]
    rows = [("input.txt", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/order_log.parquet")
    pairs = {r.order_id: (r.latency_ms, r.within_limit) for r in order_pay_pairs(spark, str(tmp_path)).collect()}
    assert pairs == {1: (9, True), 2: (20_000, False), 3: (None, False), 4: (5, True)}
    outcomes = {r.order_id: r.result_msg == MATCHED_MSG for r in order_timeout_job(spark, str(tmp_path)).collect()}
    assert outcomes == {order: within for order, (_, within) in pairs.items()}
