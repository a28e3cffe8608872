"""One event at the end of the range of times must not stop a query over the others."""

import pytest

from eventlens.plans import behavior, orders, registrations

BASE = 1_683_504_000_000
FURTHEST = 9_223_372_036_854_775  # milliseconds whose microseconds still fit in 64 bits
LINES = "file_name string, line_no long, line string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented logs and messages with one sound event and some at the ends of the range."""
    path = str(tmp_path_factory.mktemp("extreme"))
    times = [BASE, FURTHEST, -FURTHEST, 2**63 - 1, -(2**63)]
    views = [("a", i, f"1,2,3,pv,{ms}") for i, ms in enumerate(times)]
    creates = [("a", i, f"{i}, create, , {ms}") for i, ms in enumerate(times)]
    pays = [("b", i, f"{i}, pay, x, {min(ms + 20_000, 2**63 - 1)}") for i, ms in enumerate(times)]
    pays.append(("b", 9, f"4, pay, x, {BASE}"))
    messages = [("t", 0, i, f'{{"id":{i},"create_time":{ms}}}') for i, ms in enumerate(times)]
    spark.createDataFrame(views, LINES).write.parquet(f"{path}/behavior_log.parquet")
    spark.createDataFrame(creates + pays, LINES).write.parquet(f"{path}/order_log.parquet")
    found = spark.createDataFrame(messages, "topic string, part_no int, msg_offset long, value string")
    found.selectExpr("*", "timestamp_millis(0) kafka_ts", "'' msg_key").write.parquet(f"{path}/registrations.parquet")
    return path


@pytest.mark.parametrize(
    "query",
    [
        orders.order_outcome_rates, orders.order_pay_latency_by_day, behavior.behavior_funnel_per_day,
        registrations.approx_distinct_registrations, registrations.register_count_job,
    ],
)
def test_other_events_still_count(spark, folder, query):
    rows = query(spark, folder).selectExpr("*", "unix_millis(CAST({} AS timestamp)) at".format(query(spark, folder).columns[0])).collect()
    assert BASE in {r["at"] for r in rows}


def test_pays_count_whenever_their_create_was(spark, tmp_path):
    """The create's own time may fit no timestamp; only the pay's must."""
    lines = [("a", 1, f"1, create, , {-(2**63)}"), ("a", 2, f"1, pay, x, {BASE}"), ("a", 3, f"2, create, , {BASE}"), ("a", 4, f"2, pay, y, {BASE + 5}")]
    spark.createDataFrame(lines, LINES).write.parquet(f"{tmp_path}/order_log.parquet")
    assert [tuple(r)[1:] for r in orders.order_late_pays(spark, str(tmp_path)).collect()] == [(2, 0, 0)]
