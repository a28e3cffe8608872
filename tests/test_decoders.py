"""Decoder rules: field splitting, trimming, integer checks, strict and skip modes."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pyspark.sql import functions as F

from eventlens.functions.text import split_keep_inner_empties
from eventlens.operators.windows import sliding_window_counts, tumbling_counts
from eventlens.sources.lines import STRICT, parse_behavior_lines, parse_order_lines, parse_user_lines
from eventlens.sources.messages import decode_book_actions, decode_registrations, registration_rejects

ERRORS = (PySparkException, Py4JJavaError)


def _lines(spark, lines):
    return spark.createDataFrame(
        [("f.log", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def _messages(spark, values):
    return spark.createDataFrame(
        [("t", 0, i, None, None, v) for i, v in enumerate(values)],
        "topic string, part_no int, msg_offset long, kafka_ts timestamp, msg_key string, value string",
    )


def test_behavior_fields(spark):
    lines = [
        " 1 ,\t2,3, pv ,1600000000000\r",  # spaces, tab and CR around fields
        "1,2,3,,1600000000000,,,",  # empty behaviour and trailing empty fields
        "1,2,3,cart,1600000000000,extra, more",  # extra fields are ignored
        "+1,-2,3,fav,1600000000000",
        "1,2,3,pv",  # short row
        "user_id,item_id,category_id,behavior,timestamp",  # header
        "1,2,3,pv,1600000000000.0",  # decimal time
        "12345678901234567890,2,3,pv,1",  # id beyond 64 bits
        "1,2,3000000000,pv,1",  # category beyond 32 bits
        "",
    ]
    parsed = parse_behavior_lines(_lines(spark, lines))
    rows = {r.line_no: r for r in parsed.rows().collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].user_id, rows[1].item_id, rows[1].type_id, rows[1].behavior) == (1, 2, 3, "pv")
    assert rows[2].behavior == ""
    assert (rows[4].user_id, rows[4].item_id) == (1, -2)
    rejects = {r.line_no: r for r in parsed.rejects().collect()}
    assert sorted(rejects) == [5, 6, 7, 8, 9, 10]
    assert rejects[5].line == "1,2,3,pv" and rejects[5].reason
    assert parsed.rows().count() + parsed.rejects().count() == len(lines)


def test_strict_mode_fails_on_a_bad_line(spark):
    parsed = parse_behavior_lines(_lines(spark, ["1,2,3,pv,1", "abc,2,3,pv,1"]))
    with pytest.raises(ERRORS):
        parsed.rows(STRICT).collect()
    assert parse_behavior_lines(_lines(spark, ["1,2,3,pv,1"])).rows(STRICT).count() == 1


def test_order_tx_id_stays_empty_text(spark):
    rows = parse_order_lines(_lines(spark, ["7, create,, 5", "7,pay,AbC,6 ", "ord-7,pay,x,6"])).rows().collect()
    assert [(r.order_id, r.event_type, r.tx_id) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (7, "create", ""),
        (7, "pay", "AbC"),
    ]


def test_user_lines_are_not_trimmed(spark):
    lines = ["id,username,password", "1, Bob ,pw ", " 2,x,y", "3a,x,y", "4,x,", "5,,pw", "6,x"]
    rows = parse_user_lines(_lines(spark, lines)).rows().collect()
    assert sorted((r.id, r.username, r.password) for r in rows) == [(1, " Bob ", "pw "), (5, "", "pw")]


def test_lenient_json(spark):
    values = [
        '{"id": 5, "username": "a", "create_time": 1600000000999}',
        '{"create_time": "1600000000000", "id": "7"}',  # quoted numbers, missing username
        '{"id": null, "username": 12, "create_time": 1.5}',  # unreadable fields become null
        "{bad",  # made-up malformed message
        '{"id": 1, "username": "tru',  # made-up truncated message
        None,
        "[1, 2]",
    ]
    df = _messages(spark, values)
    rows = {r.msg_offset: r for r in decode_registrations(df).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0].id, rows[0].username, rows[0].create_time) == (5, "a", 1600000000999)
    assert rows[0].ts.timestamp() == 1600000000
    assert (rows[1].id, rows[1].username, rows[1].create_time) == (7, None, 1600000000000)
    assert (rows[2].id, rows[2].username, rows[2].create_time, rows[2].ts) == (None, None, None, None)
    assert sorted(r.msg_offset for r in registration_rejects(df).collect()) == [3, 4, 5, 6]


def test_strict_json_fails_on_malformed_message(spark):
    good = _messages(spark, ['{"user_id": 1, "behavior": "thumbs", "create_time": 1000}', None])
    assert decode_book_actions(good).count() == 1
    with pytest.raises(ERRORS):
        decode_book_actions(_messages(spark, ['{"user_id": 1}', "{bad"])).collect()


def test_one_pass_write_with_quarantine(spark):
    import tempfile

    from pyspark.sql import functions as F

    from eventlens.sources.lines import write_with_quarantine

    path = tempfile.mkdtemp(prefix="quarantine-") + "/out"
    lines = _lines(spark, ["1,2,3,pv,1600000000000", "bad line", "4,5,6,buy,1600000000001"])
    write_with_quarantine(parse_behavior_lines(lines), path)
    table = spark.read.parquet(path)
    ok = table.where(F.col("status") == "ok")
    rejected = table.where(F.col("status") == "rejected")
    assert sorted(r.user_id for r in ok.collect()) == [1, 4]
    assert [(r.line_no, r.line) for r in rejected.collect()] == [(2, "bad line")]
    assert rejected.first().reason
    assert ok.where(F.col("line").isNotNull()).count() == 0


@pytest.mark.parametrize("value", ['{"id":1} xx', '{"id":2}}', '{"id":3}{"id":4}', '{"id":5},{"id":6}', "[1]", "7"])
def test_text_after_an_object_makes_a_message_malformed(spark, value):
    messages = _messages(spark, [value])
    assert decode_registrations(messages).count() == 0
    assert [r.value for r in registration_rejects(messages).collect()] == [value]
    with pytest.raises(ERRORS):
        decode_book_actions(messages).collect()


def test_of_a_repeated_name_the_last_value_counts(spark):
    registered = decode_registrations(_messages(spark, ['{"id":6,"username":"a","id":7}', '{"id":8,"x":{"y":1,"y":2}}']))
    assert sorted((r.id, r.username) for r in registered.collect()) == [(7, "a"), (8, None)]
    value = '{"user_id":1,"note":"a","note":"b","book_id":"2","behavior":"thumbs","create_time":3999,"book_type_id":1.5}'
    row = decode_book_actions(_messages(spark, [value])).first()
    assert (row.user_id, row.book_id, row.book_type_id, row.behavior, row.create_time) == (1, 2, None, "thumbs", 3999)


@pytest.mark.parametrize("value", ["{'id':1}", '{"id":NaN}', "{id:1}", '{"id":1', "", " "])
def test_only_standard_json_is_an_object(spark, value):
    assert decode_registrations(_messages(spark, [value])).count() == 0


def test_only_whole_integers_become_ids(spark):
    values = ['{"id":5}', '{"id":"6"}', '{"id":5.0}', '{"id":"8\\n"}', '{"id":"x"}', '{"id":true}', ' {"id":9}\n']
    rows = sorted(decode_registrations(_messages(spark, values)).collect(), key=lambda r: r.msg_offset)
    assert [r.id for r in rows] == [5, 6, None, None, None, None, 9]


def test_times_at_the_ends_of_the_range_do_not_fail(spark):
    lines = [f"1,2,3,pv,{ms}" for ms in (-(2**63), 2**63 - 1, 9_223_372_036_854_775, -9_223_372_036_854_775)]
    events = parse_behavior_lines(_lines(spark, lines)).rows()
    assert [r.ts_known for r in events.selectExpr("line_no", "ts IS NOT NULL ts_known").orderBy("line_no").collect()] == [False, False, True, True]
    assert sliding_window_counts(events, ["item_id"], "ts", 3_600_000, 300_000).count() >= 0
    assert tumbling_counts(events, ["item_id"], "ts", 3_600_000).count() == 0


def test_user_id_followed_by_carriage_return_is_rejected(spark):
    parsed = parse_user_lines(_lines(spark, ["1\r,ann,x", "2,bob,y"]))
    assert [r.line_no for r in parsed.rows().collect()] == [2]


def test_tokens_before_a_final_carriage_return_stay(spark):
    rows = spark.createDataFrame([("a b  \r",)], "line string")
    assert rows.select(split_keep_inner_empties(F.col("line"), " ")).first()[0] == ["a", "b", "", "\r"]
