"""Streaming jobs give the same results as the batch queries, survive restarts and replay safely."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from eventlens.plans import behavior, books, orders, registrations, users
from eventlens.plans.words import socket_word_count_job
from eventlens.sinks.jdbc import append_new_keys
from eventlens.sinks.keyvalue import write_hash
from eventlens.sinks.search import bulk_payloads
from eventlens.sources.lines import parse_behavior_lines
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from eventlens.streaming.sources import read_raw_stream
from tests.streams import (
    FAR_FUTURE_MS,
    LINES_SCHEMA,
    MESSAGES_SCHEMA,
    FileRecorder,
    append_files,
    drain,
)

FAST = {"processingTime": "0 seconds"}
RULE = "=" * 27


def _scale(data_root):
    return os.path.join(data_root, "sf0.001")


def test_hot_items_stream_equals_batch(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="hot-stream-")
    src, out = f"{root}/in", f"{root}/out"
    append_files(read_table(spark, data_dir, "behavior_log"), src)
    query = jobs.hot_items_report_stream(
        read_raw_stream(spark, src, "behavior_log", 1), out, f"{root}/ckpt", print_reports=False, trigger=FAST
    )
    drain(query)
    closing = spark.createDataFrame([("zz.log", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA)
    append_files(closing, src)
    drain(query)
    query.stop()
    written = spark.read.text(f"{out}/*", lineSep=RULE + "\n").select(F.concat("value", F.lit(RULE)).alias("report"))
    expected = behavior.hot_items_report_job(spark, data_dir).select("report")
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_hot_items_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="hot-restart-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    base = 1_600_000_000_000
    first = [("a.log", i + 1, f"1,{i % 4},1,pv,{base + i * 60_000}") for i in range(60)]
    second = [("b.log", i + 1, f"1,{i % 5},1,pv,{base + (60 + i) * 60_000}") for i in range(60)]
    append_files(spark.createDataFrame(first, LINES_SCHEMA), src)
    query = jobs.hot_items_report_stream(read_raw_stream(spark, src, "behavior_log", 1), out, ckpt, print_reports=False, trigger=FAST)
    drain(query)
    query.stop()
    append_files(spark.createDataFrame(second, LINES_SCHEMA), src)
    query = jobs.hot_items_report_stream(read_raw_stream(spark, src, "behavior_log", 1), out, ckpt, print_reports=False, trigger=FAST)
    drain(query)
    append_files(spark.createDataFrame([("c.log", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA), src)
    drain(query)
    query.stop()
    written = spark.read.text(f"{out}/*", lineSep=RULE + "\n")
    lines = spark.createDataFrame(first + second, LINES_SCHEMA)
    expected = behavior.hot_items_report(behavior.hot_items(parse_behavior_lines(lines).rows()))
    assert written.count() == expected.count()
    assert written.select("value").distinct().count() == written.count()


def test_order_stream_routes_matches_and_timeouts(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="order-stream-")
    src = f"{root}/in"
    append_files(read_table(spark, data_dir, "order_log"), src)
    seen = {"m": [], "t": []}
    query = jobs.order_timeout_stream(
        read_raw_stream(spark, src, "order_log", 1),
        lambda df, _: seen["m"].extend(df.collect()),
        lambda df, _: seen["t"].extend(df.collect()),
        f"{root}/ckpt",
        trigger=FAST,
    )
    drain(query)
    append_files(spark.createDataFrame([("zz", 1, f"1, close, -, {FAR_FUTURE_MS}")], LINES_SCHEMA), src)
    drain(query)
    query.stop()
    got = sorted(tuple(r) for r in seen["m"] + seen["t"])
    expected = sorted(tuple(r) for r in orders.order_timeout_job(spark, data_dir).collect())
    assert got == expected
    assert all(r.result_msg == orders.MATCHED_MSG for r in seen["m"])
    assert all(r.result_msg == orders.TIMED_OUT_MSG for r in seen["t"])


def test_create_followed_only_by_cancels_times_out_once(spark):
    root = tempfile.mkdtemp(prefix="cancel-stream-")
    src, day = f"{root}/in", 86_400_000
    base = 1_709_600_000_000
    seen = {"m": [], "t": []}
    batches = [  # an invented order, one file per micro-batch
        [("f", 1, f"5, create, , {base}")],
        [("f", 2, f"5, cancel, -, {base + day}")],
        [("f", 3, f"5, cancel, -, {base + 2 * day}")],
    ]
    for rows in batches:
        append_files(spark.createDataFrame(rows, LINES_SCHEMA), src)
        query = jobs.order_timeout_stream(  # restarted from its checkpoint every time
            read_raw_stream(spark, src, "order_log", 1),
            lambda df, _: seen["m"].extend(df.collect()),
            lambda df, _: seen["t"].extend(df.collect()),
            f"{root}/ckpt",
            trigger=FAST,
        )
        drain(query)
        query.stop()
    assert seen["m"] == []
    assert [(r.order_id, r.line_no, r.result_msg) for r in seen["t"]] == [(5, 1, orders.TIMED_OUT_MSG)]


def test_thumbs_stream_indexes_one_document_per_window(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="thumbs-stream-")
    src = f"{root}/in"
    os.makedirs(f"{root}/calls")
    recorder = FileRecorder(f"{root}/calls")
    append_files(read_table(spark, data_dir, "book_actions"), src)
    query = jobs.book_thumbs_index_stream(read_raw_stream(spark, src, "book_actions", 1), recorder, f"{root}/ckpt", 2, FAST)
    drain(query)
    closing = spark.createDataFrame(
        [("book_behavior", 9, 0, None, None, json.dumps({"behavior": "x", "create_time": FAR_FUTURE_MS}))], MESSAGES_SCHEMA
    )
    append_files(closing, src)
    drain(query)
    query.stop()
    docs = {}
    for call in recorder.calls():
        lines = call["bulk"].strip("\n").split("\n")
        assert len(lines) <= 4
        for action, source in zip(lines[::2], lines[1::2]):
            docs[json.loads(action)["index"]["_id"]] = json.loads(source)
    expected = books.thumbs_index_documents(spark, data_dir).collect()
    assert docs == {r.doc_id: {"hour_of_day": r.hour_of_day, "book_thumbs": r.book_thumbs} for r in expected}


def test_register_stream_appends_each_window_once(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="register-stream-")
    src = f"{root}/in"
    url = f"jdbc:derby:memory:{os.path.basename(root).replace('-', '_')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_files(read_table(spark, data_dir, "registrations"), src)
    query = jobs.register_count_jdbc_stream(read_raw_stream(spark, src, "registrations", 1), url, "register_count", f"{root}/ckpt", props, FAST)
    drain(query)
    closing = spark.createDataFrame(
        [("register", 9, 0, None, None, json.dumps({"id": 1, "create_time": FAR_FUTURE_MS}))], MESSAGES_SCHEMA
    )
    append_files(closing, src)
    drain(query)
    query.stop()
    table = spark.read.jdbc(url, "register_count", properties=props)
    expected = registrations.register_count_job(spark, data_dir)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in expected.collect())
    # Replaying a batch that was already written adds nothing.
    append_new_keys(expected, url, "register_count", ["start_time"], props)
    assert table.count() == expected.count()


def test_word_count_stream_final_totals_equal_batch(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="words-stream-")
    src = f"{root}/in"
    append_files(read_table(spark, data_dir, "text_feed"), src)
    totals = {}

    def keep(df, _):
        for r in df.collect():
            totals[r.word] = r.n

    stream = read_raw_stream(spark, src, "text_feed", 1)
    query = (
        jobs.running_word_counts_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/ckpt")
        .foreachBatch(keep)
        .trigger(**FAST)
        .start()
    )
    drain(query)
    query.stop()
    assert totals == {r.word: r.n for r in socket_word_count_job(spark, data_dir).collect()}


def test_bulk_payloads_respect_batch_size():
    docs = [{"index_name": "i", "doc_id": str(k), "source": "{}"} for k in range(5)]
    payloads = list(bulk_payloads(docs, 2))
    assert [p.count("\n") for p in payloads] == [4, 4, 2]


def test_user_hash_export_last_write_wins(spark):
    root = tempfile.mkdtemp(prefix="hash-")
    os.makedirs(f"{root}/calls")
    recorder = FileRecorder(f"{root}/calls")
    rows = spark.createDataFrame(
        [("a.csv", 1, 1, "x", "p"), ("a.csv", 2, 2, "y", "p"), ("b.csv", 1, 1, "z", "p")],
        "file_name string, line_no long, id long, username string, password string",
    )
    entries = users.hash_fields(users.latest_per_key(rows, "id", "username", ["file_name", "line_no"]), "users", "id", "username")
    write_hash(entries, recorder)
    write_hash(entries, recorder)
    state = {}
    for call in recorder.calls():
        state.setdefault(call["hset"], {}).update(call["mapping"])
    assert state == {"users": {"1": "z", "2": "y"}}


def test_named_view_sql_job_equals_batch(spark, data_root):
    from eventlens.sources.messages import decode_book_actions
    from eventlens.streaming.tables import BOOK_THUMBS_PER_HOUR_SELECT, continuous_select, define_view

    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="thumbs-sql-")
    src = f"{root}/in"
    append_files(read_table(spark, data_dir, "book_actions"), src)
    decoded = decode_book_actions(read_raw_stream(spark, src, "book_actions", 1)).withWatermark("ts", "5 seconds")
    define_view(spark, "book_behavior", decoded)
    seen = []
    query = continuous_select(
        spark, BOOK_THUMBS_PER_HOUR_SELECT.format(source="book_behavior"),
        lambda df, _: seen.extend(df.collect()), f"{root}/ckpt", trigger=FAST,
    )
    drain(query)
    closing = spark.createDataFrame(
        [("book_behavior", 9, 0, None, None, json.dumps({"behavior": "x", "create_time": FAR_FUTURE_MS}))], MESSAGES_SCHEMA
    )
    append_files(closing, src)
    drain(query)
    query.stop()
    expected = books.book_thumbs_per_hour_job(spark, data_dir).collect()
    assert sorted(tuple(r) for r in seen) == sorted(tuple(r) for r in expected)


def test_generated_lines_decode_and_count(spark):
    from eventlens.operators.generate import page_view_lines

    events = parse_behavior_lines(page_view_lines(spark, 600, step_ms=1_000)).rows()
    counts = behavior.item_view_counts(events)
    assert events.count() == 600
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * 600


def test_quarantine_stream_writes_each_reject_once(spark, data_root):
    from eventlens.sources.lines import parse_order_lines
    from eventlens.streaming.jobs import quarantine_stream

    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="quarantine-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    append_files(read_table(spark, data_dir, "order_log"), src)
    query = quarantine_stream(read_raw_stream(spark, src, "order_log", 1), parse_order_lines, out, ckpt, FAST)
    drain(query)
    query.stop()
    query = quarantine_stream(read_raw_stream(spark, src, "order_log", 1), parse_order_lines, out, ckpt, FAST)
    drain(query)
    query.stop()
    written = spark.read.parquet(out)
    expected = orders.order_line_rejects(spark, data_dir)
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0


def test_strict_stream_fails_on_a_bad_line(spark):
    from eventlens.sources.lines import STRICT

    root = tempfile.mkdtemp(prefix="strict-stream-")
    src = f"{root}/in"
    rows = [("a.log", 1, "1,2,3,pv,1600000000000"), ("a.log", 2, "not,a,valid,line")]
    append_files(spark.createDataFrame(rows, LINES_SCHEMA), src)
    query = jobs.hot_items_report_stream(
        read_raw_stream(spark, src, "behavior_log", 1), f"{root}/out", f"{root}/ckpt",
        decode_mode=STRICT, print_reports=False, trigger=FAST,
    )
    try:
        query.processAllAvailable()
        failed = False
    except Exception:
        failed = True
    finally:
        query.stop()
    assert failed or query.exception() is not None


def test_approx_register_stream_equals_batch_estimates(spark, data_root):
    data_dir = _scale(data_root)
    root = tempfile.mkdtemp(prefix="approx-register-")
    src = f"{root}/in"
    append_files(read_table(spark, data_dir, "registrations"), src)
    seen = []
    query = jobs._start(
        jobs.approx_register_counts_stream(read_raw_stream(spark, src, "registrations", 1)),
        "approx_register", f"{root}/ckpt", "append", lambda df, _: seen.extend(df.collect()), FAST,
    )
    drain(query)
    closing = spark.createDataFrame(
        [("register", 9, 0, None, None, json.dumps({"id": 1, "create_time": FAR_FUTURE_MS}))], MESSAGES_SCHEMA
    )
    append_files(closing, src)
    drain(query)
    query.stop()
    expected = registrations.approx_distinct_registrations(spark, data_dir).collect()
    assert sorted(tuple(r) for r in seen) == sorted(tuple(r) for r in expected)
