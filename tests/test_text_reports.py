"""Text reports in folders by processing hour, over restarts."""

import re

from pyspark.sql import functions as F

from eventlens.plans import behavior
from eventlens.sources.lines import parse_behavior_lines
from eventlens.streaming.jobs import hot_items_text_stream
from eventlens.streaming.sources import read_raw_stream
from tests.streams import FAR_FUTURE_MS, LINES_SCHEMA, append_files


def test_each_report_is_written_once(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/behavior_log.parquet").select("file_name", "line_no", "line")
    events = parse_behavior_lines(lines).rows().where(F.col("event_ms") > 10**12)
    middle = events.selectExpr("percentile(event_ms, 0.5)").first()[0]
    own = lines.join(events.select("file_name", "line_no", "event_ms"), ["file_name", "line_no"])
    end = spark.createDataFrame([("z", 1, f"0,0,0,close,{FAR_FUTURE_MS}")], LINES_SCHEMA)
    for rows in (own.where(F.col("event_ms") <= middle).drop("event_ms"), own.where(F.col("event_ms") > middle).drop("event_ms"), end):
        append_files(rows, f"{tmp_path}/in")
        stream = read_raw_stream(spark, f"{tmp_path}/in", "behavior_log", 1)
        hot_items_text_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    found = spark.read.text(f"{tmp_path}/out", lineSep=behavior.REPORT_RULE + "\n")
    hours = {r.hour for r in found.select(F.col("hour").cast("string").alias("hour")).distinct().collect()}
    assert hours and all(re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", h) for h in hours)
    expected = behavior.hot_items_report(behavior.hot_items(events)).collect()
    assert sorted(r.value + behavior.REPORT_RULE for r in found.collect()) == sorted(r.report for r in expected)
