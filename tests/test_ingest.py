"""Text logs that arrive as files: tables, quarantine and ledger, over restarts and repeated batches."""

import os
import uuid

from pyspark.sql import functions as F

from eventlens.streaming.ingest import define_ingest_tables, ingest_logs_stream, load_batch, load_ledger

# Invented log files: name, text, and how many of its lines decode.
FIRST = {
    "behavior": {"dt=2023-05-08/hr=01/a b+c.log": ("1,2,3,pv,1683504000000\nuser,item\n\n1,2,3,pv,1683504000000 \r\n", 2)},
    "orders": {"2023-05-08/n%1.log": ("7, create, , 1683504000000\n7, pay, x, 1683504000000\n", 2)},
    "users": {"export.csv": ("id,username,password\n5,Zoë,\n", 0)},
}
SECOND = {"behavior": {"late.log": ("x\n" * 3 + "5,6,7,,0", 1)}, "users": {"more/export.csv": ("6,é,p\n", 1)}}
LOGS = {"behavior": "behavior_log", "orders": "order_log", "users": "user_export"}


def _arrive(root, files):
    for log, texts in files.items():
        for name, (text, _) in texts.items():
            os.makedirs(os.path.dirname(f"{root}/{log}/{name}"), exist_ok=True)
            with open(f"{root}/{log}/{name}", "w", encoding="utf-8", newline="") as file:
                file.write(text)


def test_every_line_is_loaded_or_rejected_once(spark, tmp_path):
    database = f"logs_{uuid.uuid4().hex[:8]}"
    for folder in LOGS:
        os.makedirs(f"{tmp_path}/in/{folder}")
    for files in (FIRST, SECOND, {}):
        _arrive(f"{tmp_path}/in", files)
        define_ingest_tables(spark, database, f"{tmp_path}/tables")  # as each restart does
        query = ingest_logs_stream(
            spark, {log: f"{tmp_path}/in/{folder}" for folder, log in LOGS.items()}, database, f"{tmp_path}/checkpoint", 1, {"availableNow": True}
        )
        query.awaitTermination()
    expected = set()
    for files in (FIRST, SECOND):
        for folder, texts in files.items():
            for name, (text, loaded) in texts.items():
                lines = len(text.removesuffix("\n").split("\n"))
                expected.add((LOGS[folder], name, lines, loaded, lines - loaded))
    assert {tuple(r) for r in load_ledger(spark, database).collect()} == expected
    assert spark.table(f"{database}.behavior_log").count() == 3
    rejected = spark.table(f"{database}.rejected_lines").where("log = 'behavior_log'").select("file_name", "line_no", "line")
    name = "dt=2023-05-08/hr=01/a b+c.log"
    assert {tuple(r) for r in rejected.collect()} == {(name, 2, "user,item"), (name, 3, ""), *(("late.log", i, "x") for i in (1, 2, 3))}


def test_a_repeated_batch_replaces_itself(spark, tmp_path):
    database = f"logs_{uuid.uuid4().hex[:8]}"
    define_ingest_tables(spark, database, str(tmp_path))
    rows = [("order_log", "a", 0, "1, create, , 5"), ("order_log", "a", 0, "bad"), ("user_export", "b", 0, "1,x,y")]
    lines = spark.createDataFrame(rows, "log string, file_name string, block long, line string").coalesce(1)
    for batch in (0, 1, 1, 0):
        load_batch(lines, batch, database)
    assert {tuple(r) for r in load_ledger(spark, database).collect()} == {("order_log", "a", 4, 2, 2), ("user_export", "b", 2, 2, 0)}
    assert spark.table(f"{database}.order_log").count() == spark.table(f"{database}.rejected_lines").count() == 2


def test_a_batch_reads_its_lines_once(spark, tmp_path):
    database = f"logs_{uuid.uuid4().hex[:8]}"
    define_ingest_tables(spark, database, str(tmp_path))
    read = spark.sparkContext.accumulator(0)

    def counted(name):
        read.add(1)
        return name

    # Invented lines; both logs have a file of the same name.
    rows = [("behavior_log", "a.log", 0, "x"), ("order_log", "a.log", 0, "bad"), ("order_log", "a.log", 0, "1,pay,,5"), ("order_log", "a.log", 4, "")]
    lines = spark.createDataFrame(rows, "log string, file_name string, block long, line string").coalesce(1)
    # As in a stream, the batch is a fixed set of partitions that does not prune what it reads.
    batch = spark.createDataFrame(lines.withColumn("file_name", F.udf(counted)("file_name")).rdd, lines.schema)
    load_batch(batch, 0, database)
    assert read.value == len(rows)
    rejected = spark.table(f"{database}.rejected_lines").select("log", "line_no", "line")
    assert {tuple(r) for r in rejected.collect()} == {("behavior_log", 1, "x"), ("order_log", 1, "bad"), ("order_log", 3, "")}
    assert [r.line_no for r in spark.table(f"{database}.order_log").collect()] == [2]
