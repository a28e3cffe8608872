"""Named tables in a chosen database, and rows printed by the tasks that hold them."""

import os
import subprocess
import sys
import uuid

import pytest

from eventlens.streaming.tables import define_table, replace_partition, use_database

PRINTING = """
from pyspark.sql import SparkSession
from eventlens.sinks.files import print_rows
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.createDataFrame([("order 1",), ("ordér 2",)], "report string")
print_rows(rows, "report", "late")
print_rows(rows, "report")
"""


@pytest.fixture
def database(spark):
    before = spark.catalog.currentDatabase()
    yield f"shop_{uuid.uuid4().hex[:8]}"
    spark.catalog.setCurrentDatabase(before)


def test_a_redefined_table_keeps_its_files(spark, database, tmp_path):
    for _ in range(2):  # the second time as a restarted job
        use_database(spark, database)
        assert spark.catalog.currentDatabase() == database
        define_table(spark, "counts", "n long, batch long", str(tmp_path), ("batch",))
        replace_partition(spark.range(3), "counts", "batch = 1")
        assert spark.table(f"{database}.counts").count() == 3
    define_table(spark, "counts", "n long, batch long", str(tmp_path), ("batch",))
    assert {tuple(r) for r in spark.table("counts").collect()} == {(0, 1), (1, 1), (2, 1)}


def test_a_managed_table_is_never_dropped(spark, database, tmp_path):
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/warehouse'")
    spark.range(2).write.saveAsTable(f"{database}.kept")
    with pytest.raises(ValueError):
        define_table(spark, f"{database}.kept", "id long", f"{tmp_path}/other")
    assert spark.table(f"{database}.kept").count() == 2


def test_rows_are_printed_with_and_without_a_label():
    done = subprocess.run([sys.executable, "-c", PRINTING], capture_output=True, text=True, timeout=120, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    printed = (done.stdout + done.stderr).splitlines()
    assert done.returncode == 0, done.stderr[-2000:]
    assert [line for line in printed if line.startswith(("late> ", "order", "ordér"))] == ["late> order 1", "late> ordér 2", "order 1", "ordér 2"]
