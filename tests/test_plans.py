"""Batch plans stay in the JVM and never funnel the whole input through one task."""

import os

import pytest

from tests.test_reference_sql import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF", "MapInArrow")


def _plan(spark, df) -> str:
    view = "plan_under_test"
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect()[0][0]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_and_no_single_task_stage(spark, data_root, name):
    plan = _plan(spark, QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]
    if "SinglePartition" in plan:
        # Only the final merge of an ordered limit may run in one task.
        assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan, plan


def test_decoders_read_only_needed_columns(spark, data_root):
    from eventlens.plans.behavior import behavior_events

    df = behavior_events(spark, os.path.join(data_root, "sf0.001"), columns=("item_id", "ts"))
    assert "ReadSchema: struct<line:string>" in _plan(spark, df)


def test_sliding_counts_read_only_the_line(spark, data_root):
    from eventlens.plans.behavior import sliding_item_counts

    assert "ReadSchema: struct<line:string>" in _plan(spark, sliding_item_counts(spark, os.path.join(data_root, "sf0.001")))
