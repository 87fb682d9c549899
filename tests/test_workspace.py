"""Where jobs write: the session's shared checkpoint folder, one new folder per run."""

from __future__ import annotations

import os

from txnflow import workspace
from txnflow.streaming.ingest import read_parts, write_once


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = workspace.checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a = workspace.new_run_dir(spark, "job")
    b = workspace.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert workspace.exists(spark, a) and workspace.list_dirs(spark, a) == []


def test_a_part_is_published_once(spark):
    folder = workspace.new_run_dir(spark, "parts")
    write_once(spark, spark.createDataFrame([(1,)], "n int"), folder, "batch-1")
    write_once(spark, spark.createDataFrame([(2,), (3,)], "n int"), folder, "batch-1")
    assert [r["n"] for r in read_parts(spark, folder, "n int").collect()] == [1]
    assert "batch-1" in workspace.list_dirs(spark, folder)


def test_json_round_trip(spark):
    folder = workspace.new_run_dir(spark, "meta")
    workspace.write_json(spark, os.path.join(folder, "m.json"), {"buckets": 8, "key": "transactionId"})
    assert workspace.read_json(spark, os.path.join(folder, "m.json")) == {"buckets": 8, "key": "transactionId"}
