"""File-backed topic: offsets per partition, parts, and the partition summary."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from txnflow.sources.topic import cut_by_offset, message_partition, publish, read_topic


def test_publish_orders_offsets_per_partition_and_continues(spark):
    topic = tempfile.mkdtemp(prefix="topic-test-") + "/topic"
    first = publish(spark.createDataFrame([(f"k{i}", f"v{i}", i) for i in range(20)], "key string, value string, n int"), topic, [F.col("n")], partitions=3)
    second = publish(spark.createDataFrame([(f"k{i}", f"w{i}", i) for i in range(20)], "key string, value string, n int"), topic, [F.col("n")], partitions=3)
    for published in (first, second):
        by_part: dict[int, list[tuple[int, int]]] = {}
        for r in published.collect():
            by_part.setdefault(r["partition"], []).append((r["offset"], int(r["value"].decode()[1:])))
        for pairs in by_part.values():
            offsets = [o for o, _ in sorted(pairs)]
            assert len(set(offsets)) == len(offsets)
            assert [n for _, n in sorted(pairs)] == sorted(n for _, n in pairs)  # offsets follow the order
    top = {r["partition"]: r["offset"] for r in first.groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    low = {r["partition"]: r["offset"] for r in second.groupBy("partition").agg(F.min("offset").alias("offset")).collect()}
    assert all(low[p] > top[p] for p in low if p in top)  # a later publish continues after the earlier one
    # a key always lands in the same partition
    assert {(r["key"], r["partition"]) for r in first.collect()} == {(r["key"], r["partition"]) for r in second.collect()}
    assert read_topic(spark, topic).count() == 40
    named = publish(spark.createDataFrame([("a", "b")], "key string, value string"), topic, part="batch-1")
    again = publish(spark.createDataFrame([("a", "b")], "key string, value string"), topic, part="batch-1")
    assert named.count() == again.count() == 1 and read_topic(spark, topic).count() == 41


def test_a_busy_partition_is_written_by_several_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # keeps the tasks of a large publish on few rows
    try:
        topic = tempfile.mkdtemp(prefix="topic-test-") + "/topic"
        rows = spark.range(1000).select(F.lit("hot").alias("key"), F.col("id").cast("string").alias("value"), "id")
        publish(rows, topic, [F.col("id")], partitions=3)
        publish(rows, topic, [F.col("id")], partitions=3)
    finally:
        spark.conf.set(coalesce, before)
    kept = read_topic(spark, topic).withColumn("file", F.input_file_name()).orderBy("offset").collect()
    assert [r["offset"] for r in kept] == list(range(2000))
    assert [int(r["value"].decode()) for r in kept] == [*range(1000)] * 2
    assert len({r["file"] for r in kept}) > 4


def test_messages_without_a_key_spread_over_the_partitions(spark):
    rows = spark.range(200).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").alias("value"))
    counts = rows.groupBy(message_partition(F.col("key"), F.col("value"), 4).alias("p")).count().collect()
    assert len(counts) == 4 and max(r["count"] for r in counts) < 100


def test_a_topic_is_cut_into_ranges_of_its_offsets(spark):
    topic = tempfile.mkdtemp(prefix="topic-test-")
    rows = spark.range(100).select(F.col("id").cast("string").alias("key"), F.col("id").cast("string").alias("value"))
    whole = publish(rows, f"{topic}/topic", partitions=3)
    parts = [read_topic(spark, part).collect() for part in cut_by_offset(whole, f"{topic}/parts", 4)]
    assert len(parts) == 4
    assert sorted(row for part in parts for row in part) == sorted(whole.collect())
    for p in range(3):
        ranges = [[r["offset"] for r in part if r["partition"] == p] for part in parts]
        assert all(max(a) < min(b) for a, b in zip(ranges, ranges[1:]))
