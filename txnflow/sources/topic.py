"""The message topic: read from the earliest offset, publish keyed XML messages.

Two back ends share the Kafka envelope schema (``key, value, topic, partition, offset,
timestamp, timestampType``):

* a Kafka broker, through Spark's ``kafka`` source and sink (needs the Kafka connector jar);
* a folder of Parquet files with the envelope columns.  Publishing appends files, which appear
  together, so a streaming reader sees all of a publish or nothing.  Within each topic partition
  offsets grow with arrival.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.schemas import ENVELOPE, TOPIC_NAME

DEFAULT_PARTITIONS = 8


def file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options that make a file source read exactly ``path`` (a file or a folder)."""
    if workspace.is_file(spark, path):
        folder, name = os.path.split(path)
        return folder, {"pathGlobFilter": name, "recursiveFileLookup": "false"}
    return path, {}


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed topic (file or folder of segments) as a batch, with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed topic as a stream from the earliest message, with the fixed envelope schema."""
    folder, options = file_source(spark, path)
    options = {"recursiveFileLookup": "true", **options}
    reader = spark.readStream.schema(ENVELOPE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC_NAME, **options: str) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC_NAME) -> None:
    """Send ``key``/``value`` rows to Kafka; returns once every send is acknowledged."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def message_partition(key: Column, value: Column, partitions: int) -> Column:
    """Topic partition of a message: a hash of its key, or of its value when the key is null."""
    return F.pmod(F.when(key.isNull(), F.hash(value)).otherwise(F.hash(key)), F.lit(partitions)).cast("int")


def to_envelope(messages: DataFrame, topic: str, partitions: int, order: list[Column], start: DataFrame | int) -> DataFrame:
    """Envelope rows for ``key``/``value`` messages: partition, offsets, time.

    Inside each partition offsets grow by one in ``order``.  They begin at ``start``: a number for all
    partitions, or ``partition, next_offset`` rows, at most one per partition.  The rows are range-partitioned
    on (partition, order) and sorted inside each task; a checkpoint keeps that layout, so a task
    that is run again numbers the same rows.  Tasks then count on from each other, and none
    holds a whole topic partition.
    """
    workspace.checkpoint_root(messages.sparkSession)
    with_part = messages.withColumn("partition", message_partition(F.col("key"), F.col("value"), partitions))
    ranged = with_part.repartitionByRange(F.col("partition"), *order).sortWithinPartitions(F.col("partition"), *order)
    # The task's number in the upper bits, the row's place in the task in the lower 33.
    placed = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint().withColumn("_task", F.shiftright("_place", 33))
    # One row per task and partition it meets: at most as many as tasks and partitions together.
    runs = placed.groupBy("partition", "_task").agg(F.min("_place").alias("_head"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = placed.join(F.broadcast(runs), ["partition", "_task"])
    if isinstance(start, int):
        base = F.lit(start)
    else:
        numbered = numbered.join(F.broadcast(start), "partition", "left")
        base = F.coalesce(F.col("next_offset"), F.lit(0))
    return numbered.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        (base + F.col("_before") + F.col("_place") - F.col("_head")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offsets(topic: DataFrame) -> DataFrame:
    """``partition, next_offset``: one past the highest offset of each partition of a topic's rows."""
    return topic.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def publish(
    messages: DataFrame,
    path: str,
    order: list[Column] | None = None,
    part: str | None = None,
    start: DataFrame | int | None = None,
    topic: str = TOPIC_NAME,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Append ``key``/``value`` messages to the topic folder ``path``; returns the published envelope rows.

    The call returns once the messages are written and visible, which acknowledges them all.  ``order``
    sets the offset order inside a partition.  Offsets begin at ``start`` (see ``to_envelope``), or
    after the folder's own, which takes a scan of its offsets.  A named ``part`` is published at most
    once, so a publish that is tried again sends nothing twice.
    """
    spark, part = messages.sparkSession, part or uuid.uuid4().hex
    if not workspace.exists(spark, f"{path}/{part}"):
        if start is None:
            workspace.mkdirs(spark, path)
            start = next_offsets(read_topic(spark, path))
        workspace.write_once(spark, to_envelope(messages, topic, partitions, order or [F.col("value")], start), path, part)
    return read_topic(spark, f"{path}/{part}")


def cut_by_offset(messages: DataFrame, folder: str, parts: int) -> list[str]:
    """Write envelope rows to ``folder`` in ``parts`` folders, each a range of every partition's offsets.

    All are written in one pass.  Returns the folders, lowest offsets first.
    """
    # One row per partition, so the broadcast is bounded by the partition count.
    bounds = messages.groupBy("partition").agg(F.min("offset").alias("_low"), (F.max("offset") + 1).alias("_high"))
    share = (F.col("offset") - F.col("_low")) / (F.col("_high") - F.col("_low"))
    part = F.least(F.floor(share * parts), F.lit(parts - 1)).cast("int")
    placed = messages.join(F.broadcast(bounds), "partition").select(*ENVELOPE.fieldNames(), part.alias("part"))
    placed.write.partitionBy("part").parquet(folder)
    found = workspace.list_dirs(messages.sparkSession, folder)
    return [f"{folder}/part={n}" for n in range(parts) if f"part={n}" in found]
