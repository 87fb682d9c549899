"""Running aggregates kept by Structured Streaming and logged so that restarts are safe.

A stateful ``groupBy`` runs in update mode: each micro-batch emits only the groups it
changed, and the aggregation state lives in the query's checkpoint, so it survives a restart.
Each epoch's updates are appended to a log folder exactly once (one folder per epoch,
published by rename).  The current value of every group is its row of the latest epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.streaming.ingest import write_once


def start_update_log(aggregated: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending each epoch's changed rows to ``log_dir``."""

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        write_once(batch.sparkSession, batch.withColumn("_epoch", F.lit(epoch).cast("bigint")), log_dir, f"epoch={epoch:012d}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .queryName(f"running_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_values(spark: SparkSession, log_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest epoch that updated it."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
