"""Ingest the topic into the stores with Structured Streaming.

``KeyedIngest`` is the main stream: topic -> strict decode -> first-write-wins insert.
Each micro-batch runs in ``foreachBatch`` and is idempotent: every side effect of batch ``n``
is published under a name derived from ``n`` in one atomic step, and a step already published
is skipped.  With the checkpoint on the writer, a restart resumes after the last committed
micro-batch and a batch cut short by a crash is redone without storing anything twice.

Side outputs, each one folder per micro-batch, written exactly once:

* ``quarantine``: bad messages with partition, offset, key, value, timestamp and a reason;
* ``dropped``: good messages not stored because their id was held before the batch
  (``stored``) or lost to an earlier copy (``repeat``).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow import workspace
from txnflow.functions.xml import decode
from txnflow.operators.parallelism import spread
from txnflow.schemas import QUARANTINE, ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import KeyedTable
from txnflow.workspace import write_once

QUARANTINE_ONLY = ("key", "value_text", "timestamp")
DECODE_KEEP = ("partition", "offset", *QUARANTINE_ONLY)


def decoded_messages(messages: DataFrame, root_tag: str = ROOT_TAG) -> DataFrame:
    """Envelope rows decoded in quarantine mode, keeping what a quarantine row needs.

    Only bad messages keep their key, text and time.  Jobs cache these rows, and the text of the good
    messages would be most of what a task holds and reads back.
    """
    decoded = decode(messages.withColumn("key", F.col("key").cast("string")), root_tag, keep=DECODE_KEEP)
    return decoded.withColumns({c: F.when(~F.col("ok"), F.col(c)) for c in QUARANTINE_ONLY})


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Bad messages in the quarantine layout."""
    return decoded.where(~F.col("ok")).select(
        "partition",
        "offset",
        "key",
        F.col("value_text").alias("value"),
        "timestamp",
        F.col("error").alias("reason"),
    )


def read_parts(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All published parts of a side-output folder."""
    workspace.mkdirs(spark, folder)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


@dataclass
class KeyedIngest:
    """Folders and names of one keyed ingest stream."""

    table: KeyedTable
    checkpoint: str
    quarantine: str
    dropped: str
    name: str = "ingest"
    root_tag: str = ROOT_TAG

    def batch_name(self, batch_id: int) -> str:
        """A name no other checkpoint uses: batch numbers start again with each new one."""
        return f"{self.name}-{self._run_id()}-{batch_id:012d}"

    def _run_id(self) -> str:
        """An id made once for the checkpoint and kept beside it."""
        spark, path = self.table.spark, f"{self.checkpoint}.id.json"
        if not workspace.exists(spark, path):
            workspace.write_json(spark, path, {"id": uuid.uuid4().hex[:12]})
        return workspace.read_json(spark, path)["id"]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Decode, quarantine, and insert the first copy of every new id of one micro-batch."""
        spark = batch.sparkSession
        name = self.batch_name(batch_id)
        if self.table.has_load(name):
            return
        decoded = decoded_messages(spread(batch), self.root_tag).persist()
        try:
            write_once(spark, quarantine_rows(decoded), self.quarantine, f"batch-{name}")
            good = decoded.where(F.col("ok"))
            order = [F.col("partition"), F.col("offset")]
            split = self.table.new_rows(good, order, extra=("partition", "offset"))
            new, held = split.new, split.held
            winners = new.select(
                F.col("partition").alias("_wp"), F.col("offset").alias("_wo")
            )
            dropped = (
                good.join(winners, (F.col("partition") == F.col("_wp")) & (F.col("offset") == F.col("_wo")), "left_anti")
                .join(held.withColumn("_held", F.lit(True)), good["transactionId"].eqNullSafe(held["transactionId"]), "left")
                .select(
                    "partition",
                    "offset",
                    good["transactionId"],
                    F.when(F.col("_held"), F.lit("stored")).otherwise(F.lit("repeat")).alias("cause"),
                )
            )
            write_once(spark, dropped, self.dropped, f"batch-{name}")
            self.table.append_load(new.select(*TRANSACTION_FIELDS), name, expected_rows=split.distinct_ids)
            split.release()
        finally:
            decoded.unpersist()

    def start(self, messages: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the ingest on a streaming envelope DataFrame; returns the running query."""
        writer = (
            messages.writeStream.queryName(f"{self.name}_{uuid.uuid4().hex[:8]}")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.process_batch)
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def quarantined(self) -> DataFrame:
        return read_parts(self.table.spark, self.quarantine, QUARANTINE)

    def dropped_messages(self) -> DataFrame:
        return read_parts(
            self.table.spark,
            self.dropped,
            "partition int, offset bigint, transactionId string, cause string",
        )


def keyed_ingest(spark: SparkSession, table: KeyedTable, run_dir: str, name: str = "ingest", root_tag: str = ROOT_TAG) -> KeyedIngest:
    """A keyed ingest stream whose checkpoint and side outputs live in ``run_dir``."""
    return KeyedIngest(
        table=table,
        checkpoint=f"{run_dir}/checkpoints/{name}",
        quarantine=f"{run_dir}/quarantine",
        dropped=f"{run_dir}/dropped",
        name=name,
        root_tag=root_tag,
    )


def stop_after(query: StreamingQuery, batches: int, poll_seconds: float = 0.05) -> None:
    """Stop a query once ``batches`` micro-batches with input have finished, or when it ends.

    The stop may interrupt the next micro-batch; the checkpoint lets a restart redo it.
    """
    while query.isActive:
        if len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0]) >= batches:
            break
        time.sleep(poll_seconds)
    query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
