"""Outbox jobs: encode queued events, publish them to the topic, check what is pending.

Producers queue events in the outbox; publishing turns each into one XML message keyed by its
transaction id and appends them to the topic; it returns once all of them are written and visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.functions.xml import decode, encode, encode_column
from txnflow.plans.tables import load, table_path
from txnflow.plans.topic_checks import DECODED_MESSAGES_SQL
from txnflow.schemas import OUTBOX, ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import KeyedTable, buckets_for
from txnflow.sources.topic import file_source, next_offsets, publish, read_topic, read_topic_stream
from txnflow.streaming.ingest import keyed_ingest, run_to_end

#: Each micro-batch of a publishing stream has so many offsets to itself; offsets may skip numbers.
OFFSETS_PER_BATCH = 1 << 40
OUTBOX_COLUMNS = TRANSACTION_FIELDS + ["batch_id", "queued_at"]


def publish_order() -> list:
    """Offset order of published outbox messages: queued time, then batch, then content."""
    return [F.col("queued_at"), F.col("batch_id"), F.col("value")]


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "outbox_events")


def messages_of(events: DataFrame, root_tag: str = ROOT_TAG) -> DataFrame:
    """``key``/``value`` messages of events (UTF-8 bytes), keeping ``queued_at`` and ``batch_id``."""
    return events.select(
        F.col("transactionId").cast("binary").alias("key"),
        encode_column(root_tag).cast("binary").alias("value"),
        "queued_at",
        "batch_id",
    )


def encode_events(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """One XML message text per outbox row."""
    return encode(_outbox(spark, folder), root_tag)


def encode_decode_roundtrip(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Encode every outbox row, decode it back strictly and count rows whose fields differ."""
    original = _outbox(spark, folder).select(
        *[F.col(c).alias(f"_o_{c}") for c in TRANSACTION_FIELDS],
        *[F.col(c) for c in TRANSACTION_FIELDS],
    )
    encoded = original.select(*[f"_o_{c}" for c in TRANSACTION_FIELDS], encode_column(root_tag).alias("value"))
    decoded = decode(encoded, root_tag, keep=tuple(f"_o_{c}" for c in TRANSACTION_FIELDS))
    same = F.col("ok")
    for c in TRANSACTION_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return decoded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~same).alias("mismatches"),
    )


def topic_publish(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Publish every outbox row, in queued_at order, as a keyed XML message to a new topic."""
    topic = workspace.new_run_dir(spark, "publish") + "/topic"
    published = publish(messages_of(_outbox(spark, folder), root_tag), topic, publish_order())
    return published.select("key", "value", "topic")


def _published_ids(spark: SparkSession, folder: str, root_tag: str) -> DataFrame:
    topic = read_topic(spark, table_path(folder, "topic_messages"))
    good = decode(topic, root_tag).where(F.col("ok") & F.col("transactionId").isNotNull())
    return good.select(F.col("transactionId").alias("_pid")).distinct()


def pending_rows(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Outbox rows with an id that no good topic message carries (repeats kept)."""
    outbox = _outbox(spark, folder).where(F.col("transactionId").isNotNull())
    return outbox.join(_published_ids(spark, folder, root_tag), F.col("transactionId") == F.col("_pid"), "left_anti")


def pending_outbox_rows(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Outbox rows not yet published to the topic."""
    return pending_rows(spark, folder, root_tag).select("transactionId", "batch_id", "queued_at")


def publish_pending_outbox(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Publish pending outbox rows (identical rows once), continuing the topic's offsets."""
    existing = read_topic(spark, table_path(folder, "topic_messages"))
    pending = pending_rows(spark, folder, root_tag).dropDuplicates(OUTBOX_COLUMNS)
    topic = workspace.new_run_dir(spark, "publish-pending") + "/topic"
    published = publish(messages_of(pending, root_tag), topic, publish_order(), start=next_offsets(existing))
    return published.select("key", "value", "topic")


def outbox_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows written two or more times, identical in every column, with their count."""
    return (
        _outbox(spark, folder)
        .groupBy(*OUTBOX_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def publish_and_verify(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Publish the outbox, stream it into a new empty store, compare per-account counts."""
    run = workspace.new_run_dir(spark, "publish-verify")
    outbox = _outbox(spark, folder).where(F.col("transactionId").isNotNull())
    publish(messages_of(outbox, root_tag), f"{run}/topic", publish_order())
    store = KeyedTable.open(spark, f"{run}/store", buckets_for(outbox.count()))
    ingest = keyed_ingest(spark, store, run, root_tag=root_tag)
    run_to_end(ingest.start(read_topic_stream(spark, f"{run}/topic")))
    sent = outbox.groupBy(F.col("accountNumber").alias("_a")).agg(F.count_distinct("transactionId").alias("sent"))
    stored = store.read().groupBy(F.col("accountNumber").alias("_s")).agg(F.count(F.lit(1)).alias("stored"))
    return sent.join(stored, F.col("_a").eqNullSafe(F.col("_s")), "left").select(
        F.col("_a").alias("accountNumber"),
        "sent",
        F.coalesce(F.col("stored"), F.lit(0)).cast("bigint").alias("stored"),
        (F.col("sent") == F.coalesce(F.col("stored"), F.lit(0))).alias("ok"),
    )


def stream_outbox_to_topic(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Publish outbox rows to the topic continuously as they are queued, each exactly once.

    Every micro-batch is one part of the topic, named after the batch; a replayed batch finds
    its part published and sends nothing again.
    """
    run = workspace.new_run_dir(spark, "outbox-stream")
    src, options = file_source(spark, table_path(folder, "outbox_events"))
    events = spark.readStream.schema(OUTBOX).options(**options).parquet(src)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        messages, part = messages_of(batch, root_tag), f"batch-{batch_id:012d}"
        publish(messages, f"{run}/topic", publish_order(), part, start=batch_id * OFFSETS_PER_BATCH)

    query = (
        events.writeStream.option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(publish_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_topic(spark, f"{run}/topic").select("key", "value", "topic")


# ---------------------------------------------------------------------- oracle SQL
# DuckDB statements over the input tables (registered as views under their names) that state
# what the jobs above return; used as test oracles.

OUTBOX_DUPLICATE_ROWS_SQL = """
SELECT transactionId, tranKey, "date", amount, "type", accountNumber, batch_id, queued_at, count(*) AS copies
FROM outbox_events GROUP BY ALL HAVING count(*) > 1"""

PENDING_OUTBOX_ROWS_SQL = f"""
SELECT transactionId, batch_id, queued_at FROM outbox_events o
WHERE transactionId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DECODED_MESSAGES_SQL}) d WHERE d.ok AND d.transactionId = o.transactionId)"""

ENCODE_DECODE_ROUNDTRIP_SQL = "SELECT count(*) AS rows, CAST(0 AS BIGINT) AS mismatches FROM outbox_events"

PUBLISH_AND_VERIFY_SQL = """
SELECT s.accountNumber, s.sent, coalesce(t.stored, 0) AS stored, s.sent = coalesce(t.stored, 0) AS ok
FROM (SELECT accountNumber, count(DISTINCT transactionId) AS sent FROM outbox_events
      WHERE transactionId IS NOT NULL GROUP BY accountNumber) s
LEFT JOIN (SELECT accountNumber, count(*) AS stored FROM (
             SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY queued_at, batch_id) AS copy_no
             FROM outbox_events WHERE transactionId IS NOT NULL) WHERE copy_no = 1 GROUP BY accountNumber) t
  ON s.accountNumber IS NOT DISTINCT FROM t.accountNumber"""
