"""Jobs that keep lasting stores going: topic changes, two stores at once, compaction, repair and rebuilding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.functions.relational import from_relational, wrap_int64
from txnflow.functions.xml import decode, decode_known_fields
from txnflow.operators.feed import feed_stores, message_outcomes
from txnflow.plans.ingest_jobs import ATOMIC_BATCH_INSERT_SQL, add_outbox, add_outbox_batches, backfill, backfilled_rows, topic_stream
from txnflow.plans.relational_jobs import relational_table
from txnflow.plans.store_checks import WRAPPED_AMOUNT_SQL, new_store_from_export
from txnflow.plans.tables import load
from txnflow.plans.topic_checks import DECODED_MESSAGES_SQL
from txnflow.schemas import ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import BASE_LOAD, KeyedTable, buckets_for
from txnflow.streaming.ingest import keyed_ingest, run_to_end


def replay_quarantined_messages(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Decode quarantined messages again, ignoring elements that producers have added, and store what is recovered.

    Returns what became of each message: ``added``, ``held`` (its id was stored already) or ``bad``.  Messages that
    are still bad make up the new quarantine table.
    """
    run = workspace.new_run_dir(spark, "replay")
    store, quarantine = backfill(spark, folder, run, root_tag)
    quarantined = spark.read.parquet(quarantine)
    message_outcomes(decode_known_fields(quarantined, root_tag), {"outcome": store}).write.parquet(f"{run}/replayed")
    replayed = spark.read.parquet(f"{run}/replayed")
    store.insert_if_absent(replayed.where("outcome = 'added'"), [F.col("partition"), F.col("offset")], load_id="replay")
    still_bad = replayed.where("outcome = 'bad'").select("partition", "offset")
    quarantined.join(still_bad, ["partition", "offset"], "left_semi").write.parquet(f"{run}/quarantine-after-replay")
    outcome = F.when(F.col("outcome") == "repeat", "held").otherwise(F.col("outcome")).alias("outcome")
    return replayed.select("partition", "offset", "transactionId", outcome)


def continue_keyed_ingest(spark: SparkSession, folder: str, cut: str = "2026-03-16T00:00:00Z", root_tag: str = ROOT_TAG) -> DataFrame:
    """One lasting store across a change of topic: the old topic's stream, a batch, then the new topic's stream.

    Messages sent before ``cut`` make up the old topic.  Each stream has its own checkpoint and knows nothing of the
    other.  Returns the store with ``source``, the load that added each row, or ``stored``.
    """
    run = workspace.new_run_dir(spark, "continue-keyed")
    store = new_store_from_export(spark, folder, f"{run}/store")
    old = F.col("timestamp") < F.lit(cut).cast("timestamp")
    run_to_end(keyed_ingest(spark, store, run, "first_stream", root_tag).start(topic_stream(spark, folder).where(old)))
    add_outbox(spark, folder, store, "batch")
    run_to_end(keyed_ingest(spark, store, run, "second_stream", root_tag).start(topic_stream(spark, folder).where(~old)))
    source = F.when(F.col("load_id") == BASE_LOAD, "stored").otherwise(F.substring_index("load_id", "-", 1))
    return store.read_with_load().select(*TRANSACTION_FIELDS, source.alias("source"))


def keyed_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store that outbox batches were added to; its rows afterwards."""
    store = add_outbox_batches(spark, folder, workspace.new_run_dir(spark, "compaction"))
    store.compact()
    return store.read()


def feed_both_stores(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Load the topic into the keyed store and the relational table together; what each did with every message.

    The relational table is a Parquet table in the relational layout, added to in place.
    """
    run = workspace.new_run_dir(spark, "feed-both")
    return feed_stores(load(spark, folder, "topic_messages"), new_store_from_export(spark, folder, f"{run}/store"), relational_table(spark, folder).store, f"{run}/feed", root_tag)


def rebuild_lost_keyed_store(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Rebuild a lost keyed store from the relational table and the topic.

    The relational table holds amounts cut to 64 bits.  Where a message agrees with its row but for that, the message's
    amount is taken.  Ids that only the topic has come from there.  ``source`` tells which one gave each row.
    """
    table = load(spark, folder, "relational_transactions")
    whole = F.when(F.col("tranKey").rlike(r"^[+-]?[0-9]+\z"), F.col("tranKey").try_cast("bigint")).cast("string")
    known = from_relational(table.withColumn("tranKey", whole)).select(F.struct(*TRANSACTION_FIELDS).alias("row"))
    good = decode(load(spark, folder, "topic_messages"), root_tag).where("ok")
    narrow = F.struct(*(wrap_int64(F.col(c)).cast("decimal(38,0)").alias(c) if c == "amount" else F.col(c) for c in TRANSACTION_FIELDS))
    sent = good.select("partition", "offset", narrow.alias("narrow"), F.struct(*TRANSACTION_FIELDS).alias("message"))
    # of an id's messages with the same narrow fields, the first stands for all, and a hot id is few rows
    sent = sent.groupBy("narrow").agg(F.min_by(F.struct("partition", "offset", "message"), F.struct("partition", "offset")).alias("first"))
    both = sent.join(known, F.col("narrow.transactionId").eqNullSafe(F.col("row.transactionId")), "full_outer")
    fits = F.col("first").isNotNull() & (F.col("row").isNull() | F.col("narrow").eqNullSafe(F.col("row")))
    ids = both.groupBy(F.coalesce("narrow.transactionId", "row.transactionId").alias("id"))
    best = ids.agg(F.min(F.when(fits, F.col("first"))).alias("first"), F.first("row", ignorenulls=True).alias("row"))
    best.select(F.coalesce("first.message", "row").alias("row"), F.col("first").isNotNull().alias("sent")).write.parquet(f"{(run := workspace.new_run_dir(spark, 'rebuild'))}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    store = KeyedTable.open(spark, f"{run}/store", buckets_for(rows.count()))
    for source, part in (("topic", rows.where("sent")), ("relational", rows.where("not sent"))):
        store.append_load(part.select("row.*"), source)
    return store.read_with_load().withColumnRenamed("load_id", "source")


def outbox_event_trace(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Follow every queued event over the topic into the keyed store.

    ``sent_at`` is null for events that were never sent.  ``held`` tells what the store has under the event's id once
    the topic is loaded: the ``same`` event, an ``other`` one that was first, or ``none``.
    """
    events = load(spark, folder, "outbox_events").groupBy(*TRANSACTION_FIELDS).agg(F.min("queued_at").alias("queued_at"))
    good = decode(load(spark, folder, "topic_messages"), root_tag, keep=("timestamp",)).where("ok")
    sent = good.groupBy(F.struct(*TRANSACTION_FIELDS).alias("_sent")).agg(F.min("timestamp").alias("sent_at"))
    stored = backfilled_rows(spark, folder, root_tag).select(F.struct(*TRANSACTION_FIELDS).alias("_stored"))
    event = F.struct(*TRANSACTION_FIELDS)
    rows = events.join(sent, event.eqNullSafe(F.col("_sent")), "left")
    rows = rows.join(stored, F.col("transactionId").eqNullSafe(F.col("_stored.transactionId")) & F.col("_stored").isNotNull(), "left")
    held = F.when(F.col("_stored").isNull(), "none").when(event.eqNullSafe(F.col("_stored")), "same").otherwise("other")
    return rows.select(*TRANSACTION_FIELDS, "queued_at", "sent_at", held.alias("held"))


# DuckDB statements that state what the jobs above return; used as test oracles.

_GOOD_SQL = f"(SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE ok)"
_F = 'transactionId, tranKey, "date", amount, "type", accountNumber'

KEYED_STORE_COMPACTION_SQL = ATOMIC_BATCH_INSERT_SQL

CONTINUE_KEYED_INGEST_SQL = f"""
SELECT {_F}, ['stored', 'first_stream', 'batch', 'second_stream'][turn + 1] AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY turn, a, b, transactionId NULLS FIRST, tranKey NULLS FIRST,
    "date" NULLS FIRST, amount NULLS FIRST, "type" NULLS FIRST, accountNumber NULLS FIRST) AS copy_no FROM (
    SELECT {_F}, 0 AS turn, 0 AS a, 0 AS b FROM keyed_transactions
    UNION ALL SELECT {_F}, CASE WHEN "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 1 ELSE 3 END, "partition", "offset" FROM {_GOOD_SQL}
    UNION ALL SELECT {_F}, 2, epoch_us(queued_at), batch_id FROM outbox_events))
WHERE copy_no = 1"""


def _outcome_sql(table: str, refused: str) -> str:
    """Each message with what an insert into a table does with it."""
    return f"""(SELECT "partition", "offset", CASE WHEN NOT ok THEN 'bad' WHEN {refused} THEN 'refused'
    WHEN EXISTS (SELECT 1 FROM {table} k WHERE k.transactionId IS NOT DISTINCT FROM m.transactionId) THEN 'held'
    WHEN row_number() OVER (PARTITION BY ok AND NOT ({refused}), transactionId ORDER BY "partition", "offset") = 1 THEN 'added'
    ELSE 'repeat' END AS outcome FROM ({DECODED_MESSAGES_SQL}) m)"""


FEED_BOTH_STORES_SQL = f"""
SELECT k."partition", k."offset", k.outcome AS keyed, r.outcome AS relational
FROM {_outcome_sql("keyed_transactions", "false")} k
JOIN {_outcome_sql("relational_transactions", "transactionId IS NULL OR amount IS NULL")} r USING ("partition", "offset")"""

REBUILD_LOST_KEYED_STORE_SQL = f"""
WITH known AS (
  SELECT transactionId, CASE WHEN regexp_full_match(tranKey, '[+-]?[0-9]+') THEN try_cast(tranKey AS BIGINT) END AS tranKey, tranDate AS "date",
    CAST(coalesce(amount, 0) AS DECIMAL(38,0)) AS amount, tranType AS "type", accountnumber AS accountNumber FROM relational_transactions),
sent AS (
  SELECT g.*, row_number() OVER (PARTITION BY g.transactionId ORDER BY "partition", "offset") AS copy_no FROM {_GOOD_SQL} g
  LEFT JOIN known k ON k.transactionId = g.transactionId
  WHERE k.transactionId IS NULL OR (g.tranKey IS NOT DISTINCT FROM k.tranKey AND g."date" IS NOT DISTINCT FROM k."date"
    AND {WRAPPED_AMOUNT_SQL.replace("(amount", "(g.amount")} IS NOT DISTINCT FROM k.amount
    AND g."type" IS NOT DISTINCT FROM k."type" AND g.accountNumber IS NOT DISTINCT FROM k.accountNumber))
SELECT {_F}, 'topic' AS source FROM sent WHERE copy_no = 1
UNION ALL
SELECT {_F}, 'relational' FROM known WHERE NOT EXISTS (SELECT 1 FROM sent WHERE sent.transactionId = known.transactionId)"""

_SAME_FIELDS_SQL = " AND ".join(f"e.{c} IS NOT DISTINCT FROM o.{c}" for c in _F.split(", "))
_STORE_SQL = f"""(SELECT {_F} FROM keyed_transactions UNION ALL SELECT {_F} FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY "partition", "offset") AS copy_no FROM {_GOOD_SQL} g
  WHERE NOT EXISTS (SELECT 1 FROM keyed_transactions k WHERE k.transactionId IS NOT DISTINCT FROM g.transactionId)) WHERE copy_no = 1)"""

OUTBOX_EVENT_TRACE_SQL = f"""
SELECT {_F}, queued_at, (SELECT min("timestamp") FROM {_GOOD_SQL} o WHERE {_SAME_FIELDS_SQL}) AS sent_at,
  CASE WHEN EXISTS (SELECT 1 FROM {_STORE_SQL} o WHERE {_SAME_FIELDS_SQL}) THEN 'same'
    WHEN EXISTS (SELECT 1 FROM {_STORE_SQL} o WHERE o.transactionId IS NOT DISTINCT FROM e.transactionId) THEN 'other' ELSE 'none' END AS held
FROM (SELECT {_F}, min(queued_at) AS queued_at FROM outbox_events GROUP BY ALL) e"""
