"""Ingest jobs: the topic and the outbox into the keyed store, and into the relational table.

Every job starts from the folder's tables: a new keyed store is opened over
``keyed_transactions``, which it reads in place, and, where a stream is needed, the topic is read as a
stream from its earliest message.  Streams run with an available-now trigger, a checkpoint
per query on the writer, and return when every message is consumed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow import workspace
from txnflow.functions.relational import relational_violation, to_relational_columns
from txnflow.functions.xml import decode
from txnflow.operators.parallelism import spread
from txnflow.plans.tables import load, table_path
from txnflow.plans.topic_checks import DECODED_MESSAGES_SQL
from txnflow.plans.relational_jobs import Table, relational_table
from txnflow.plans.store_checks import new_store_from_export
from txnflow.schemas import ENVELOPE, LOOKUPS, ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import STORAGE, KeyedTable, first_copies
from txnflow.sources.strict_table import RejectedRows
from txnflow.sources.topic import cut_by_offset, file_source, read_topic_stream
from txnflow.streaming.foreach import JsonLinesWriter, start_foreach
from txnflow.streaming.ingest import (
    KeyedIngest,
    decoded_messages,
    keyed_ingest,
    quarantine_rows,
    run_to_end,
    stop_after,
)
from txnflow.streaming.running import latest_values, start_update_log

LOG = logging.getLogger(__name__)


def _restored_store(spark: SparkSession, folder: str, run: str) -> KeyedTable:
    return new_store_from_export(spark, folder, f"{run}/store")


def stream_into_store(spark: SparkSession, folder: str) -> KeyedIngest:
    """Stream the whole topic into a store over the stored transactions; returns the finished ingest."""
    run = workspace.new_run_dir(spark, "stream-keyed")
    ingest = keyed_ingest(spark, _restored_store(spark, folder, run), run)
    run_to_end(ingest.start(topic_stream(spark, folder)))
    return ingest


def topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest message."""
    return read_topic_stream(spark, table_path(folder, "topic_messages"), max_files_per_trigger)


def start_keyed_ingest(spark: SparkSession, folder: str, run: str) -> tuple[KeyedIngest, StreamingQuery]:
    """Start streaming the topic into a store over the stored transactions; returns the running query."""
    ingest = keyed_ingest(spark, _restored_store(spark, folder, run), run)
    return ingest, ingest.start(topic_stream(spark, folder))


def topic_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topic as a stream from the earliest offset into a table, each message once."""
    run = workspace.new_run_dir(spark, "topic-source")
    query = (
        topic_stream(spark, folder)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/messages")
    )
    run_to_end(query)
    return spark.read.schema(ENVELOPE).parquet(f"{run}/messages")


def stream_to_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every topic message into the keyed store; the store after the topic is consumed."""
    return stream_into_store(spark, folder).table.read()


def dropped_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages the keyed ingest did not store: id held before (stored) or taken (repeat)."""
    return stream_into_store(spark, folder).dropped_messages()


def streaming_quarantine(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Stream bad messages into a quarantine table (file sink: each message exactly once)."""
    run = workspace.new_run_dir(spark, "stream-quarantine")
    bad = quarantine_rows(decoded_messages(topic_stream(spark, folder), root_tag))
    query = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/quarantine")
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/quarantine")


def stream_decode_error_counts(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Running good/bad counts per partition, kept in streaming state across restarts."""
    run = workspace.new_run_dir(spark, "stream-counts")
    counts = (
        decode(topic_stream(spark, folder), root_tag)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("ok")).alias("good"),
            F.count_if(~F.col("ok")).alias("bad"),
        )
    )
    run_to_end(start_update_log(counts, f"{run}/log", f"{run}/checkpoint"))
    return latest_values(spark, f"{run}/log", ["partition"], ["messages", "good", "bad"])


def streaming_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per account of the rows the ingest stream adds to the keyed store.

    A second streaming query follows the store's committed loads (its base table is not among
    them) and keeps the counts in its state, so they survive a restart.
    """
    store = stream_into_store(spark, folder).table
    run = store.path.rsplit("/", 1)[0]
    added = (
        spark.readStream.schema(STORAGE)
        .option("basePath", store.path)
        .parquet(store.path)
        .groupBy("accountNumber")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    run_to_end(start_update_log(added, f"{run}/account_counts", f"{run}/checkpoints/account_counts"))
    return latest_values(spark, f"{run}/account_counts", ["accountNumber"], ["added"])


def run_with_stop(messages: DataFrame, run: str, start: Callable[[DataFrame], StreamingQuery], parts: int = 3) -> None:
    """Stream messages that arrive in ``parts``; the stream is cut short in the second and then restarted.

    ``start`` starts the stream over a topic; with one checkpoint for all starts, it goes on where it was.
    Each part holds the next offsets of every topic partition.
    """
    spark, topic = messages.sparkSession, f"{run}/topic"
    workspace.mkdirs(spark, topic)
    for number, part in enumerate(cut_by_offset(messages, f"{run}/arriving", parts)):
        if not workspace.rename(spark, part, f"{topic}/{number}"):
            raise RuntimeError(f"could not add {part} to {topic}")
        query = start(read_topic_stream(spark, topic))
        if number == 1:
            stop_after(query, 0)  # wherever it is, perhaps inside a micro-batch
        else:
            run_to_end(query)
    run_to_end(start(read_topic_stream(spark, topic)))  # there may have been no later part


def restart_keyed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the keyed ingest part-way, restart it from its checkpoint, run to the end.

    The store must equal one uninterrupted run.
    """
    run = workspace.new_run_dir(spark, "restart-keyed")
    ingest = keyed_ingest(spark, _restored_store(spark, folder, run), run)
    run_with_stop(load(spark, folder, "topic_messages"), run, ingest.start)
    return ingest.table.read()


def backfill(spark: SparkSession, folder: str, run: str, root_tag: str = ROOT_TAG) -> tuple[KeyedTable, str]:
    """Load the whole topic as one batch; returns the store and the folder of quarantined messages."""
    store, quarantine = _restored_store(spark, folder, run), f"{run}/quarantine"
    decoded = decoded_messages(load(spark, folder, "topic_messages"), root_tag).persist()
    try:
        quarantine_rows(decoded).write.parquet(quarantine)
        good = decoded.where(F.col("ok"))
        store.insert_if_absent(good, [F.col("partition"), F.col("offset")], load_id="backfill")
    finally:
        decoded.unpersist()
    return store, quarantine


def backfill_keyed_table(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Load the whole topic as one batch: quarantine bad messages, add first copies of new ids."""
    return backfill(spark, folder, workspace.new_run_dir(spark, "backfill"), root_tag)[0].read()


def topic_additions(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows a backfill of the topic would add to the store, computed without writing it.

    That is the first copy (lowest partition, offset) of every good message whose id is not stored; ids
    compare exactly and null-safely.  ``extra`` names envelope columns to keep.
    """
    good = decode(load(spark, folder, "topic_messages"), root_tag, keep=("partition", "offset", *extra)).where(F.col("ok"))
    first = first_copies(good, [F.col("partition"), F.col("offset")], extra)
    held = load(spark, folder, "keyed_transactions").select(F.col("transactionId").alias("_held"))
    return first.join(held, F.col("transactionId").eqNullSafe(F.col("_held")), "left_anti")


def backfilled_rows(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """The rows a backfill of the topic would leave in the store, computed without writing it."""
    return load(spark, folder, "keyed_transactions").unionByName(topic_additions(spark, folder, root_tag))


def account_count_check(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Per account on good messages: distinct ids sent, how many are stored under that account.

    "Stored" is judged against the table a backfill of the topic produces.
    """
    stored = backfilled_rows(spark, folder, root_tag).select(
        F.col("transactionId").alias("_sid"), F.col("accountNumber").alias("_sacct")
    )
    good = decode(load(spark, folder, "topic_messages"), root_tag).where(F.col("ok"))
    pairs = good.select("accountNumber", "transactionId").distinct()
    matched = pairs.join(
        stored,
        (F.col("transactionId") == F.col("_sid")) & F.col("accountNumber").eqNullSafe(F.col("_sacct")),
        "left",
    )
    return matched.groupBy("accountNumber").agg(
        F.count("transactionId").alias("sent"),
        F.count("_sid").alias("stored"),
    ).withColumn("ok", F.col("sent") == F.col("stored"))


def foreach_sink(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Stream good decoded rows to a recording foreach writer; the distinct rows it received."""
    run = workspace.new_run_dir(spark, "foreach")
    rows = decode(topic_stream(spark, folder), root_tag).where(F.col("ok")).select(
        "partition", "offset", *TRANSACTION_FIELDS
    )
    writers = spark.sparkContext.defaultParallelism
    run_to_end(start_foreach(rows, JsonLinesWriter(f"{run}/received"), f"{run}/checkpoint", parallelism=writers))
    received = spark.read.schema(
        "partition int, offset bigint, transactionId string, tranKey bigint, date string, "
        "amount string, type string, accountNumber string"
    ).json(f"{run}/received")
    return received.withColumn("amount", F.col("amount").cast("decimal(38,0)")).distinct()


# ---------------------------------------------------------------------- outbox into the store


def add_outbox(spark: SparkSession, folder: str, store: KeyedTable, load_id: str = "outbox") -> None:
    """Add outbox events (queued_at order, then batch_id) to a store where the id is new.

    The row's own fields break any remaining tie, so the kept copy never depends on layout.
    """
    order = [F.col("queued_at"), F.col("batch_id")] + [F.col(c) for c in TRANSACTION_FIELDS]
    store.insert_if_absent(load(spark, folder, "outbox_events"), order, load_id)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Add outbox events to the store where the id is new; the store afterwards."""
    store = _restored_store(spark, folder, workspace.new_run_dir(spark, "insert-if-absent"))
    add_outbox(spark, folder, store)
    return store.read()


def add_outbox_batches(spark: SparkSession, folder: str, run: str) -> KeyedTable:
    """Insert outbox batches in batch_id order into a store over the stored transactions; returns the store."""
    store = _restored_store(spark, folder, run)
    order = [F.col("queued_at")] + [F.col(c) for c in TRANSACTION_FIELDS]
    store.insert_loads(load(spark, folder, "outbox_events"), "batch_id", order)
    return store


def atomic_batch_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert outbox batches in batch_id order; no reader ever sees a part of one."""
    return add_outbox_batches(spark, folder, workspace.new_run_dir(spark, "atomic-batches")).read()


# ---------------------------------------------------------------------- relational stream


def _relational_batch(table: Table, writer: str, root_tag: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        if table.batch_done(writer, batch_id):
            return
        decoded = decode(spread(batch), root_tag).persist()
        try:
            rows = decoded.where(F.col("ok")).select(*TRANSACTION_FIELDS)
            check = decoded.agg(
                F.count_if(~F.col("ok")).alias("bad"),
                F.count_if(F.col("ok") & relational_violation("strict").isNotNull()).alias("invalid"),
                (F.count_if(F.col("ok") & F.col("transactionId").isNotNull())
                 - F.count_distinct(F.when(F.col("ok"), F.col("transactionId")))).alias("repeats"),
            ).first()
            if check["bad"] or check["invalid"] or check["repeats"]:
                raise RejectedRows(
                    f"micro-batch {batch_id} rejected: {check['bad']} bad messages, "
                    f"{check['invalid']} invalid rows, {check['repeats']} repeated ids"
                )
            table.insert(rows.select(*to_relational_columns("strict")).drop("ok"), marker=(writer, batch_id))
        finally:
            decoded.unpersist()

    return process


def restart_relational_ingest(messages: DataFrame, table: Table, run: str, root_tag: str = ROOT_TAG) -> None:
    """Run the strict relational stream over messages, stop it part-way, restart it to the end.

    All starts share the checkpoint and the writer name, so a later one goes on after the last committed
    micro-batch, and a batch whose insert was committed before the stop is not inserted twice.
    """
    writer = run.rsplit("/", 1)[-1]
    run_with_stop(messages, run, lambda topic: start_relational_ingest(topic, table, f"{run}/checkpoint", writer, root_tag))


def start_relational_ingest(messages: DataFrame, table: Table, checkpoint: str, writer: str, root_tag: str = ROOT_TAG, available_now: bool = True) -> StreamingQuery:
    """Stream messages into the relational table, one all-or-nothing insert per micro-batch.

    A micro-batch with a bad message, a null id or amount, an amount beyond 64 bits, an id twice
    or an id already in the table stops the query with an error and inserts nothing.
    """
    stream = (
        messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_relational_batch(table, writer, root_tag))
    )
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def stream_to_relational_table(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Stream the topic into the relational table with strict inserts; the rows after it stops."""
    run = workspace.new_run_dir(spark, "stream-relational")
    table = relational_table(spark, folder)
    query = start_relational_ingest(topic_stream(spark, folder), table, f"{run}/checkpoint", writer=run.rsplit("/", 1)[-1], root_tag=root_tag)
    try:
        run_to_end(query)
    except StreamingQueryException as err:  # the stream stops at the first rejected micro-batch
        if RejectedRows.__name__ not in str(err):
            raise
        LOG.warning("relational stream stopped: %s", str(err).splitlines()[0][:300])
    return table.read()


# ---------------------------------------------------------------------- lookups as a stream


def streaming_lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer lookup requests arriving on a stream with their account's stored row count.

    The per-account counts (one row per account) are computed once and kept for the life of
    the query; each micro-batch of requests joins them without re-reading the store.
    """
    run = workspace.new_run_dir(spark, "stream-lookups")
    counts = (
        load(spark, folder, "keyed_transactions")
        .where(F.col("accountNumber").isNotNull() & (F.col("accountNumber") != ""))
        .groupBy(F.col("accountNumber").alias("_acct"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .persist()
    )
    src, options = file_source(spark, table_path(folder, "account_lookups"))
    requests = spark.readStream.schema(LOOKUPS).options(**options).parquet(src)
    answers = requests.join(counts, F.col("accountNumber") == F.col("_acct"), "left").select(
        "request_id", "accountNumber", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    query = (
        answers.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/answers")
    )
    try:
        run_to_end(query)
    finally:
        counts.unpersist()
    return spark.read.parquet(f"{run}/answers")


# ---------------------------------------------------------------------- oracle SQL
# DuckDB statements over the input tables (registered as views under their names) that state
# what the jobs above return; used as test oracles.  ``DECODED_MESSAGES_SQL`` decodes the topic
# with regular expressions, independently of the jobs' XML parser.

_GOOD_SQL = f"(SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE ok)"
_F = 'transactionId, tranKey, "date", amount, "type", accountNumber'

# Good messages ranked among the copies of their id by (partition, offset); whether the id was
# stored before the topic was read.
_RANKED_SQL = f"""(SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY "partition", "offset") AS copy_no,
  EXISTS (SELECT 1 FROM keyed_transactions k WHERE k.transactionId IS NOT DISTINCT FROM g.transactionId) AS held
  FROM {_GOOD_SQL} g)"""

_NEW_ROWS_SQL = f"SELECT {_F} FROM {_RANKED_SQL} WHERE copy_no = 1 AND NOT held"

STREAM_TO_KEYED_TABLE_SQL = f"SELECT * FROM keyed_transactions UNION ALL {_NEW_ROWS_SQL}"
BACKFILL_KEYED_TABLE_SQL = STREAM_TO_KEYED_TABLE_SQL
RESTART_KEYED_STREAM_SQL = STREAM_TO_KEYED_TABLE_SQL

DROPPED_DUPLICATES_SQL = f"""
SELECT "partition", "offset", transactionId, CASE WHEN held THEN 'stored' ELSE 'repeat' END AS cause
FROM {_RANKED_SQL} WHERE held OR copy_no > 1"""

STREAMING_ACCOUNT_COUNTS_SQL = f"SELECT accountNumber, count(*) AS added FROM ({_NEW_ROWS_SQL}) GROUP BY accountNumber"

ACCOUNT_COUNT_CHECK_SQL = f"""
SELECT p.accountNumber, count(p.transactionId) AS sent, count(s.transactionId) AS stored,
  count(p.transactionId) = count(s.transactionId) AS ok
FROM (SELECT DISTINCT accountNumber, transactionId FROM {_GOOD_SQL}) p
LEFT JOIN ({STREAM_TO_KEYED_TABLE_SQL}) s
  ON p.transactionId = s.transactionId AND p.accountNumber IS NOT DISTINCT FROM s.accountNumber
GROUP BY p.accountNumber"""

FOREACH_SINK_SQL = f'SELECT "partition", "offset", {_F} FROM {_GOOD_SQL}'

STREAM_DECODE_ERROR_COUNTS_SQL = f"""
SELECT "partition", count(*) AS messages, count_if(ok) AS good, count_if(NOT ok) AS bad
FROM ({DECODED_MESSAGES_SQL}) GROUP BY "partition" """


def _first_outbox_sql(order: str) -> str:
    return f"""
SELECT * FROM keyed_transactions
UNION ALL
SELECT {_F} FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY {order}) AS copy_no FROM outbox_events o
  WHERE NOT EXISTS (SELECT 1 FROM keyed_transactions k WHERE k.transactionId IS NOT DISTINCT FROM o.transactionId))
WHERE copy_no = 1"""


_TIE_BREAK = ", ".join(f"{c} NULLS FIRST" for c in ['transactionId', 'tranKey', '"date"', 'amount', '"type"', 'accountNumber'])
INSERT_IF_ABSENT_SQL = _first_outbox_sql(f"queued_at, batch_id, {_TIE_BREAK}")
ATOMIC_BATCH_INSERT_SQL = _first_outbox_sql(f"batch_id, queued_at, {_TIE_BREAK}")

STREAM_TO_RELATIONAL_TABLE_SQL = "SELECT * FROM relational_transactions"
