"""Streaming ingest: batch cuts, replays, a crash inside a micro-batch, and strict relational loads."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from txnflow.schemas import ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import KeyedTable
from txnflow.sources.strict_table import StrictTable
from txnflow.sources.topic import publish, read_topic_stream
from txnflow.streaming.ingest import KeyedIngest, keyed_ingest, run_to_end
from txnflow.plans.ingest_jobs import start_relational_ingest

R = ROOT_TAG


def _xml(i, acct="0001", amount=None, tid=None):
    tid = f"id-{i}" if tid is None else tid
    return f"<{R}><transactionId>{tid}</transactionId><tranKey>{i}</tranKey><amount>{amount if amount is not None else i}</amount><accountNumber>{acct}</accountNumber></{R}>"


# Made-up messages for the test: three parts with redeliveries, a changed copy and bad rows.
PARTS = [
    [("id-1", _xml(1)), ("id-2", _xml(2)), ("id-1", _xml(1, amount=99)), (None, "not xml")],
    [("id-3", _xml(3)), ("id-2", _xml(2, acct="0002")), ("id-4", _xml(4)), ("x", f"<{R}><amount>1.5</amount></{R}>")],
    [("id-5", _xml(5)), ("id-3", _xml(3)), ("id-6", _xml(6)), ("id-0", _xml(0))],
]


def _new_topic():
    return tempfile.mkdtemp(prefix="topic-test-") + "/topic"


def _topic(spark):
    topic = _new_topic()
    for seg in PARTS:
        msgs = spark.createDataFrame([(k, v, n) for n, (k, v) in enumerate(seg)], "key string, value string, n int")
        publish(msgs, topic, [F.col("n")], partitions=2)
    return topic


def _seeded_store(spark):
    store = KeyedTable.open(spark, tempfile.mkdtemp(prefix="store-test-") + "/store", 8)
    seed = spark.createDataFrame([("id-0", 0, None, None, "seed", "0000")], "transactionId string, tranKey bigint, date string, amount decimal(38,0), type string, accountNumber string")
    store.append_load(seed, "seed")
    return store


def _table(store):
    return sorted((tuple(r) for r in store.read().collect()), key=repr)


def _run(spark, topic, per_trigger=None):
    store = _seeded_store(spark)
    ingest = keyed_ingest(spark, store, tempfile.mkdtemp(prefix="run-test-"))
    run_to_end(ingest.start(read_topic_stream(spark, topic, per_trigger)))
    return ingest


def test_stream_keeps_first_copies_and_quarantines_bad_messages(spark):
    topic = _topic(spark)
    ingest = _run(spark, topic)
    rows = {r["transactionId"]: r for r in ingest.table.read().collect()}
    assert set(rows) == {"id-0", "id-1", "id-2", "id-3", "id-4", "id-5", "id-6"}
    assert rows["id-0"]["type"] == "seed"  # stored rows never change
    assert rows["id-1"]["amount"] == 1  # the first copy wins over a later changed one
    assert rows["id-2"]["accountNumber"] == "0001"
    assert ingest.quarantined().count() == 2
    dropped = {(r["transactionId"], r["cause"]) for r in ingest.dropped_messages().collect()}
    assert dropped == {("id-1", "repeat"), ("id-2", "repeat"), ("id-3", "repeat"), ("id-0", "stored")}


def test_any_cut_into_micro_batches_and_a_replay_change_nothing(spark):
    topic = _topic(spark)
    one = _run(spark, topic)
    per_file = _run(spark, topic, per_trigger=1)
    assert _table(one.table) == _table(per_file.table)
    replay = keyed_ingest(spark, one.table, tempfile.mkdtemp(prefix="run-test-"), name="replay")
    run_to_end(replay.start(read_topic_stream(spark, topic)))
    assert _table(one.table) == _table(per_file.table)


class _CrashOnce(KeyedIngest):
    """Fails inside micro-batch 1 after its quarantine part is written, the first time only."""

    crashed = False

    def process_batch(self, batch, batch_id):
        if batch_id == 1 and not _CrashOnce.crashed:
            _CrashOnce.crashed = True
            from txnflow.streaming.ingest import decoded_messages, quarantine_rows, write_once

            write_once(batch.sparkSession, quarantine_rows(decoded_messages(batch)), self.quarantine, f"batch-{self.batch_name(batch_id)}")
            raise RuntimeError("executor lost")
        super().process_batch(batch, batch_id)


def test_restart_after_a_crash_inside_a_batch_equals_one_run(spark):
    topic = _topic(spark)
    uninterrupted = _run(spark, topic, per_trigger=1)
    store = _seeded_store(spark)
    run = tempfile.mkdtemp(prefix="run-test-")
    base = keyed_ingest(spark, store, run)
    crashing = _CrashOnce(**base.__dict__)
    with pytest.raises(Exception):
        run_to_end(crashing.start(read_topic_stream(spark, topic, 1)))
    run_to_end(base.start(read_topic_stream(spark, topic, 1)))
    assert _table(store) == _table(uninterrupted.table)
    quarantined = [(r["partition"], r["offset"]) for r in base.quarantined().collect()]
    assert len(quarantined) == len(set(quarantined)) == 2


def _relational(spark):
    return StrictTable(spark, tempfile.mkdtemp(prefix="table-test-") + "/table")


def test_relational_stream_is_exactly_once_across_restarts(spark):
    clean = _new_topic()
    for seg in ([1, 2], [3, 4], [5]):
        msgs = spark.createDataFrame([(f"id-{i}", _xml(i)) for i in seg], "key string, value string")
        publish(msgs, clean, partitions=2)
    table = _relational(spark)
    ckpt = tempfile.mkdtemp(prefix="ckpt-test-")
    run_to_end(start_relational_ingest(read_topic_stream(spark, clean, 1), table, ckpt, writer="w"))
    run_to_end(start_relational_ingest(read_topic_stream(spark, clean, 1), table, ckpt, writer="w"))
    rows = table.read().collect()
    assert sorted(r["transactionId"] for r in rows) == [f"id-{i}" for i in range(1, 6)]
    assert {r["tranKey"] for r in rows} == {"1", "2", "3", "4", "5"}


def test_relational_stream_stops_at_a_duplicate_and_keeps_earlier_batches(spark):
    topic = _new_topic()
    publish(spark.createDataFrame([("id-1", _xml(1)), ("id-2", _xml(2))], "key string, value string"), topic, partitions=2)
    publish(spark.createDataFrame([("id-3", _xml(3)), ("id-1", _xml(1, amount=7))], "key string, value string"), topic, partitions=2)
    table = _relational(spark)
    with pytest.raises(Exception):
        run_to_end(start_relational_ingest(read_topic_stream(spark, topic, 1), table, tempfile.mkdtemp(), writer="w"))
    assert sorted(r["transactionId"] for r in table.read().collect()) == ["id-1", "id-2"]


def test_decoded_fields_reach_the_store_unchanged(spark):
    topic = _new_topic()
    text = f"<{R}><transactionId> sp </transactionId><date>2026-02-30</date><type>A &amp; B\t</type><accountNumber>007</accountNumber></{R}>"
    publish(spark.createDataFrame([(None, text)], "key string, value string"), topic, partitions=2)
    ingest = _run(spark, topic)
    row = ingest.table.read().where(F.col("type").isNotNull() & (F.col("type") != "seed")).first()
    assert [row[f] for f in TRANSACTION_FIELDS] == [" sp ", None, "2026-02-30", None, "A & B\t", "007"]


def test_two_topics_and_a_batch_load_share_one_store(spark):
    store = _seeded_store(spark)
    ids = lambda: sorted(r["transactionId"] for r in store.read().collect() if (r["transactionId"] or "").startswith("new-"))
    for own in (["new-a", "new-b"], ["new-c", "new-d", "new-a"]):
        topic = _new_topic()
        publish(spark.createDataFrame([(i, _xml(1).replace("id-1", i)) for i in own], "key string, value string"), topic, partitions=2)
        ingest = keyed_ingest(spark, store, tempfile.mkdtemp(prefix="run-test-"))
        run_to_end(ingest.start(read_topic_stream(spark, topic)))
        if "new-b" in own:
            row = store.read().limit(1).withColumn("transactionId", F.lit("new-d"))
            store.append_load(row, "by-hand")
    assert ids() == ["new-a", "new-b", "new-c", "new-d"]


class _CrashAfterPublish(KeyedIngest):
    """Fails right after micro-batch 1's load is published, before the batch is committed."""

    crashed = False

    def process_batch(self, batch, batch_id):
        super().process_batch(batch, batch_id)
        if batch_id == 1 and not _CrashAfterPublish.crashed:
            _CrashAfterPublish.crashed = True
            raise RuntimeError("driver lost after the write")


def test_a_replayed_batch_whose_load_was_published_changes_nothing(spark):
    topic = _topic(spark)
    uninterrupted = _run(spark, topic, per_trigger=1)
    store = _seeded_store(spark)
    base = keyed_ingest(spark, store, tempfile.mkdtemp(prefix="run-test-"))
    crashing = _CrashAfterPublish(**base.__dict__)
    with pytest.raises(Exception):
        run_to_end(crashing.start(read_topic_stream(spark, topic, 1)))
    assert store.has_load(base.batch_name(1))
    run_to_end(base.start(read_topic_stream(spark, topic, 1)))
    assert _table(store) == _table(uninterrupted.table)
    dropped = [(r["partition"], r["offset"]) for r in base.dropped_messages().collect()]
    assert len(dropped) == len(set(dropped))


def test_relational_batch_committed_before_a_crash_is_not_inserted_again(spark):
    from txnflow.plans import ingest_jobs

    clean = _new_topic()
    for seg in ([1, 2], [3, 4]):
        publish(spark.createDataFrame([(f"id-{i}", _xml(i)) for i in seg], "key string, value string"), clean, partitions=2)
    table = _relational(spark)
    ckpt = tempfile.mkdtemp(prefix="ckpt-test-")
    inner = ingest_jobs._relational_batch(table, "w", R)
    state = {"crashed": False}

    def crash_after_commit(batch, batch_id):
        inner(batch, batch_id)
        if batch_id == 0 and not state["crashed"]:
            state["crashed"] = True
            raise RuntimeError("driver lost after the insert committed")

    query = (
        read_topic_stream(spark, clean, 1)
        .writeStream.option("checkpointLocation", ckpt)
        .foreachBatch(crash_after_commit)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        run_to_end(query)
    assert table.batch_done("w", 0)
    run_to_end(start_relational_ingest(read_topic_stream(spark, clean, 1), table, ckpt, writer="w"))
    assert sorted(r["transactionId"] for r in table.read().collect()) == [f"id-{i}" for i in range(1, 5)]
