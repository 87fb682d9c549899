"""End-to-end scenarios: generated events through the topic into both stores, then looked up."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from txnflow.functions.xml import encode_column
from txnflow.sources.generate import generate_transactions
from txnflow.sources.keyed_table import KeyedTable
from txnflow.sources.topic import publish, read_topic_stream
from txnflow.streaming.ingest import keyed_ingest, run_to_end


def _publish(spark, events):
    topic = tempfile.mkdtemp(prefix="topic-test-") + "/topic"
    messages = events.select(F.col("transactionId").alias("key"), encode_column().alias("value"), "tranKey")
    publish(messages, topic, [F.col("tranKey")])
    return topic


def test_generated_rows_match_the_documented_values(spark):
    rows = generate_transactions(spark, "9952388700", 100).orderBy("tranKey").collect()
    assert rows[0]["transactionId"] == "b868b48c-51cf-ab60-3c4c-139a694a81c3"
    assert rows[0]["amount"] == 204431
    assert sum(r["amount"] for r in rows) == 47_783_921
    again = generate_transactions(spark, "9952388700", 100).repartition(7).orderBy("tranKey").collect()
    assert again == rows


def test_stream_to_keyed_table_then_look_up_two_accounts(spark):
    events = generate_transactions(spark, "9952388700", 100).unionByName(generate_transactions(spark, "0000000001", 30))
    topic = _publish(spark, events)
    store = KeyedTable.open(spark, tempfile.mkdtemp(prefix="store-test-") + "/store", 8)
    ingest = keyed_ingest(spark, store, tempfile.mkdtemp(prefix="run-test-"))
    run_to_end(ingest.start(read_topic_stream(spark, topic)))
    found = store.find_by_account("9952388700")
    assert found.count() == 100
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, events.where(F.col("accountNumber") == "9952388700").collect()))
    assert store.find_by_account("0000000001").count() == 30
