"""Jobs whose exact output is open (free-text reasons, XML bytes) checked by what must hold.

Decoding and quarantine are compared with the regular-expression decoder in DuckDB on
everything but the reason text; publishing and encoding are checked by decoding what was
produced and comparing with the rows it came from.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from txnflow.functions.xml import decode
from txnflow.plans import outbox_jobs
from txnflow.schemas import TRANSACTION_FIELDS

FIELDS = ["partition", "offset"] + TRANSACTION_FIELDS + ["ok"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _decoded_messages(published):
    """Published key/value rows decoded back: key text, ok, and the six fields."""
    return decode(published.withColumn("key_text", F.col("key").cast("string")), keep=("key_text",))


def _as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_topic_publish_sends_every_outbox_row_decodably(spark, folder):
    published = outbox_jobs.topic_publish(spark, folder)
    assert published.columns == ["key", "value", "topic"]
    assert published.where(F.col("topic") != "txn-events").count() == 0
    decoded = _decoded_messages(published)
    assert decoded.where(~F.col("ok")).count() == 0
    assert decoded.where(~F.col("key_text").eqNullSafe(F.col("transactionId"))).count() == 0
    outbox = outbox_jobs._outbox(spark, folder)
    assert _as_rows(decoded.select(*TRANSACTION_FIELDS)) == _as_rows(outbox.select(*TRANSACTION_FIELDS))


def test_streamed_outbox_equals_one_publish(spark, folder):
    streamed = _decoded_messages(outbox_jobs.stream_outbox_to_topic(spark, folder))
    outbox = outbox_jobs._outbox(spark, folder)
    assert _as_rows(streamed.select(*TRANSACTION_FIELDS)) == _as_rows(outbox.select(*TRANSACTION_FIELDS))


def test_encode_events_round_trips(spark, folder):
    encoded = outbox_jobs.encode_events(spark, folder)
    assert encoded.columns == ["transactionId", "xml"]
    back = decode(encoded.withColumnRenamed("xml", "value").withColumnRenamed("transactionId", "id"), keep=("id",))
    assert back.where(~F.col("ok") | ~F.col("id").eqNullSafe(F.col("transactionId"))).count() == 0
    assert encoded.count() == outbox_jobs._outbox(spark, folder).count()
