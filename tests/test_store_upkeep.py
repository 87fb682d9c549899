"""Two stores at once, messages decoded again after new fields came, repeated loads, and made-up transactions."""

from __future__ import annotations

import uuid
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from txnflow.functions.xml import decode
from txnflow.operators import feed
from txnflow.plans import account_activity, ingest_jobs, store_upkeep
from txnflow.schemas import ENVELOPE, RELATIONAL, ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import KeyedTable


def _message(offset: int, body: str) -> tuple:
    return (None, f"<{ROOT_TAG}>{body}</{ROOT_TAG}>".encode(), "t", 0, offset, None, 0)


def _stores(spark, path) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable.open(spark, f"{path}/keyed", 8), KeyedTable.open(spark, f"{path}/relational", 8, schema=RELATIONAL, lookup="accountnumber")


def test_a_feed_that_stopped_between_the_stores_is_completed(spark, tmp_path, monkeypatch):
    """Made-up messages; the one without an amount is for the keyed store only."""
    bodies = ["<transactionId>a</transactionId><amount>18446744073709551617</amount>", "<transactionId>b</transactionId>", "<x/>", "<transactionId>a</transactionId><amount>5</amount>"]
    messages = spark.createDataFrame([_message(i, b) for i, b in enumerate(bodies)], ENVELOPE)
    keyed, relational = _stores(spark, tmp_path)
    with monkeypatch.context() as failing:
        failing.setattr(feed, "to_relational", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feed.feed_stores(messages, keyed, relational, f"{tmp_path}/feed")
    assert keyed.read().count() == 2 and relational.read().count() == 0
    expected = [("added", "added"), ("added", "refused"), ("bad", "bad"), ("repeat", "repeat")]
    for _ in range(2):
        rows = feed.feed_stores(messages, keyed, relational, f"{tmp_path}/feed").orderBy("offset").collect()
        assert [(r["keyed"], r["relational"]) for r in rows] == expected
        assert keyed.read().count() == 2
        assert [(r["transactionId"], r["amount"]) for r in relational.read().collect()] == [("a", 1)]
    again = feed.feed_stores(messages, keyed, relational, f"{tmp_path}/later").collect()
    assert not any("added" in r for r in again)
    assert spark.read.parquet(f"{tmp_path}/feed/quarantine").count() == 1


def _without_new_fields(value: bytes) -> bytes | None:
    """The message without elements beside the six known ones, by another XML parser."""
    try:
        root = ElementTree.fromstring(value)
    except (ElementTree.ParseError, TypeError):
        return None
    for child in list(root):
        if child.tag not in TRANSACTION_FIELDS:
            root.remove(child)
    return ElementTree.tostring(root, "utf-8") if b"<!DOCTYPE" not in value else None


def test_replay_of_the_quarantine(spark, data_root):
    folder = f"{data_root}/sf0.01"
    topic = spark.read.parquet(f"{folder}/topic_messages.parquet")
    bad = topic.join(decode(topic).where("not ok").select("partition", "offset"), ["partition", "offset"]).orderBy("partition", "offset").collect()
    cut = [(r["partition"], r["offset"], _without_new_fields(r["value"])) for r in bad]
    known = decode(spark.createDataFrame(cut, "partition int, offset bigint, value binary")).orderBy("partition", "offset").collect()
    stored = {r[0] for r in ingest_jobs.backfilled_rows(spark, folder).select("transactionId").collect()}
    expected = {}
    for r in known:
        outcome = "bad" if not r["ok"] else "held" if r["transactionId"] in stored else "added"
        stored |= {r["transactionId"]} if r["ok"] else set()
        expected[r["partition"], r["offset"]] = (r["transactionId"], outcome)
    got = store_upkeep.replay_quarantined_messages(spark, folder).collect()
    assert {(r["partition"], r["offset"]): (r["transactionId"], r["outcome"]) for r in got} == expected
    assert "added" in {outcome for _, outcome in expected.values()}


def test_made_up_transactions_for_every_account(spark, data_root):
    folder = f"{data_root}/sf0.001"
    accounts = {r[0] for r in spark.read.parquet(f"{folder}/keyed_transactions.parquet").select("accountNumber").distinct().collect()} - {None}
    rows = account_activity.generate_transactions(spark, folder, n=7).collect()
    assert sorted((r["accountNumber"], r["tranKey"]) for r in rows) == sorted((a, i) for a in accounts for i in range(7))
    ids = {r["transactionId"] for r in rows}
    assert len(ids) == len(rows) and all(str(uuid.UUID(i)) == i for i in ids)
    assert all(0 <= r["amount"] < 1_000_000 for r in rows)
    other = account_activity.generate_transactions(spark, folder, n=7, seed=1)
    assert other.where(F.col("transactionId").isin(list(ids))).count() == 0
