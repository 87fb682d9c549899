"""What jobs cache of the topic: the fields of good messages, and the text of bad ones only."""

from __future__ import annotations

from datetime import datetime

import pytest

from txnflow.plans import ingest_jobs, store_upkeep
from txnflow.schemas import ENVELOPE, RELATIONAL, ROOT_TAG, TRANSACTION
from txnflow.streaming.ingest import QUARANTINE_ONLY, quarantine_rows

JOBS = [
    (ingest_jobs.backfill_keyed_table, "txnflow.plans.ingest_jobs"),
    (ingest_jobs.dropped_duplicates, "txnflow.streaming.ingest"),
    (store_upkeep.feed_both_stores, "txnflow.operators.feed"),
    (store_upkeep.replay_quarantined_messages, "txnflow.plans.ingest_jobs"),
    (ingest_jobs.stream_to_keyed_table, "txnflow.streaming.ingest"),
    (ingest_jobs.streaming_account_counts, "txnflow.streaming.ingest"),
]


@pytest.mark.parametrize(("job", "module"), JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_only_bad_messages_keep_their_text(spark, tmp_path, monkeypatch, job, module):
    """Made-up messages: two good ones and one that is no XML."""
    texts = [f"<{ROOT_TAG}><transactionId>{i}</transactionId></{ROOT_TAG}>" for i in "ab"] + ["not xml"]
    sent = datetime(2026, 3, 1)
    rows = [(b"k", text.encode(), "t", 0, offset, sent, 0) for offset, text in enumerate(texts)]
    for name, table, schema in (("topic_messages", rows, ENVELOPE), ("keyed_transactions", [], TRANSACTION), ("relational_transactions", [], RELATIONAL)):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    cached = []

    def look(decoded):
        cached.extend(decoded.select("offset", *QUARANTINE_ONLY).collect())
        return quarantine_rows(decoded)

    monkeypatch.setattr(f"{module}.quarantine_rows", look)
    job(spark, str(tmp_path)).collect()
    assert sorted(tuple(row) for row in cached) == [(0, None, None, None), (1, None, None, None), (2, "k", "not xml", sent)]
