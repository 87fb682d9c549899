"""Statements against plain Python sums, and bursts on made-up messages."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnflow.functions.totals import exact_total
from txnflow.plans import account_activity, ingest_jobs
from txnflow.schemas import ENVELOPE, ROOT_TAG


def _month(text: str | None) -> str | None:
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        return None
    try:
        date.fromisoformat(text)
    except ValueError:
        return None
    return text[:7]


def _statements(rows) -> dict[tuple, tuple]:
    months = defaultdict(list)
    for r in rows:
        months[r["accountNumber"], _month(r["date"])].append(r["amount"])
    total = lambda amounts: str(sum(int(a) for a in amounts if a is not None)) if any(a is not None for a in amounts) else None
    return {key: (len(amounts), total(amounts)) for key, amounts in months.items()}


def test_monthly_totals_equal_plain_sums(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["accountNumber"], r["month"]): (r["transactions"], r["total"]) for r in account_activity.account_monthly_totals(spark, folder).collect()}
    assert got == _statements(spark.read.parquet(f"{folder}/keyed_transactions.parquet").collect())


def test_restated_months_equal_statements_before_and_after(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = _statements(spark.read.parquet(f"{folder}/keyed_transactions.parquet").collect())
    after = _statements(ingest_jobs.backfilled_rows(spark, folder).collect())
    changed = {k: (*before.get(k, (0, None)), *v) for k, v in after.items() if k[1] and k[1] < "2026-03" and v[0] > before.get(k, (0,))[0]}
    rows = account_activity.restated_account_months(spark, folder).collect()
    assert changed and {(r["accountNumber"], r["month"]): (r["transactions_before"], r["total_before"], r["transactions_after"], r["total_after"]) for r in rows} == changed


_amounts = st.none() | st.integers(-(10**38) + 1, 10**38 - 1) | st.sampled_from([0, 10**20, -(10**20), 10**38 - 1, 1 - 10**38, 10**19, -1])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(_amounts, min_size=1, max_size=9), min_size=1, max_size=30))
def test_totals_beyond_38_digits(spark, groups):
    rows = spark.createDataFrame([(i, None if a is None else str(a)) for i, own in enumerate(groups) for a in own], "i int, a string")
    got = dict(rows.groupBy("i").agg(exact_total(F.col("a").cast("decimal(38,0)"))).collect())
    assert got == {i: str(sum(a or 0 for a in own)) if any(a is not None for a in own) else None for i, own in enumerate(groups)}


@pytest.mark.parametrize("minutes", [1, 10])
def test_bursts_across_blocks_of_time(spark, tmp_path, minutes):
    """Made-up messages around block edges, some exactly one span apart."""
    width = minutes * account_activity.BLOCK_SPANS * 60
    edge = 1_772_323_200 // width * width
    seconds = [s for k in range(3) for s in (-minutes * 60, -30, -1, 0, 0, 29, minutes * 60 - 1, minutes * 60)]
    rows, times = [], defaultdict(dict)
    for i, s in enumerate(seconds):
        at = datetime.fromtimestamp(edge + i // 8 * width + s, timezone.utc) + timedelta(microseconds=i % 2)
        account = "a" if i % 5 else "b"
        for again in range(1 + (i % 3 == 0)):
            xml = f"<{ROOT_TAG}><transactionId>{i}</transactionId><accountNumber>{account}</accountNumber></{ROOT_TAG}>"
            rows.append((None, xml.encode(), "t", 0, len(rows), at + timedelta(minutes=again), 0))
        times[account][i] = at
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/topic_messages.parquet")
    expected = {}
    for account, own in times.items():
        count = lambda end: sum(end - timedelta(minutes=minutes) < t <= end for t in own.values())
        expected[account] = min((-count(t), t) for t in own.values())
    got = account_activity.account_peak_rate(spark, str(tmp_path), minutes).select("accountNumber", "peak", F.unix_micros("peak_at").alias("us")).collect()
    assert {r["accountNumber"]: (-r["peak"], r["us"]) for r in got} == {a: (n, round(t.timestamp() * 1e6)) for a, (n, t) in expected.items()}
