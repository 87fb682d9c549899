"""Relational table: conversions, strict inserts, scans, lookups, batch acceptance, and the SQL sent to databases."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import duckdb
import pytest
from txnflow.plans.relational_jobs import insert_transactions
from txnflow.sources.relational import account_query, key_ranges
from txnflow.sources.strict_table import RejectedRows, StrictTable

KEYED = "transactionId string, tranKey bigint, date string, amount decimal(38,0), type string, accountNumber string"
REL = "transactionId string, tranKey string, tranDate string, amount decimal(31,0), accountnumber string, tranType string"


def _table(spark, rows=()):
    t = StrictTable(spark, tempfile.mkdtemp(prefix="table-test-") + "/table")
    if rows:
        t.insert(spark.createDataFrame(list(rows), REL))
    return t


def test_insert_is_all_or_nothing(spark):
    t = _table(spark, [("a", "1", "d", Decimal(1), "0001", "t")])
    with pytest.raises(RejectedRows):
        t.insert(spark.createDataFrame([("b", "2", "d", Decimal(2), "0001", "t"), ("a", "3", "d", Decimal(3), "0001", "t")], REL))
    assert [r["transactionId"] for r in t.read().collect()] == ["a"]
    with pytest.raises(RejectedRows):
        t.insert(spark.createDataFrame([("c", "2", "d", Decimal(2), "0001", "t"), ("c", "3", "d", Decimal(3), "0001", "t")], REL))
    assert t.read().count() == 1
    assert t.insert(spark.createDataFrame([("c", None, None, Decimal(2), None, None)], REL), marker=("w", 7))
    assert not t.insert(spark.createDataFrame([("c", None, None, Decimal(2), None, None)], REL), marker=("w", 7))
    assert t.read().count() == 2
    with pytest.raises(RejectedRows):
        t.insert(spark.createDataFrame([("d", "2", "d", Decimal(2), "0001", "t"), (None, "3", "d", Decimal(3), "0001", "t")], REL))
    assert t.read().count() == 2


def test_valid_transactions_are_inserted_and_invalid_ones_refuse_all(spark):
    # Transactions made up for the test.
    good = [("a", 1, "d", Decimal(2**63 - 1), "t", "1"), ("b", None, None, Decimal(-5), None, None)]
    t = _table(spark, [("z", "1", "d", None, "0001", "t")])
    insert_transactions(spark.createDataFrame(good, KEYED), t)
    assert sorted((r["transactionId"], r["tranKey"], r["amount"]) for r in t.read().collect()) == [("a", "1", 2**63 - 1), ("b", None, -5), ("z", "1", None)]
    for bad in [("c", 1, "d", None, "t", "1"), ("c", 1, "d", Decimal(2**63), "t", "1"), (None, 1, "d", Decimal(1), "t", "1"), ("z", 1, "d", Decimal(1), "t", "1")]:
        with pytest.raises(RejectedRows):
            insert_transactions(spark.createDataFrame([("y", 1, "d", Decimal(1), "t", "1"), bad], KEYED), t)
    assert t.read().count() == 3


def test_a_table_over_existing_files_leaves_them_as_they_are(spark, tmp_path):
    base = str(tmp_path / "export.parquet")
    spark.createDataFrame([("a", "1", "d", Decimal(1), "0001", "t")], REL).write.parquet(base)
    t = StrictTable(spark, str(tmp_path / "table"), base=base)
    t.insert(spark.createDataFrame([("b", "1", "d", Decimal(1), "0001", "t")], REL))
    with pytest.raises(RejectedRows):
        t.insert(spark.createDataFrame([("a", "2", "d", Decimal(2), "0001", "t")], REL))
    assert sorted(r["transactionId"] for r in t.find_by_account("0001").collect()) == ["a", "b"]
    assert spark.read.parquet(base).count() == 1


def test_scan_reads_every_row_once_and_lookup_is_exact(spark):
    rows = [(f"{h}{i}", str(i), "d", Decimal(i), "0002468013" if i % 3 else "0002468013 ", "t") for i in range(40) for h in "0a9f"]
    t = _table(spark, rows)
    scan = t.scan(splits=5)
    assert scan.rdd.getNumPartitions() == 5
    assert sorted(r["transactionId"] for r in scan.collect()) == sorted(r[0] for r in rows)
    found = t.find_by_account("0002468013")
    assert found.count() == sum(1 for r in rows if r[4] == "0002468013")
    assert t.find_by_account(None).count() == 0


def test_sql_for_databases_cuts_by_key_and_compares_accounts_exactly():
    con = duckdb.connect()
    con.execute('CREATE TABLE "my table" ("transactionId" VARCHAR, "accountnumber" VARCHAR)')
    rows = [("a", "1"), ("b'b", "1 "), ("c", "it's"), ("d", None), ("e", "")]
    con.executemany('INSERT INTO "my table" VALUES (?, ?)', rows)
    found = lambda account: con.execute(account_query("my table", ["transactionId"], account)).fetchall()
    assert [found(a) for a in ("1", "it's", "", None)] == [[("a",)], [("c",)], [("e",)], []]
    for bounds in ([], ["b'b"], ["b", "b'b", "d"]):
        ranges = key_ranges(bounds)
        assert len(ranges) == len(bounds) + 1
        parts = [con.execute(f'SELECT "transactionId" FROM "my table" WHERE {r}').fetchall() for r in ranges]
        assert sorted(row for part in parts for row in part) == [(r[0],) for r in rows]


def _sequential(batches, existing):
    """Apply batches one at a time, in batch order, with plain INSERT rules."""
    taken, out = set(existing), {}
    for b in sorted(batches):
        rows = batches[b]
        ids = [r[0] for r in rows]
        bad = any(i is None or a is None or not (-(2**63) <= a < 2**63) for i, a in rows)
        ok = not bad and len(ids) == len(set(ids)) and not (set(ids) & taken)
        if ok:
            taken |= set(ids)
        out[b] = (len(rows), ok)
    return out
