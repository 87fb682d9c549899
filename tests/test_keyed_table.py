"""The keyed store: first write wins, idempotent loads, atomicity, and one-bucket lookups."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnflow.sources.keyed_table import KeyedTable, buckets_for
from txnflow.schemas import TRANSACTION

BATCH_SCHEMA = "transactionId string, tranKey bigint, date string, amount decimal(38,0), type string, accountNumber string, seq bigint"


def _store(spark, buckets=8):
    return KeyedTable.open(spark, tempfile.mkdtemp(prefix="keyed-test-") + "/store", buckets)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _batch(spark, rows):
    """Transactions made up for the test, in arrival order (``seq``)."""
    data = [(i, t, "2026-03-01", Decimal(a), "Debit", acct, seq) for seq, (i, t, a, acct) in enumerate(rows)]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def _model(stored, batches):
    """Sequential first-write-wins over ids (null is an id), as a plain dictionary."""
    table = {r[0]: r for r in stored}
    for batch in batches:
        for r in sorted(batch, key=lambda x: x[-1]):
            if r[0] not in table:
                table[r[0]] = r[:-1]
    return table


def test_open_creates_empty_then_reopens(spark):
    path = tempfile.mkdtemp(prefix="keyed-test-") + "/store"
    t = KeyedTable.open(spark, path, 16)
    assert t.read().count() == 0
    assert t.row_count().first()["rows"] == 0
    assert t.read().schema == TRANSACTION
    again = KeyedTable.open(spark, path, 99, create=False)
    assert again.buckets == 16
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, path + "-missing", create=False)


def test_first_write_wins_and_stored_rows_never_change(spark):
    t = _store(spark)
    t.append_load(_batch(spark, [("a", 1, 10, "0001"), (None, 2, 20, "0002")]).drop("seq"), "seed")
    incoming = _batch(
        spark,
        [
            ("a", 9, 99, "0009"),  # already stored: dropped although it differs
            ("b", 3, 30, "0003"),
            ("b", 4, 40, "0004"),  # later copy of a new id: dropped
            (None, 5, 50, "0005"),  # null equals null: already stored
            ("B", 6, 60, "0006"),  # ids compare exactly
            ("b ", 7, 70, "0007"),
        ],
    )
    out = t.insert_if_absent(incoming, [F.col("seq")], load_id="one")
    got = {r["transactionId"]: (r["tranKey"], r["accountNumber"]) for r in t.read().collect()}
    assert got == {"a": (1, "0001"), None: (2, "0002"), "b": (3, "0003"), "B": (6, "0006"), "b ": (7, "0007")}
    assert sorted(r["transactionId"] for r in out.added.collect()) == ["B", "b", "b "]
    # the same load again is a no-op; the same rows as a new load add nothing
    t.insert_if_absent(incoming, [F.col("seq")], load_id="one")
    t.insert_if_absent(incoming, [F.col("seq")], load_id="two")
    assert t.read().count() == 5


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_a_split_batch_scans_the_store_once(spark, broadcast_limit):
    t = _store(spark)
    t.append_load(_batch(spark, [("a", 1, 10, "0001"), (None, 2, 20, "0002"), ("", 3, 30, "0003"), ("z", 4, 40, None)]).drop("seq"), "seed")
    t.append_load(_batch(spark, [("c", 5, 50, "0001")]).drop("seq"), "later")
    batch = _batch(spark, [("a", 9, 99, "0009"), (None, 9, 99, None), (None, 8, 88, None), ("b", 6, 60, None), ("b", 7, 70, "1"), ("c", 9, 99, "1"), ("", 9, 99, "1")])
    split = t.new_rows(batch, [F.col("seq")], broadcast_limit=broadcast_limit)
    for rows in (split.new, split.held):
        leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
        assert {leaves.apply(i).nodeName() for i in range(leaves.size())} == {"InMemoryRelation"}
    assert [(r["transactionId"], r["tranKey"]) for r in split.new.collect()] == [("b", 6)]
    assert sorted(repr(r["transactionId"]) for r in split.held.collect()) == ["''", "'a'", "'c'", "None"]
    assert split.distinct_ids == 5
    split.release()


def _operators(plan) -> list[str]:
    """Names of a physical plan's operators, without those that filled a cache."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _operators(plan.executedPlan())
    children = plan.children()
    return [plan.nodeName(), *(name for i in range(children.size()) for name in _operators(children.apply(i)))]


def test_first_copies_are_joined_where_they_lie(spark):
    """As with large batches: no table is small enough for a broadcast, and no partitions are merged."""
    t = _store(spark)
    t.append_load(_batch(spark, [("a", 1, 10, "0001"), (None, 2, 20, "0002")]).drop("seq"), "seed")
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        split = t.new_rows(_batch(spark, [("a", 9, 99, "1"), ("b", 3, 30, "1"), (None, 9, 99, "1"), ("", 4, 40, "1")]), [F.col("seq")], broadcast_limit=0)
        assert sorted(r["transactionId"] for r in split.new.collect()) == ["", "b"]
        operators = _operators(split.new.select("*")._jdf.queryExecution().executedPlan())
        assert "SortMergeJoin" in operators and "Exchange" not in operators
        split.release()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


ids = st.sampled_from(["a", "b", "c", "A", "a ", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(ids, st.integers(0, 5), st.integers(-5, 5), st.sampled_from(["1", "2"])), min_size=1, max_size=12), st.integers(1, 4))
def test_cutting_a_batch_into_pieces_changes_nothing(spark, rows, pieces):
    whole = _store(spark)
    whole.insert_if_absent(_batch(spark, rows), [F.col("seq")], load_id="all")
    cut = _store(spark)
    batch = _batch(spark, rows)
    size = -(-len(rows) // pieces)
    for p in range(pieces):
        part = batch.where((F.col("seq") >= p * size) & (F.col("seq") < (p + 1) * size))
        cut.insert_if_absent(part, [F.col("seq")], load_id=f"p{p}")
    expected = _model([], [[(r[0], r[1], "2026-03-01", Decimal(r[2]), "Debit", r[3], i) for i, r in enumerate(rows)]])
    assert _rows(whole.read()) == _rows(cut.read()) == sorted(expected.values(), key=repr)


def test_loads_in_order_equal_sequential_inserts(spark):
    rows = [("x", 1, 1, "1", 2), ("y", 2, 2, "1", 1), ("x", 3, 3, "2", 1), ("z", 4, 4, "2", 3), ("y", 5, 5, "1", 3)]
    data = spark.createDataFrame(
        [(i, k, "d", Decimal(a), "T", acct, b) for i, k, a, acct, b in rows],
        "transactionId string, tranKey bigint, date string, amount decimal(38,0), type string, accountNumber string, batch_id bigint",
    )
    loads = _store(spark)
    added = loads.insert_loads(data, "batch_id", [F.col("tranKey")]).added
    one_by_one = _store(spark)
    for b in (1, 2, 3):
        one_by_one.insert_if_absent(data.where(F.col("batch_id") == b), [F.col("tranKey")], load_id=str(b))
    assert _rows(loads.read()) == _rows(one_by_one.read())
    assert {r["transactionId"]: r["tranKey"] for r in loads.read().collect()} == {"x": 3, "y": 2, "z": 4}
    assert added.count() == 3
    assert loads.insert_loads(data, "batch_id", [F.col("tranKey")]).added.count() == 0
    # batch numbers that came before bring new rows all the same
    later = data.limit(2).withColumn("transactionId", F.concat(F.lit("later-"), "transactionId"))
    loads.insert_loads(later, "batch_id", [F.col("tranKey")])
    assert loads.read().count() == 5


def _files(spark, table) -> set[str]:
    return {r[0] for r in table._scan().select(F.input_file_name()).distinct().collect()}


def test_a_store_over_an_existing_table(spark, tmp_path):
    rows = _batch(spark, [("a", 1, 1, "1"), (None, 2, 2, "2"), ("c", 3, 3, "2")]).drop("seq")
    rows.write.parquet(f"{tmp_path}/existing")
    before = sorted(p.name for p in (tmp_path / "existing").iterdir())
    t = KeyedTable.open(spark, f"{tmp_path}/store", 8, base=f"{tmp_path}/existing")
    assert _rows(t.read()) == _rows(rows)
    t.insert_if_absent(_batch(spark, [("a", 9, 9, "9"), (None, 9, 9, "9"), ("d", 4, 4, "2")]), [F.col("seq")])
    again = KeyedTable.open(spark, f"{tmp_path}/store")
    assert sorted(r["tranKey"] for r in again.read().collect()) == [1, 2, 3, 4]
    assert sorted(r["tranKey"] for r in again.find_by_account("2").collect()) == [2, 3, 4]
    assert sorted(r["tranKey"] for r in again.find_by_account_sql("2").collect()) == [2, 3, 4]
    assert "EqualTo(accountNumber,2)" in again.find_by_account("2")._jdf.queryExecution().executedPlan().toString()
    assert sum(r["rows"] for r in again.bucket_counts().collect()) == 4
    assert sorted(p.name for p in (tmp_path / "existing").iterdir()) == before


def test_compaction_keeps_rows_and_behaviour(spark, tmp_path, monkeypatch):
    _batch(spark, [("a", 1, 1, "1"), (None, 2, 2, None)]).drop("seq").write.parquet(f"{tmp_path}/existing")
    t = KeyedTable.open(spark, f"{tmp_path}/store", 8, base=f"{tmp_path}/existing")
    for i in range(6):
        t.insert_if_absent(_batch(spark, [(f"id{i}{j}", i, j, "x" * j) for j in range(4)]), [F.col("seq")])
    rows, files, reader = _rows(t.read()), _files(spark, t), t.read()

    with monkeypatch.context() as failing:
        failing.setattr("txnflow.workspace.rename", lambda *_: False)
        with pytest.raises(RuntimeError):
            t.compact()
    assert _rows(t.read()) == rows and _files(spark, t) == files

    assert t.compact()
    assert _rows(t.read()) == rows == _rows(reader)
    assert len(_files(spark, t)) < len(files)
    assert not t.compact() and _rows(t.read()) == rows
    other = KeyedTable.open(spark, f"{tmp_path}/store")
    assert other.find_by_account("xx").count() == 6 and other.find_by_account(None).count() == 0
    assert "account_bucket" in other.find_by_account("xx")._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    assert other.insert_if_absent(_batch(spark, [("a", 9, 9, "9"), (None, 9, 9, "9"), ("new", 4, 4, "2")]), [F.col("seq")]).added.count() == 1
    assert other.compact()
    assert t.read().count() == len(rows) + 1


def test_a_failed_load_leaves_no_rows(spark):
    t = _store(spark)
    bad = _batch(spark, [("a", 1, 1, "1"), ("b", 2, 2, "1")]).withColumn(
        "tranKey", F.when(F.col("transactionId") == "b", F.raise_error(F.lit("disk full"))).otherwise(F.col("tranKey"))
    )
    with pytest.raises(Exception):
        t.insert_if_absent(bad, [F.col("seq")], load_id="broken")
    assert t.read().count() == 0
    assert not t.has_load("broken")
    good = _batch(spark, [("a", 1, 1, "1"), ("b", 2, 2, "1")])
    t.insert_if_absent(good, [F.col("seq")], load_id="broken")
    assert t.read().count() == 2


def test_lookup_is_exact_and_reads_one_bucket(spark):
    t = _store(spark, buckets=8)
    t.append_load(
        _batch(spark, [("a", 1, 1, "0002468013"), ("b", 2, 2, "0002468013 "), ("c", 3, 3, "2468013"), ("d", 4, 4, None)]).drop("seq"),
        "seed",
    )
    assert [r["transactionId"] for r in t.find_by_account("0002468013").collect()] == ["a"]
    assert t.find_by_account(None).count() == 0
    assert t.find_by_account("").count() == 0
    assert [r["transactionId"] for r in t.find_by_account_sql("0002468013").collect()] == ["a"]
    plan = t.find_by_account("0002468013")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(account_bucket" in plan and "account_bucket#" in plan
    assert "EqualTo(accountNumber,0002468013)" in plan
    bucket = spark.range(1).select(t.bucket(F.lit("0002468013")).alias("b")).first()["b"]
    assert f"(account_bucket#" in plan and f"= {bucket})" in plan


def test_bucket_count_follows_size():
    assert buckets_for(0) == 8
    assert buckets_for(30_000) == 8
    assert buckets_for(100_000_000) == 64
    assert buckets_for(10**13) == 4096


def test_bucket_counts_sum_to_the_store(spark, data_root):
    from txnflow.plans import store_checks

    folder = f"{data_root}/sf0.01"
    counts = store_checks.store_bucket_counts(spark, folder).collect()
    total = store_checks.table_stats(spark, folder).first()["rows"]
    assert sum(r["rows"] for r in counts) == total
    assert all(0 <= r["account_bucket"] < r["buckets"] for r in counts)


def test_backfill_without_writing_equals_the_backfill_job(spark, data_root):
    from txnflow.plans import ingest_jobs

    folder = f"{data_root}/sf0.01"
    assert _rows(ingest_jobs.backfilled_rows(spark, folder)) == _rows(ingest_jobs.backfill_keyed_table(spark, folder))
