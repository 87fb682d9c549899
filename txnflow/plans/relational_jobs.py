"""Jobs between the keyed store and the relational table.

By default the relational table is the folder's ``relational_transactions``: Parquet, read in place, with new
rows kept beside it.  Jobs that read or change the table also take ``table``, a table of your own, such as one
in a database (``txnflow.sources.relational.RelationalTable``).  Which ids are missing and which batches
conflict is worked out in Spark; each insert is all or nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.functions.relational import (
    from_relational,
    relational_violation,
    to_relational,
    to_relational_columns,
)
from txnflow.operators.batch_acceptance import batch_outcomes
from txnflow.plans.store_checks import DEFAULT_ACCOUNT, new_store_from_export
from txnflow.plans.tables import load, table_path
from txnflow.sources.relational import RelationalTable
from txnflow.sources.strict_table import RejectedRows, StrictTable

LOG = logging.getLogger(__name__)


#: A relational table: Parquet files or a database.
Table = StrictTable | RelationalTable


def relational_table(spark: SparkSession, folder: str) -> StrictTable:
    """A relational table over the folder's ``relational_transactions``, which is read in place."""
    path = workspace.new_run_dir(spark, "relational") + "/table"
    return StrictTable(spark, path, base=table_path(folder, "relational_transactions"))


def _relational_export(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "relational_transactions")


def relational_scan(spark: SparkSession, folder: str, splits: int = 8, table: Table | None = None) -> DataFrame:
    """The whole relational table, unfiltered, in parallel ranges of the key."""
    return (table or relational_table(spark, folder)).scan(splits)


def relational_find_by_account(spark: SparkSession, folder: str, account: str | None = DEFAULT_ACCOUNT, table: Table | None = None) -> DataFrame:
    """One account's relational rows, filtered where they are stored, in transaction layout."""
    return from_relational((table or relational_table(spark, folder)).find_by_account(account))


def from_relational_row(spark: SparkSession, folder: str) -> DataFrame:
    """Relational rows converted back to the transaction layout."""
    return from_relational(_relational_export(spark, folder))


def relational_read_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Relational rows that do not read back cleanly: bad key text, NULL amount or account."""
    r = _relational_export(spark, folder)
    bad_key = F.coalesce(~F.col("tranKey").rlike(r"^[+-]?[0-9]+\z"), F.lit(True))
    flags = r.select(
        "transactionId",
        bad_key.alias("bad_trankey"),
        F.col("amount").isNull().alias("null_amount"),
        F.col("accountnumber").isNull().alias("null_account"),
    )
    return flags.where(F.col("bad_trankey") | F.col("null_amount") | F.col("null_account"))


def insert_transactions(transactions: DataFrame, table: Table) -> None:
    """Insert transactions with plain INSERT rules, or raise ``RejectedRows`` and insert none.

    A missing id or amount, an amount beyond 64 bits, or an id that repeats or is stored refuses them all.
    """
    refused = transactions.where(relational_violation("strict").isNotNull())
    if not refused.isEmpty():
        raise RejectedRows("rows without an id, or with an amount the table cannot hold")
    table.insert(to_relational(transactions, overflow="strict").drop("ok"))


def relational_insert(spark: SparkSession, folder: str, table: Table | None = None) -> DataFrame:
    """Insert every keyed row in one all-or-nothing step; the table's rows afterwards.

    When the rows are refused, the table is left exactly as it was.
    """
    table = table or relational_table(spark, folder)
    try:
        insert_transactions(load(spark, folder, "keyed_transactions"), table)
    except RejectedRows as err:
        LOG.warning("relational insert rejected: %s", err)
    return table.read()


def keyed_vs_relational_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids missing on one side or differing between the keyed store and the relational table."""
    keyed = to_relational(load(spark, folder, "keyed_transactions"), overflow="wrap").where(
        F.col("transactionId").isNotNull()
    )
    k = keyed.select(
        F.col("transactionId").alias("_kid"),
        F.col("tranKey").cast("bigint").alias("k_tranKey"),
        F.col("tranDate").alias("k_date"),
        F.col("amount").cast("decimal(38,0)").alias("k_amount"),
        F.col("tranType").alias("k_type"),
        F.col("accountnumber").alias("k_account"),
    )
    r = from_relational(_relational_export(spark, folder)).select(
        F.col("transactionId").alias("_rid"),
        F.col("tranKey").alias("r_tranKey"),
        F.col("date").alias("r_date"),
        F.col("amount").alias("r_amount"),
        F.col("type").alias("r_type"),
        F.col("accountNumber").alias("r_account"),
    )
    j = k.join(r, F.col("_kid") == F.col("_rid"), "full_outer")
    same = None
    for a, b in [("k_tranKey", "r_tranKey"), ("k_date", "r_date"), ("k_amount", "r_amount"), ("k_type", "r_type"), ("k_account", "r_account")]:
        eq = F.col(a).eqNullSafe(F.col(b))
        same = eq if same is None else (same & eq)
    status = (
        F.when(F.col("_rid").isNull(), F.lit("keyed_only"))
        .when(F.col("_kid").isNull(), F.lit("relational_only"))
        .when(~same, F.lit("differs"))
    )
    return j.select(F.coalesce(F.col("_kid"), F.col("_rid")).alias("transactionId"), status.alias("status")).where(
        F.col("status").isNotNull()
    )


def keyed_vs_relational_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account value (null is a group): rows in each store and their difference."""
    k = load(spark, folder, "keyed_transactions").groupBy(F.col("accountNumber").alias("_ka")).agg(
        F.count(F.lit(1)).alias("keyed_rows")
    )
    r = _relational_export(spark, folder).groupBy(F.col("accountnumber").alias("_ra")).agg(
        F.count(F.lit(1)).alias("relational_rows")
    )
    j = k.join(r, F.col("_ka").eqNullSafe(F.col("_ra")), "full_outer")
    kr = F.coalesce(F.col("keyed_rows"), F.lit(0)).cast("bigint")
    rr = F.coalesce(F.col("relational_rows"), F.lit(0)).cast("bigint")
    return j.select(
        F.when(F.col("keyed_rows").isNotNull(), F.col("_ka")).otherwise(F.col("_ra")).alias("accountNumber"),
        kr.alias("keyed_rows"),
        rr.alias("relational_rows"),
        (kr - rr).alias("diff"),
    )


def migrate_relational_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Offer every relational row to a keyed store holding the keyed export; new ids are added."""
    store = new_store_from_export(spark, folder, workspace.new_run_dir(spark, "migrate") + "/store")
    incoming = from_relational(_relational_export(spark, folder))
    store.insert_if_absent(incoming, [F.col("transactionId")], load_id="migrate")
    return store.read()


def sync_keyed_to_relational(spark: SparkSession, folder: str, table: Table | None = None) -> DataFrame:
    """Insert into the relational table every keyed row it lacks, in one all-or-nothing load.

    A missing row with a null amount cannot be written: it is rejected and reported in the
    run folder instead of failing the load.  Returns the relational rows afterwards.
    """
    table = table or relational_table(spark, folder)
    keyed = load(spark, folder, "keyed_transactions").where(F.col("transactionId").isNotNull())
    present = table.read().select(F.col("transactionId").alias("_rid"))
    missing = keyed.join(present, F.col("transactionId") == F.col("_rid"), "left_anti")
    converted = to_relational(missing, overflow="wrap")
    run = workspace.new_run_dir(spark, "sync")
    converted.where(~F.col("ok")).drop("ok").write.parquet(f"{run}/rejected")
    table.insert(converted.where(F.col("ok")).drop("ok"))
    return table.read()


# ---------------------------------------------------------------------- outbox batches


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "outbox_events")


def relational_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each outbox batch's all-or-nothing relational load is accepted, in batch order."""
    return batch_outcomes(
        _outbox(spark, folder),
        _relational_export(spark, folder).select("transactionId"),
        relational_violation("strict"),
    )


def relational_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load outbox batches into the relational table, each all-or-nothing, in batch order.

    Which batches are accepted is worked out for all at once and recorded in the run folder.  Their rows
    are one insert, so no reader sees a part of any batch.  Returns the table's rows afterwards.
    """
    table = relational_table(spark, folder)
    run = workspace.new_run_dir(spark, "batch-load")
    relational_batch_outcomes(spark, folder).write.parquet(f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    accepted = _outbox(spark, folder).join(outcomes.where(F.col("accepted")).select("batch_id"), "batch_id", "left_semi")
    table.insert(accepted.select(*to_relational_columns("strict")).drop("ok"))
    return table.read()


# ---------------------------------------------------------------------- oracle SQL
# DuckDB statements over the input tables (registered as views under their names) that state
# what the jobs above return; used as test oracles.

_FROM_RELATIONAL = """transactionId,
  CASE WHEN tranKey IS NULL OR tranKey = 'null' THEN NULL ELSE CAST(tranKey AS BIGINT) END AS tranKey,
  tranDate AS "date", CAST(coalesce(amount, 0) AS DECIMAL(38,0)) AS amount, tranType AS "type",
  accountnumber AS accountNumber"""
_WRAPPED = """CAST((((CAST(amount AS HUGEINT) + 9223372036854775808) % 18446744073709551616
  + 18446744073709551616) % 18446744073709551616) - 9223372036854775808 AS DECIMAL(31,0))"""

RELATIONAL_SCAN_SQL = "SELECT * FROM relational_transactions"

RELATIONAL_FIND_BY_ACCOUNT_SQL = f"""
SELECT {_FROM_RELATIONAL} FROM relational_transactions WHERE accountnumber = '0002468013'"""

FROM_RELATIONAL_ROW_SQL = f"SELECT {_FROM_RELATIONAL} FROM relational_transactions"

RELATIONAL_READ_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT transactionId, NOT coalesce(regexp_matches(tranKey, '^[+-]?[0-9]+$'), false) AS bad_trankey,
    amount IS NULL AS null_amount, accountnumber IS NULL AS null_account
  FROM relational_transactions)
WHERE bad_trankey OR null_amount OR null_account"""

RELATIONAL_INSERT_SQL = "SELECT * FROM relational_transactions"

KEYED_VS_RELATIONAL_RECONCILE_SQL = f"""
SELECT coalesce(k.transactionId, r.transactionId) AS transactionId,
  CASE WHEN r.transactionId IS NULL THEN 'keyed_only' WHEN k.transactionId IS NULL THEN 'relational_only' ELSE 'differs' END AS status
FROM (SELECT transactionId, tranKey, "date", CAST({_WRAPPED} AS DECIMAL(38,0)) AS amount, "type", accountNumber
      FROM keyed_transactions WHERE transactionId IS NOT NULL) k
FULL OUTER JOIN (SELECT {_FROM_RELATIONAL} FROM relational_transactions) r ON k.transactionId = r.transactionId
WHERE k.transactionId IS NULL OR r.transactionId IS NULL
   OR k.tranKey IS DISTINCT FROM r.tranKey OR k."date" IS DISTINCT FROM r."date" OR k.amount IS DISTINCT FROM r.amount
   OR k."type" IS DISTINCT FROM r."type" OR k.accountNumber IS DISTINCT FROM r.accountNumber"""

KEYED_VS_RELATIONAL_ACCOUNT_COUNTS_SQL = """
SELECT CASE WHEN k.n IS NOT NULL THEN k.a ELSE r.a END AS accountNumber, coalesce(k.n, 0) AS keyed_rows,
  coalesce(r.n, 0) AS relational_rows, coalesce(k.n, 0) - coalesce(r.n, 0) AS diff
FROM (SELECT accountNumber AS a, count(*) AS n FROM keyed_transactions GROUP BY 1) k
FULL OUTER JOIN (SELECT accountnumber AS a, count(*) AS n FROM relational_transactions GROUP BY 1) r
  ON k.a IS NOT DISTINCT FROM r.a"""

MIGRATE_RELATIONAL_TO_KEYED_SQL = f"""
SELECT * FROM keyed_transactions
UNION ALL
SELECT {_FROM_RELATIONAL} FROM relational_transactions r
WHERE NOT EXISTS (SELECT 1 FROM keyed_transactions k WHERE k.transactionId = r.transactionId)"""

SYNC_KEYED_TO_RELATIONAL_SQL = f"""
SELECT * FROM relational_transactions
UNION ALL
SELECT transactionId, CAST(tranKey AS VARCHAR), "date", {_WRAPPED}, accountNumber, "type"
FROM keyed_transactions k
WHERE transactionId IS NOT NULL AND amount IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM relational_transactions r WHERE r.transactionId = k.transactionId)"""

RELATIONAL_BATCH_OUTCOMES_SQL = """
WITH RECURSIVE
batches AS (
  SELECT batch_id, count(*) AS rows,
    count_if(transactionId IS NULL OR amount IS NULL OR amount < -9223372036854775808 OR amount > 9223372036854775807) > 0
      OR count(transactionId) > count(DISTINCT transactionId)
      OR count_if(transactionId IN (SELECT transactionId FROM relational_transactions)) > 0 AS local_bad,
    list(DISTINCT transactionId) FILTER (WHERE transactionId IS NOT NULL) AS ids,
    row_number() OVER (ORDER BY batch_id) AS seq
  FROM outbox_events GROUP BY batch_id),
walk(seq, batch_id, accepted, taken) AS (
  SELECT seq, batch_id, NOT local_bad, CASE WHEN local_bad THEN [] ELSE coalesce(ids, []) END
  FROM batches WHERE seq = 1
  UNION ALL
  SELECT b.seq, b.batch_id,
    NOT b.local_bad AND NOT list_has_any(w.taken, coalesce(b.ids, [])),
    CASE WHEN NOT b.local_bad AND NOT list_has_any(w.taken, coalesce(b.ids, [])) THEN list_concat(w.taken, coalesce(b.ids, [])) ELSE w.taken END
  FROM walk w JOIN batches b ON b.seq = w.seq + 1)
SELECT w.batch_id, b.rows, w.accepted FROM walk w JOIN batches b USING (batch_id)"""

RELATIONAL_BATCH_LOAD_SQL = f"""
SELECT * FROM relational_transactions
UNION ALL
SELECT transactionId, CAST(tranKey AS VARCHAR), "date", CAST(amount AS DECIMAL(31,0)), accountNumber, "type"
FROM outbox_events WHERE batch_id IN (SELECT batch_id FROM ({RELATIONAL_BATCH_OUTCOMES_SQL}) WHERE accepted)"""
