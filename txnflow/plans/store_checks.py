"""Jobs over the keyed store: lookups, counts, profiles and format checks.

Account lookups open a keyed store over the folder's ``keyed_transactions``, which is not copied, and read the
row groups that may hold the account.  The checks that scan every row read the table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.functions.conformance import is_account_number, is_calendar_date
from txnflow.functions.relational import in_int64, to_relational
from txnflow.functions.report import report_line
from txnflow.plans.tables import load, table_path
from txnflow.schemas import TRANSACTION_FIELDS
from txnflow.sources.keyed_table import KeyedTable, buckets_for

DEFAULT_ACCOUNT = "0002468013"


def new_store_from_export(spark: SparkSession, folder: str, path: str) -> KeyedTable:
    """A new keyed store at ``path`` over the folder's ``keyed_transactions``, which it reads in place.

    The bucket count is sized from the table's row count (a footer-only count for Parquet).
    """
    return KeyedTable.open(spark, path, buckets_for(load(spark, folder, "keyed_transactions").count()), base=table_path(folder, "keyed_transactions"))


def restore_store(spark: SparkSession, folder: str) -> KeyedTable:
    """A new keyed store over the folder's ``keyed_transactions``."""
    return new_store_from_export(spark, folder, workspace.new_run_dir(spark, "keyed-store") + "/store")


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "keyed_transactions")


def open_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Open a keyed store, creating it over the folder's table when missing, and register it for SQL."""
    path = workspace.new_run_dir(spark, "open-keyed") + "/store"
    new_store_from_export(spark, folder, path)
    reopened = KeyedTable.open(spark, path, create=False)
    view = reopened.register("keyed_transactions_store")
    return spark.table(view).select(*TRANSACTION_FIELDS)


def find_by_account(spark: SparkSession, folder: str, account: str | None = DEFAULT_ACCOUNT) -> DataFrame:
    """Every stored transaction of one account, exact match; the account filter goes to the scan."""
    return restore_store(spark, folder).find_by_account(account)


def account_purity_check(spark: SparkSession, folder: str, account: str | None = DEFAULT_ACCOUNT) -> DataFrame:
    """Rows a lookup returns and how many of them carry the requested account."""
    rows = find_by_account(spark, folder, account)
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("accountNumber") == F.lit(account)).alias("matching"),
    ).select(F.lit(account).cast("string").alias("account"), "total", "matching")


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of rows the store holds."""
    return _keyed(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def store_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per storage bucket of the keyed store, with the bucket count.

    Shows how evenly accounts spread over buckets; a hot account makes its bucket stand out.
    The rows sum to the store's row count.
    """
    store = restore_store(spark, folder)
    return store.bucket_counts().select(
        "account_bucket", F.col("rows").cast("bigint").alias("rows"), F.lit(store.buckets).alias("buckets")
    )


def account_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per exact account value (null is a group)."""
    return _keyed(spark, folder).groupBy("accountNumber").agg(F.count(F.lit(1)).alias("rows"))


def top_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most stored rows; ties by account text ascending.

    Counts are aggregated first (one row per account), then a global top-k keeps ``k`` rows per
    task before the final merge, so nothing unbounded reaches one task.
    """
    counts = (
        _keyed(spark, folder)
        .where(F.col("accountNumber").isNotNull())
        .groupBy("accountNumber")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("accountNumber").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("accountNumber").asc())).cast("int").alias("rank"),
        "accountNumber",
        "rows",
    )


def date_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose date is missing or not a real ``yyyy-MM-dd`` day."""
    k = _keyed(spark, folder)
    return k.where(~is_calendar_date(F.col("date"))).select("transactionId", "date")


def account_number_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose account number is not exactly ten ASCII digits."""
    k = _keyed(spark, folder)
    return k.where(~is_account_number(F.col("accountNumber"))).select("transactionId", "accountNumber")


def type_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact type value with its row count and length in code points."""
    return (
        _keyed(spark, folder)
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("type", "rows", F.char_length("type").cast("int").alias("chars"))
    )


def amount_overflow_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose amount cannot go to a 64-bit column: missing or out of range."""
    k = _keyed(spark, folder)
    reason = F.when(F.col("amount").isNull(), F.lit("missing")).when(~in_int64(F.col("amount")), F.lit("overflow"))
    return k.select("transactionId", "amount", reason.alias("reason")).where(F.col("reason").isNotNull())


def to_relational_row(spark: SparkSession, folder: str, overflow: str = "wrap") -> DataFrame:
    """Stored rows in the relational layout, amounts narrowed to 64 bits, with an ``ok`` flag."""
    rel = to_relational(_keyed(spark, folder), overflow)
    return rel.withColumn("amount", F.when(F.col("ok"), F.col("amount")))


def fixed_width_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write one 62-character line per stored row (type and amount) as a text folder."""
    k = _keyed(spark, folder)
    lines = k.select("transactionId", report_line(F.col("type"), F.col("amount")).alias("line"))
    out = workspace.new_run_dir(spark, "report")
    lines.select("line").write.text(f"{out}/lines")
    lines.write.parquet(f"{out}/by_id")
    return spark.read.parquet(f"{out}/by_id")


# ---------------------------------------------------------------------- lookups


def _requested(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "account_lookups")


def _account_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _keyed(spark, folder)
        .where(F.col("accountNumber").isNotNull() & (F.col("accountNumber") != ""))
        .groupBy(F.col("accountNumber").alias("_acct"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def batch_account_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows of every requested account, each stored row once."""
    wanted = (
        _requested(spark, folder)
        .where(F.col("accountNumber").isNotNull() & (F.col("accountNumber") != ""))
        .select(F.col("accountNumber").alias("_acct"))
        .distinct()
    )
    rows = _keyed(spark, folder)
    return rows.join(wanted, F.col("accountNumber") == F.col("_acct"), "left_semi")


def lookup_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup request with the number of stored rows of its exact account."""
    req = _requested(spark, folder)
    return req.join(_account_counts(spark, folder), F.col("accountNumber") == F.col("_acct"), "left").select(
        "request_id", "accountNumber", "channel", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def unknown_account_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup requests whose account has no stored rows (null and empty included)."""
    req = _requested(spark, folder)
    return req.join(_account_counts(spark, folder), F.col("accountNumber") == F.col("_acct"), "left_anti").select(
        "request_id", "accountNumber", "requested_at", "channel"
    )


# ---------------------------------------------------------------------- oracle SQL
# DuckDB statements over the input tables (registered as views under their names) that state
# what the jobs above return; used as test oracles.

_ACCOUNT_SQL = "'0002468013'"

OPEN_KEYED_TABLE_SQL = "SELECT * FROM keyed_transactions"

FIND_BY_ACCOUNT_SQL = f"SELECT * FROM keyed_transactions WHERE accountNumber = {_ACCOUNT_SQL}"

ACCOUNT_PURITY_CHECK_SQL = f"""
SELECT {_ACCOUNT_SQL} AS account, count(*) AS total, count(*) AS matching
FROM keyed_transactions WHERE accountNumber = {_ACCOUNT_SQL}"""

TABLE_STATS_SQL = "SELECT count(*) AS rows FROM keyed_transactions"

ACCOUNT_ROW_COUNTS_SQL = "SELECT accountNumber, count(*) AS rows FROM keyed_transactions GROUP BY accountNumber"

TOP_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, accountNumber) AS INTEGER) AS rank, accountNumber, rows
FROM (SELECT accountNumber, count(*) AS rows FROM keyed_transactions WHERE accountNumber IS NOT NULL
      GROUP BY accountNumber ORDER BY rows DESC, accountNumber LIMIT 10)"""

DATE_CONFORMANCE_SQL = """
SELECT transactionId, "date" FROM keyed_transactions
WHERE NOT coalesce(regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND substr("date", 1, 4) <> '0000'
                   AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false)"""

ACCOUNT_NUMBER_CONFORMANCE_SQL = """
SELECT transactionId, accountNumber FROM keyed_transactions
WHERE NOT coalesce(regexp_matches(accountNumber, '^[0-9]{10}$'), false)"""

TYPE_VALUE_PROFILE_SQL = """
SELECT "type", count(*) AS rows, CAST(length("type") AS INTEGER) AS chars FROM keyed_transactions GROUP BY "type" """

AMOUNT_OVERFLOW_ROWS_SQL = """
SELECT transactionId, amount, CASE WHEN amount IS NULL THEN 'missing' ELSE 'overflow' END AS reason
FROM keyed_transactions
WHERE amount IS NULL OR amount < -9223372036854775808 OR amount > 9223372036854775807"""

WRAPPED_AMOUNT_SQL = """CAST((((CAST(amount AS HUGEINT) + 9223372036854775808) % 18446744073709551616
  + 18446744073709551616) % 18446744073709551616) - 9223372036854775808 AS DECIMAL(31,0))"""

TO_RELATIONAL_ROW_SQL = f"""
SELECT transactionId, CAST(tranKey AS VARCHAR) AS tranKey, "date" AS tranDate, {WRAPPED_AMOUNT_SQL} AS amount,
  accountNumber AS accountnumber, "type" AS tranType, amount IS NOT NULL AS ok
FROM keyed_transactions"""

FIXED_WIDTH_REPORT_SQL = """
SELECT transactionId,
  rpad(coalesce("type", 'null'), 30, ' ') || '  ' || rpad(coalesce(CAST(amount AS VARCHAR), 'null'), 30, ' ') AS line
FROM keyed_transactions"""

_WANTED_ACCOUNTS = "(SELECT accountNumber FROM account_lookups WHERE accountNumber IS NOT NULL AND accountNumber <> '')"
_COUNTS = """(SELECT accountNumber AS acct, count(*) AS n FROM keyed_transactions
  WHERE accountNumber IS NOT NULL AND accountNumber <> '' GROUP BY accountNumber)"""

BATCH_ACCOUNT_LOOKUPS_SQL = f"SELECT * FROM keyed_transactions WHERE accountNumber IN {_WANTED_ACCOUNTS}"

LOOKUP_HIT_COUNTS_SQL = f"""
SELECT request_id, accountNumber, channel, coalesce(n, 0) AS rows
FROM account_lookups LEFT JOIN {_COUNTS} c ON accountNumber = c.acct"""

UNKNOWN_ACCOUNT_LOOKUPS_SQL = f"""
SELECT request_id, accountNumber, requested_at, channel
FROM account_lookups WHERE NOT EXISTS (SELECT 1 FROM {_COUNTS} c WHERE c.acct = account_lookups.accountNumber)"""

STREAMING_LOOKUP_ANSWERS_SQL = f"""
SELECT request_id, accountNumber, coalesce(n, 0) AS rows
FROM account_lookups LEFT JOIN {_COUNTS} c ON accountNumber = c.acct"""
