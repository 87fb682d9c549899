"""Repeatable synthetic transactions, for demos, load trials and end-to-end checks.

Row ``i`` of account ``a`` with seed ``s`` takes ``h = md5("s:a:i")``: the id is ``h`` cut
8-4-4-4-12, the amount is the first 12 hex digits of ``h`` modulo 1,000,000, ``tranKey`` is
``i``, and date and type are fixed.  Every value depends only on (seed, account, i), so the
output does not depend on how the accounts are ordered or partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.schemas import TRANSACTION_FIELDS


def transactions_for(accounts: DataFrame, n: int, seed: int = 42, date: str = "2020-02-02", tran_type: str = "Taxes") -> DataFrame:
    """``n`` transactions for each ``accountNumber``, in the six-column layout."""
    rows = accounts.select("accountNumber", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n).cast("bigint"))).alias("tranKey")).where(F.col("tranKey") < n)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("accountNumber"), F.col("tranKey").cast("string")))
    rows = rows.withColumn("h", h)
    cut = lambda start, size: F.substring("h", start, size)
    tid = F.concat_ws("-", cut(1, 8), cut(9, 4), cut(13, 4), cut(17, 4), cut(21, 12))
    amount = F.conv(cut(1, 12), 16, 10).cast("bigint") % 1_000_000
    return rows.select(
        tid.alias("transactionId"),
        "tranKey",
        F.lit(date).alias("date"),
        amount.cast("decimal(38,0)").alias("amount"),
        F.lit(tran_type).alias("type"),
        "accountNumber",
    ).select(*TRANSACTION_FIELDS)


def generate_transactions(spark: SparkSession, account: str, n: int, seed: int = 42, date: str = "2020-02-02", tran_type: str = "Taxes") -> DataFrame:
    """``n`` transactions of one account."""
    return transactions_for(spark.createDataFrame([(account,)], "accountNumber string"), n, seed, date, tran_type)
