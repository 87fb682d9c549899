"""Reading the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators.parallelism import spread
from txnflow.schemas import ENVELOPE, LOOKUPS, OUTBOX, RELATIONAL, TRANSACTION

SCHEMAS = {
    "topic_messages": ENVELOPE,
    "keyed_transactions": TRANSACTION,
    "relational_transactions": RELATIONAL,
    "outbox_events": OUTBOX,
    "account_lookups": LOOKUPS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows go through per-row decoding, worth spreading over all cores.
DECODED_TABLES = {"topic_messages"}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (never inferred).

    The topic is spread over all cores when its files give fewer splits than cores, because
    every message is decoded.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return spread(df) if name in DECODED_TABLES else df
