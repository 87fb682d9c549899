"""txnflow: ingest, store and query streams of XML-encoded bank transactions with Spark.

The package decodes transaction events from a topic, keeps a keyed store in which the first
write of each transaction id wins, loads a relational table over JDBC with strict inserts, and
answers per-account lookups, counts and data-quality checks.  Every job is a DataFrame plan
(batch or Structured Streaming); nothing is collected on the driver.
"""

from txnflow.schemas import (
    ENVELOPE,
    OUTBOX,
    RELATIONAL,
    ROOT_TAG,
    TOPIC_NAME,
    TRANSACTION,
    TRANSACTION_FIELDS,
)

__all__ = [
    "ENVELOPE",
    "OUTBOX",
    "RELATIONAL",
    "ROOT_TAG",
    "TOPIC_NAME",
    "TRANSACTION",
    "TRANSACTION_FIELDS",
]
