"""Fixed schemas of every table and message the library reads or writes.

Schemas are declared, never inferred: a topic message, a stored transaction and a relational
row always have exactly these columns and types.
"""

from pyspark.sql import types as T

# Root element of a transaction event document and the default topic name.
ROOT_TAG = "bank.events.TransactionEvent"
TOPIC_NAME = "txn-events"

# The six transaction fields, in wire and storage order.
TRANSACTION_FIELDS = ["transactionId", "tranKey", "date", "amount", "type", "accountNumber"]

TRANSACTION = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("tranKey", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 0)),
        T.StructField("type", T.StringType()),
        T.StructField("accountNumber", T.StringType()),
    ]
)

# The message envelope of a topic, as a Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The relational table layout: renamed date and type, text tranKey, 64-bit amounts.
RELATIONAL_FIELDS = ["transactionId", "tranKey", "tranDate", "amount", "accountnumber", "tranType"]
RELATIONAL = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("tranKey", T.StringType()),
        T.StructField("tranDate", T.StringType()),
        T.StructField("amount", T.DecimalType(31, 0)),
        T.StructField("accountnumber", T.StringType()),
        T.StructField("tranType", T.StringType()),
    ]
)

# Events queued by producers for publishing, with their all-or-nothing batch.
OUTBOX = T.StructType(
    list(TRANSACTION.fields)
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)

# Requests for the transactions of one account.
LOOKUPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("accountNumber", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Bad messages set aside by the ingest jobs.
QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Smallest and largest amount a 64-bit relational column holds.
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1
