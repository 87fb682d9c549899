"""The relational transaction table kept as Parquet, with the rules of a plain SQL INSERT.

An insert adds all of its rows or none.  It is refused when an id is missing, comes twice or is in the
table already; Spark checks that with joins on the key before anything is written.  Rows then appear by
one rename.  ``txnflow.sources.relational.RelationalTable`` offers the same calls for a table in a
database, so jobs take either.  A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.schemas import RELATIONAL, RELATIONAL_FIELDS
from txnflow.sources.keyed_table import KeyedTable, buckets_for


class RejectedRows(ValueError):
    """Rows that a plain INSERT does not take; nothing was inserted."""


class StrictTable:
    """Handle on one relational table folder."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None, columns: list[str] | None = None):
        """Open the table at ``path``, creating it when missing: empty, or over the Parquet table at ``base``.

        The base is read in place and never written.  ``columns`` leaves out columns of a new table.
        """
        schema = T.StructType([RELATIONAL[c] for c in columns or RELATIONAL_FIELDS])
        rows = spark.read.schema(schema).parquet(base).count() if base else 0
        lookup = "accountnumber" if "accountnumber" in schema.fieldNames() else "transactionId"
        self.store = KeyedTable.open(spark, path, buckets_for(rows), base=base, schema=schema, lookup=lookup)

    def batch_done(self, writer: str, batch: int) -> bool:
        """True when this writer's batch has been inserted."""
        return self.store.has_load(f"{writer}-{batch}")

    def insert(self, rows: DataFrame, marker: tuple[str, int] | None = None) -> bool:
        """Insert all rows, or raise ``RejectedRows`` and insert none.

        With ``marker=(writer, batch)``, a batch that is in the table already is skipped and ``False`` returned.
        """
        if marker is not None and self.batch_done(*marker):
            return False
        offered = rows.agg(F.count(F.lit(1)).alias("rows"), F.count("transactionId").alias("ids")).first()
        if offered["ids"] < offered["rows"]:
            raise RejectedRows(f"{offered['rows'] - offered['ids']} rows without an id")
        split = self.store.new_rows(rows, [F.col("transactionId")])
        try:
            if split.distinct_ids < offered["rows"]:
                raise RejectedRows(f"{offered['rows'] - split.distinct_ids} rows repeat an id")
            if not split.held.isEmpty():
                raise RejectedRows("an id is in the table already")
            self.store.append_load(split.first, "-".join(map(str, marker)) if marker else None, split.distinct_ids)
        finally:
            split.release()
        return True

    def read(self) -> DataFrame:
        """Every row."""
        return self.store.read()

    def scan(self, splits: int = 8) -> DataFrame:
        """Every row once, dealt to ``splits`` tasks by ranges of the key."""
        return self.read().repartitionByRange(splits, "transactionId")

    def find_by_account(self, account: str | None) -> DataFrame:
        """Rows of one account, exact match; the scan skips row groups without it.  Null matches nothing."""
        return self.store.find_by_account(account)
