"""The relational transaction table in a database at a given JDBC address.

* **Strict, all-or-nothing inserts.**  Rows are first written in parallel by the executors to a
  staging table, then moved by one ``INSERT ... SELECT`` in one database transaction.  A
  duplicate or missing key fails that statement and nothing is inserted.
* **Exactly-once micro-batches.**  An insert may carry a (writer, batch) marker that is
  recorded in the same transaction; a marker already recorded makes a replayed batch a no-op,
  while a real duplicate still fails.
* **Parallel scans split on the key.**  A full read is cut into ranges of ``transactionId``,
  one predicate per task, so each row is read exactly once.
* **Lookups in the database.**  A lookup is a query of its own there, so only its rows are sent.

Statements issued on the driver are few and small (DDL, the final ``INSERT ... SELECT``, the
marker check); rows never pass through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.schemas import RELATIONAL, RELATIONAL_FIELDS

# Column types of the relational table: six-column layout and the five-column one without the
# account, both keyed on transactionId.
COLUMN_TYPES = {
    "transactionId": "VARCHAR(512)",
    "tranKey": "VARCHAR(32)",
    "tranDate": "VARCHAR(512)",
    "amount": "DECIMAL(31,0)",
    "accountnumber": "VARCHAR(512)",
    "tranType": "VARCHAR(8000)",
}
FIVE_COLUMN_LAYOUT = ["transactionId", "tranKey", "tranDate", "amount", "tranType"]
MARKER_TABLE = "txnflow_batches"


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _fitting(column: str) -> Column:
    """The column, failing the job where a text is longer than the table's column."""
    kind = COLUMN_TYPES.get(column, "")
    if not kind.startswith("VARCHAR"):
        return F.col(column)
    text = F.col(column).cast("string")
    too_long = F.length(text) > int(kind[8:-1])
    return F.when(too_long, F.raise_error(F.lit(f"text too long for {kind} column {column}")).cast("string")).otherwise(text).alias(column)


def key_ranges(bounds: list[str]) -> list[str]:
    """Conditions that cut a table into ranges of its key at ``bounds``, which ascend."""
    key, ranges = _q("transactionId"), []
    for low, high in zip([None, *bounds], [*bounds, None]):
        parts = [f"{key} >= {_sql_text(low)}"] if low is not None else []
        parts += [f"{key} < {_sql_text(high)}"] if high is not None else []
        ranges.append(" AND ".join(parts) or "1=1")
    return ranges


def account_query(table: str, columns: list[str], account: str | None) -> str:
    """SQL for the rows of one account.

    Many databases ignore trailing spaces when they compare texts, so the length has to agree too.
    """
    column = _q("accountnumber")
    same = "1=0" if account is None else f"{column} = {_sql_text(account)} AND CHAR_LENGTH({column}) = {len(account)}"
    return f"SELECT {', '.join(map(_q, columns))} FROM {_q(table)} WHERE {same}"


class RelationalTable:
    """Handle on one relational table reachable at a JDBC URL."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "transactions",
        properties: dict[str, str] | None = None,
        columns: list[str] | None = None,
        write_partitions: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.columns = list(columns or RELATIONAL_FIELDS)
        self.write_partitions = write_partitions

    # ---------------------------------------------------------------- statements

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction on the driver; all or none take effect."""
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def _exists(self, name: str) -> bool:
        conn = self._connection()
        try:
            rs = conn.getMetaData().getTables(None, None, name, None)
            found = bool(rs.next())
            rs.close()
            return found
        finally:
            conn.close()

    # ---------------------------------------------------------------- schema

    def create(self, if_missing: bool = True) -> None:
        """Create the table with its primary key; types come from ``COLUMN_TYPES``."""
        if if_missing and self._exists(self.table):
            return
        cols = ", ".join(
            f"{_q(c)} {COLUMN_TYPES[c]}" + (" NOT NULL PRIMARY KEY" if c == "transactionId" else "")
            for c in self.columns
        )
        self.execute(f"CREATE TABLE {_q(self.table)} ({cols})")

    def _ensure_markers(self) -> None:
        if not self._exists(MARKER_TABLE):
            self.execute(
                f"CREATE TABLE {_q(MARKER_TABLE)} ({_q('writer')} VARCHAR(256) NOT NULL, "
                f"{_q('batch')} BIGINT NOT NULL, PRIMARY KEY ({_q('writer')}, {_q('batch')}))"
            )

    def batch_done(self, writer: str, batch: int) -> bool:
        """True when a marked insert of this writer and batch has been committed."""
        self._ensure_markers()
        conn = self._connection()
        try:
            ps = conn.prepareStatement(
                f"SELECT COUNT(*) FROM {_q(MARKER_TABLE)} WHERE {_q('writer')} = ? AND {_q('batch')} = ?"
            )
            ps.setString(1, writer)
            ps.setLong(2, batch)
            rs = ps.executeQuery()
            rs.next()
            done = rs.getLong(1) > 0
            rs.close()
            ps.close()
            return bool(done)
        finally:
            conn.close()

    # ---------------------------------------------------------------- writing

    def insert(self, rows: DataFrame, marker: tuple[str, int] | None = None) -> bool:
        """Insert all rows (relational layout) in one all-or-nothing statement.

        Plain INSERT semantics: a duplicate key, a key already in the table or a null key fails
        the statement and nothing is inserted.  With ``marker=(writer, batch)`` an insert already
        recorded is skipped and ``False`` returned.
        """
        if marker is not None and self.batch_done(*marker):
            return False
        staging = f"stg_{uuid.uuid4().hex[:16]}"
        try:
            self._stage(rows.select(*self.columns), staging)
            statements = [
                f"INSERT INTO {_q(self.table)} ({self._target_cols()}) SELECT {self._source_cols()} FROM {_q(staging)}"
            ]
            if marker is not None:
                self._ensure_markers()
                writer, batch = marker
                statements.append(f"INSERT INTO {_q(MARKER_TABLE)} VALUES ({_sql_text(writer)}, {int(batch)})")
            self.execute(*statements)
        finally:
            self._drop(staging)
        return True

    def _stage(self, rows: DataFrame, staging: str) -> None:
        """Write rows in parallel from the executors into a new staging table."""
        (
            rows.select(*map(_fitting, rows.columns))
            .repartition(self.write_partitions)
            .write.mode("errorifexists")
            .option("batchsize", "1000")
            .jdbc(self.url, _q(staging), properties=self.properties)
        )

    def _drop(self, staging: str) -> None:
        if self._exists(staging):
            self.execute(f"DROP TABLE {_q(staging)}")

    def _target_cols(self) -> str:
        return ", ".join(_q(c) for c in self.columns)

    def _source_cols(self) -> str:
        return ", ".join(
            f"CAST({_q(c)} AS {COLUMN_TYPES[c]})" if COLUMN_TYPES[c].startswith("VARCHAR") else _q(c)
            for c in self.columns
        )

    # ---------------------------------------------------------------- reading

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", _q(self.table))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.option("fetchsize", "1000")

    def key_boundaries(self, splits: int) -> list[str]:
        """Up to ``splits - 1`` key values cutting the table into ranges of about equal size."""
        conn = self._connection()
        try:
            stmt = conn.createStatement()
            rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {_q(self.table)}")
            rs.next()
            n = rs.getLong(1)
            rs.close()
            bounds: list[str] = []
            for i in range(1, splits):
                off = (n * i) // splits
                if off <= 0 or off >= n:
                    continue
                rs = stmt.executeQuery(
                    f"SELECT {_q('transactionId')} FROM {_q(self.table)} ORDER BY {_q('transactionId')} "
                    f"OFFSET {off} ROWS FETCH NEXT 1 ROWS ONLY"
                )
                if rs.next():
                    bounds.append(rs.getString(1))
                rs.close()
            stmt.close()
            return list(dict.fromkeys(bounds))  # in the database's own order
        finally:
            conn.close()

    def scan(self, splits: int = 8) -> DataFrame:
        """The whole table, unfiltered, read in parallel key ranges (each row exactly once)."""
        predicates = key_ranges(self.key_boundaries(splits))
        props = dict(self.properties)
        props["fetchsize"] = "1000"
        return self._typed(self.spark.read.jdbc(self.url, _q(self.table), predicates=predicates, properties=props))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast(RELATIONAL[c].dataType).alias(c) for c in self.columns])

    def read(self) -> DataFrame:
        """The whole table through one connection, typed like the relational layout."""
        return self._typed(self._reader().load())

    def find_by_account(self, account: str | None) -> DataFrame:
        """Rows of one account, exact match, found by the database.  Null matches nothing."""
        reader = self._reader().option("dbtable", f"({account_query(self.table, self.columns, account)}) found")
        return self._typed(reader.load())
