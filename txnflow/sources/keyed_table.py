"""Keyed stores: append-only Parquet tables, unique on ``transactionId``.

Layout::

    <table>/_txnflow_table.json                      bucket count, base table, columns
    <table>/load_id=<id>/account_bucket=<n>/*.parquet one folder per committed load
    <table>/_generations/<n>/...                      the same again, after the n-th compaction
    <table>/_staging/...                              what is being written (readers skip it)

* **Existing tables are taken as they are.**  A store may have a Parquet table as its base.  It is
  read where it lies and never written; new rows go to the store's own loads.
* **Lookups read one bucket.**  Loads are partitioned by ``pmod(xxhash64(accountNumber), N)``
  and sorted by account inside each file, so an account lookup prunes to one partition folder
  and, inside it, to the row groups whose statistics hold the account.  In the base, the account
  filter goes to the row groups.
* **First write wins.**  A row is added only when its id is not stored yet; among copies in
  one batch the lowest arrival order wins.  Stored rows are never changed or removed.
* **All-or-nothing loads.**  A load is written to ``_staging`` and published by renaming its
  folder into place, which is atomic on POSIX file systems and HDFS.  Readers see all of a load
  or none of it, and a load id is published at most once, so a retried batch is a no-op.
  This allows one writer per table.
* **Compaction** writes base and loads as one new generation, published by one rename too.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import workspace
from txnflow.schemas import TRANSACTION, TRANSACTION_FIELDS

META_FILE = "_txnflow_table.json"
STAGING = "_staging"
GENERATIONS = "_generations"
DEFAULT_BUCKETS = 64
# Bucket sizing: about this many rows per bucket, within these bounds.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 4096
# Largest batch of new rows whose keys are broadcast to probe the stored keys without a shuffle.
BROADCAST_KEY_LIMIT = 500_000
# Writes of at most this many rows spread their files over all cores by a fixed repartition;
# larger ones rebalance with AQE, which splits a hot account's bucket over several tasks.
SMALL_WRITE_ROWS = 1_000_000

#: ``load_id`` of the rows of the base table.
BASE_LOAD = "base"

#: An id as two columns that are never null, so that null equals null in a plain join.  Rows grouped by them
#: lie where a join on them needs them, and are not shuffled again.
ID_KEY = ["_id", "_no_id"]


def storage_schema(rows: T.StructType) -> T.StructType:
    """Columns of a store's files: the rows' own and the two folder names."""
    return T.StructType([*rows.fields, T.StructField("load_id", T.StringType()), T.StructField("account_bucket", T.IntegerType())])


STORAGE = storage_schema(TRANSACTION)


@dataclass
class BatchSplit:
    """A batch split against the store: new first copies, ids already held, and sizes."""

    new: DataFrame
    held: DataFrame
    first: DataFrame
    distinct_ids: int
    cached: list[DataFrame]

    def release(self) -> None:
        """Drop what is cached once the batch is written."""
        for rows in self.cached:
            rows.unpersist()


@dataclass
class InsertOutcome:
    """What one insert did: the rows it added and the batch ids that were already stored."""

    added: DataFrame
    held: DataFrame


def account_bucket(account: Column, buckets: int) -> Column:
    """Storage bucket of an account number."""
    return F.pmod(F.xxhash64(account), F.lit(buckets)).cast("int")


def buckets_for(rows: int) -> int:
    """Bucket count for a store expected to hold ``rows``: a power of two near
    ``rows / ROWS_PER_BUCKET``, between ``MIN_BUCKETS`` and ``MAX_BUCKETS``.

    Few buckets keep small stores from splitting every load into many tiny files; many buckets
    keep an account lookup on a large store to a small slice of it.
    """
    want = max(1, -(-rows // ROWS_PER_BUCKET))
    n = 1 << (want - 1).bit_length()
    return max(MIN_BUCKETS, min(MAX_BUCKETS, n))


def to_id_key(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``transactionId`` turned into the columns ``ID_KEY``."""
    key = {"_id": F.coalesce("transactionId", F.lit("")), "_no_id": F.col("transactionId").isNull()}
    return rows.withColumns(key).drop("transactionId")


def from_id_key(rows: DataFrame) -> DataFrame:
    """``rows`` with ``transactionId`` in place of the columns ``ID_KEY``."""
    return rows.withColumn("transactionId", F.when(~F.col("_no_id"), F.col("_id"))).drop(*ID_KEY)


def first_copies(rows: DataFrame, order: list[Column], extra: tuple[str, ...] = (), fields: list[str] = TRANSACTION_FIELDS, by_key: bool = False) -> DataFrame:
    """One row per ``transactionId`` (null is one group): the copy that is lowest in ``order``.

    ``extra`` columns travel with the chosen copy.  This is an aggregate, so it combines
    map-side and a hot id costs no more than any other.  With ``by_key``, ids come as ``ID_KEY``.
    """
    columns = [*fields, *extra]
    payload = F.struct(*[c for c in columns if c != "transactionId"])
    first = (
        to_id_key(rows.select("transactionId", payload.alias("_row"), F.struct(*order).alias("_order")))
        .groupBy(*ID_KEY)
        .agg(F.min_by("_row", "_order").alias("_first"))
        .select(*ID_KEY, "_first.*")
    )
    return first if by_key else from_id_key(first).select(*columns)


class KeyedTable:
    """Handle on one keyed store folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: dict[str, dict] = {}
        self.schema = T.StructType.fromJson(self._info()["schema"])
        self.fields = self.schema.fieldNames()
        self.lookup = self._info()["lookup"]

    # ---------------------------------------------------------------- opening

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        buckets: int = DEFAULT_BUCKETS,
        create: bool = True,
        base: str | None = None,
        schema: T.StructType = TRANSACTION,
        lookup: str = "accountNumber",
    ) -> "KeyedTable":
        """Open the store at ``path``, creating it when missing: empty, or over the table at ``base``.

        ``base`` is a Parquet file or folder whose ids are unique.  It stays where it is and must not
        change.  The other settings, too, only apply to a new store; an existing one knows its own.
        """
        meta = f"{path.rstrip('/')}/{META_FILE}"
        if not workspace.exists(spark, meta):
            if not create:
                raise FileNotFoundError(f"no keyed table at {path}")
            workspace.mkdirs(spark, path)
            info = {"buckets": buckets, "base": base, "key": "transactionId", "lookup": lookup, "schema": schema.jsonValue()}
            workspace.write_json(spark, meta, info)
        return cls(spark, path)

    def _root(self) -> str:
        """The folder of the latest generation."""
        generations = workspace.list_dirs(self.spark, f"{self.path}/{GENERATIONS}")
        return f"{self.path}/{GENERATIONS}/{generations[-1]}" if generations else self.path

    def _info(self, root: str | None = None) -> dict:
        root = root or self._root()
        if root not in self._known:
            self._known[root] = workspace.read_json(self.spark, f"{root}/{META_FILE}")
        return self._known[root]

    @property
    def buckets(self) -> int:
        return int(self._info()["buckets"])

    # ---------------------------------------------------------------- reading

    def _scan(self) -> DataFrame:
        root = self._root()
        info = self._info(root)
        rows = self.spark.read.schema(storage_schema(self.schema)).option("basePath", root).parquet(root)
        if not info["base"]:
            return rows
        base = self.spark.read.schema(self.schema).parquet(info["base"])
        bucket = account_bucket(F.col(self.lookup), int(info["buckets"]))
        return base.select("*", F.lit(BASE_LOAD).alias("load_id"), bucket.alias("account_bucket")).union(rows)

    def read(self) -> DataFrame:
        """Every stored row."""
        return self._scan().select(*self.fields)

    def read_with_load(self) -> DataFrame:
        """Every stored row with the ``load_id`` that added it."""
        return self._scan().select(*self.fields, "load_id")

    def read_load(self, load_id: str) -> DataFrame:
        """The rows one committed load added."""
        return self._scan().where(F.col("load_id") == load_id).select(*self.fields)

    def register(self, view: str = "transactions") -> str:
        """Expose the store to SQL as a temporary view; returns the view name."""
        self._scan().createOrReplaceTempView(view)
        return view

    def bucket(self, account: Column) -> Column:
        return account_bucket(account, self.buckets)

    def find_by_account(self, account: str | None) -> DataFrame:
        """All stored rows of one account, exact match; reads only that account's bucket."""
        value = F.lit(account).cast("string")
        return (
            self._scan()
            .where((F.col("account_bucket") == self.bucket(value)) & (F.col(self.lookup) == value))
            .select(*self.fields)
        )

    def find_by_account_sql(self, account: str | None, view: str = "transactions") -> DataFrame:
        """The same lookup through SQL, the account bound as a named parameter."""
        self.register(view)
        return self.spark.sql(
            f"SELECT {', '.join(self.fields)} FROM {view} "
            f"WHERE account_bucket = CAST(pmod(xxhash64(CAST(:account AS STRING)), {self.buckets}) AS INT) "
            f"AND {self.lookup} = :account",
            args={"account": account},
        )

    def row_count(self) -> DataFrame:
        """One row, ``rows``: the number of stored rows (0 for an empty store)."""
        return self._scan().agg(F.count(F.lit(1)).cast("bigint").alias("rows"))

    def bucket_counts(self) -> DataFrame:
        """Stored rows per bucket, the store's per-partition entry counts."""
        return self._scan().groupBy("account_bucket").agg(F.count(F.lit(1)).alias("rows"))

    def load_ids(self) -> list[str]:
        """Loads since the last compaction."""
        return [d.split("=", 1)[1] for d in workspace.list_dirs(self.spark, self._root()) if d.startswith("load_id=")]

    def stored_ids(self, load_ids: list[str]) -> DataFrame:
        """Key column of the base and the given committed loads, as ``_stored_id``.

        Pinning the loads makes the result independent of loads published later, so a
        recomputed plan gives the same answer.
        """
        scan = self._scan().where(F.col("load_id").isin([BASE_LOAD, *load_ids]))
        return scan.select(F.col("transactionId").alias("_stored_id"))

    def has_load(self, load_id: str) -> bool:
        return workspace.exists(self.spark, f"{self._root()}/load_id={load_id}")

    # ---------------------------------------------------------------- writing

    def _write(self, rows: DataFrame, folder: str, buckets: int, expected_rows: int | None = None) -> None:
        """Write rows to a new folder by bucket.

        ``expected_rows`` is a known upper bound of the row count, when there is one.
        """
        shaped = rows.select(*self.fields).withColumn("account_bucket", account_bucket(F.col(self.lookup), buckets))
        if expected_rows is not None and expected_rows <= SMALL_WRITE_ROWS:
            # Small and bounded: one task per core, each writing its share of the folders.
            shaped = shaped.repartition(self.spark.sparkContext.defaultParallelism, "account_bucket")
        else:
            shaped = shaped.hint("rebalance", "account_bucket")
        shaped = shaped.sortWithinPartitions("account_bucket", self.lookup, "transactionId")
        shaped.write.mode("errorifexists").partitionBy("account_bucket").parquet(folder)

    def _stage(self, rows: DataFrame, expected_rows: int | None = None) -> str:
        """Write a load under ``_staging``; returns the folder."""
        staging = f"{self.path}/{STAGING}/{uuid.uuid4().hex}"
        self._write(rows, staging, self.buckets, expected_rows)
        return staging

    def _publish(self, staged: str, load_id: str) -> bool:
        """Move a staged load into place; False when that load id is already published."""
        target = f"{self._root()}/load_id={load_id}"
        if workspace.exists(self.spark, target):
            workspace.delete_own(self.spark, staged)
            return False
        if not workspace.rename(self.spark, staged, target):
            raise RuntimeError(f"could not publish load {load_id} of {self.path}")
        return True

    def append_load(self, rows: DataFrame, load_id: str | None = None, expected_rows: int | None = None) -> str:
        """Write rows as one all-or-nothing load, without any key check; returns the load id.

        Meant for rows already known to be new, such as the first load of an empty store.
        """
        load_id = load_id or uuid.uuid4().hex
        if self.has_load(load_id):
            return load_id
        staged = self._stage(rows, expected_rows)
        self._publish(staged, load_id)
        return load_id

    def new_rows(self, rows: DataFrame, order: list[Column], extra: tuple[str, ...] = (), broadcast_limit: int = BROADCAST_KEY_LIMIT) -> BatchSplit:
        """Split a batch into its new first copies and the stored ids it repeats.

        The result holds the new rows to add (one per new id, with ``extra``), the distinct
        batch ids already stored (broadcast-hinted when the batch is within ``broadcast_limit``,
        since they are at most that many), all first copies and their count, an upper bound of the
        new rows.  First copies and stored ids are cached, so however often a caller uses the
        result, the store is scanned once; call ``release`` when done.
        Ids compare exactly and null-safely.  A batch of at most ``broadcast_limit`` distinct ids
        broadcasts its keys to probe the stored key column, so the store is scanned but never
        shuffled; a larger batch falls back to a sort-merge anti join on the key.
        """
        first = first_copies(rows, order, extra, self.fields, by_key=True).persist()
        distinct_ids = first.count()
        stored = to_id_key(self.stored_ids(self.load_ids()).withColumnRenamed("_stored_id", "transactionId"))
        hint = F.broadcast if distinct_ids <= broadcast_limit else lambda ids: ids
        held = stored.join(hint(first.select(*ID_KEY)), ID_KEY, "left_semi").persist()
        new = first.join(hint(held), ID_KEY, "left_anti")
        return BatchSplit(from_id_key(new), hint(from_id_key(held)), from_id_key(first), distinct_ids, [first, held])

    def insert_if_absent(self, rows: DataFrame, order: list[Column], load_id: str | None = None, broadcast_limit: int = BROADCAST_KEY_LIMIT) -> InsertOutcome:
        """Add the first copy of every id of ``rows`` that the store does not hold, as one load.

        ``order`` names the arrival order (for example partition and offset, or queued_at).
        Rerunning with the same ``load_id`` after it was published does nothing.
        """
        load_id = load_id or uuid.uuid4().hex
        if self.has_load(load_id):
            return InsertOutcome(self.read_load(load_id), self.spark.createDataFrame([], "transactionId string"))
        split = self.new_rows(rows, order, broadcast_limit=broadcast_limit)
        staged = self._stage(split.new, split.distinct_ids)
        split.release()
        self._publish(staged, load_id)
        return InsertOutcome(self.read_load(load_id), split.held)

    def insert_loads(self, rows: DataFrame, load_col: str, order: list[Column], load_id: str | None = None, broadcast_limit: int = BROADCAST_KEY_LIMIT) -> InsertOutcome:
        """Apply many batches at once, in ascending ``load_col`` order, as if inserted one after another.

        The first copy of an id in (``load_col``, ``order``) order wins unless the store already holds the id.
        The new rows of all batches are one load: one write, whose files follow its size, and one
        rename, so no reader ever sees a part of any batch.
        """
        return self.insert_if_absent(rows, [F.col(load_col), *order], load_id, broadcast_limit)

    # ---------------------------------------------------------------- upkeep

    def compact(self) -> bool:
        """Write the base and all loads as one load in few files; False when there is nothing to merge.

        Readers see the old files or the new ones: the new generation appears by one rename, and a
        failure before it changes nothing.  Buckets are sized anew.  The old files stay for readers that still
        use them, and can be deleted when there are none.  Names of merged loads are forgotten; a load that
        is inserted again finds its ids stored.
        """
        root = self._root()
        info = self._info(root)
        if not info["base"] and len(self.load_ids()) < 2:
            return False
        number = 0 if root == self.path else int(root.rsplit("/", 1)[1]) + 1
        rows = self._scan()
        count = rows.count()
        staging, buckets = f"{self.path}/{STAGING}/{uuid.uuid4().hex}", buckets_for(count)
        self._write(rows, f"{staging}/load_id=compacted-{number}", buckets, count)
        workspace.write_json(self.spark, f"{staging}/{META_FILE}", {**info, "buckets": buckets, "base": None})
        workspace.mkdirs(self.spark, f"{self.path}/{GENERATIONS}")
        target = f"{self.path}/{GENERATIONS}/{number:08d}"
        if workspace.exists(self.spark, target) or not workspace.rename(self.spark, staging, target):
            raise RuntimeError(f"could not publish generation {number} of {self.path}")
        return True
