"""Arrays that tasks write to the cluster's shared folder and workers map into memory."""

from __future__ import annotations

import io
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.workspace import new_run_dir


def new_array_dir(spark: SparkSession, name: str) -> str:
    """A new shared folder, as a URI that workers understand."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, name))
    return str(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path))


def write_array(uri: str, values: np.ndarray) -> None:
    """Write under a passing name, then rename: a task that is run again leaves the same whole file."""
    store, path = fs.FileSystem.from_uri(uri)
    data = io.BytesIO()
    np.save(data, values)
    passing = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        out.write(data.getbuffer())
    store.move(passing, path)


def map_array(uri: str) -> np.ndarray:
    """The array, read page by page as it is used.

    A file in a store that cannot be mapped is first copied to a temporary file without a name,
    which goes with the worker.
    """
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.seek(0)
        np.lib.format.read_magic(copy)
        shape, _, dtype = np.lib.format.read_array_header_1_0(copy)
        if not np.prod(shape):
            return np.zeros(shape, dtype)
        return np.memmap(copy, dtype, "r", copy.tell(), shape)


class Lookup:
    """Rows of whole numbers by their first column, a hash, for workers to look up without a shuffle.

    The rows are written in sorted ranges when the object is made; only the files' names go to workers,
    and each maps the ranges that it meets.
    """

    def __init__(self, rows: DataFrame, name: str):
        spark = rows.sparkSession
        self.width, self.ranges = len(rows.columns), int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._folder = folder = new_array_dir(spark, name)
        self._mapped: dict[int, np.ndarray] = {}
        ranges = self.ranges

        def write(table: pa.Table) -> pa.Table:
            columns = np.stack([column.to_numpy() for column in table.columns])
            i = int(columns[0, 0]) % ranges
            write_array(f"{folder}/{i}.npy", columns[:, np.lexsort(columns[::-1])])
            return pa.table({"range": pa.array([i], pa.int32())})

        written = rows.groupBy(F.pmod(F.col(rows.columns[0]), F.lit(ranges))).applyInArrow(write, "range int")
        self._written = {row["range"] for row in written.collect()}

    def __call__(self, key: int) -> np.ndarray:
        """The other columns of all rows with this key, in order."""
        i = key % self.ranges
        if i not in self._written:
            return np.zeros((self.width - 1, 0), np.int64)
        if i not in self._mapped:
            self._mapped[i] = map_array(f"{self._folder}/{i}.npy")
        keys = self._mapped[i][0]
        return self._mapped[i][1:, np.searchsorted(keys, key) : np.searchsorted(keys, key, "right")]
