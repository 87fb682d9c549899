"""Where jobs keep their tables, checkpoints and staging folders.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and a lost executor loses nothing.  Only a
local session without that setting gets a fresh folder of its own.  File operations go through
the Hadoop ``FileSystem`` API, so the same code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which also becomes the
    context's checkpoint directory.  A cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="txnflow-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/txnflow-runs/{name}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on POSIX file systems and HDFS; returns False when it did not happen."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging leftovers only)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_json(spark: SparkSession, path: str, obj: dict) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(obj, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def write_once(spark: SparkSession, rows: DataFrame, folder: str, part: str) -> None:
    """Write ``rows`` as ``folder/part`` unless that part exists; staged, then one rename."""
    target = f"{folder}/{part}"
    if exists(spark, target):
        return
    staged = f"{folder}/_staging/{part}-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    if not rename(spark, staged, target) and not exists(spark, target):
        raise RuntimeError(f"could not publish {target}")
