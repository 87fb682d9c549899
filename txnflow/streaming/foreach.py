"""Hand streamed rows to user code on the executors, one writer per partition and epoch.

``writeStream.foreach`` calls ``open(partition_id, epoch_id)``, then ``process(row)`` for each
row, then ``close(error)``.  ``JsonLinesWriter`` is a ready-made writer that records every row
it receives as a JSON line in a shared folder, one file per call of ``open``.
"""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

from pyarrow import fs as pafs

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class JsonLinesWriter:
    """Foreach writer recording rows as JSON lines under a folder every executor can reach.

    The folder may be a local path or a file-system URI (``hdfs://``, ``s3://``, ...); it is
    resolved on the executors with Arrow's file systems.  Each ``open`` writes its own file.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        filesystem, root = pafs.FileSystem.from_uri(self.folder if "://" in self.folder else "file://" + self.folder)
        filesystem.create_dir(root, recursive=True)
        name = f"part-{epoch_id:08d}-{partition_id:05d}-{uuid.uuid4().hex[:8]}.jsonl"
        self._out = filesystem.open_output_stream(f"{root}/{name}")
        return True

    def process(self, row) -> None:
        record = {k: (str(v) if isinstance(v, Decimal) else v) for k, v in row.asDict().items()}
        self._out.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None


def start_foreach(rows: DataFrame, writer, checkpoint: str, available_now: bool = True, parallelism: int | None = None) -> StreamingQuery:
    """Start a streaming query handing each row of ``rows`` to ``writer`` on the executors.

    ``parallelism`` spreads each micro-batch over that many writer tasks, for sources with
    fewer splits than cores; writers are often bound by the client they call, not by Spark.
    """
    if parallelism:
        rows = rows.repartition(parallelism)
    stream = rows.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()
