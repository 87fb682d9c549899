"""Windows of text that occur more than once, found without comparing documents with each other.

Every window is dealt by its anchor, the smallest hash of a short run inside it.  Equal windows have
equal anchors, and neighbouring windows mostly share one, so a stretch of them travels as one row.
Only stretches whose anchor occurs twice in the corpus travel at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnflow.llm.arrays import map_array, new_array_dir, write_array
from txnflow.llm.text import mix, slices

_HIGH = np.uint64(0xFFFFFFFF00000000)


class Units(NamedTuple):
    """The words or bytes of several texts: where each text begins, and hashes of the short runs."""

    begins: np.ndarray
    runs: np.ndarray


class Stretches(NamedTuple):
    """Consecutive windows with one anchor: its hash, the text's number, first unit, how many windows."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray


def stretches(units: Units, window: int, run: int) -> Stretches:
    """All windows of ``window`` units within one text, as stretches."""
    width, begins = window - run + 1, units.begins
    if len(units.runs) < width:
        none = np.zeros(0, np.int64)
        return Stretches(none.astype(np.uint64), none, none, none)
    least, have = (units.runs & _HIGH) | np.arange(len(units.runs), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    at = (least & ~_HIGH).astype(np.int64)
    fits = np.zeros(len(at) + 1, np.int32)
    sizes = np.diff(begins) - window + 1
    np.add.at(fits, begins[:-1][sizes > 0], 1)
    np.add.at(fits, (begins[:-1] + sizes)[sizes > 0], -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = fits.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~fits[:-1]
    heads = begins[:-1][begins[:-1] < len(new)]
    new[heads] = fits[heads]
    first = np.flatnonzero(new)
    count = np.add.reduceat(fits.astype(np.int64), first) if len(first) else first
    text = np.searchsorted(begins, first, "right") - 1
    return Stretches(units.runs[at[first]], text, first - begins[text], count)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def repeated_anchors(docs: DataFrame, read: Callable[[pa.Array], Units], window: int, run: int) -> tuple[str, int]:
    """Write the sorted hashes of all anchors that occur twice; the folder and its number of ranges.

    An anchor is the smallest of many hashes, so it is hashed again to spread over the ranges.  Within
    a range half of the hash is enough: should two anchors share it, both just travel needlessly.
    """
    spark = docs.sparkSession
    ranges, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), new_array_dir(spark, "anchors")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own, n = np.unique(mix(stretches(read(batch.column("text")), window, run).anchor), return_counts=True)
            own = np.repeat(own, np.minimum(n, 2))
            edges = np.searchsorted(_range_of(own, ranges), np.arange(ranges + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(own.astype(np.uint32).view(np.int32)))
            yield pa.record_batch([np.arange(ranges, dtype=np.int32), lists], ["range", "anchors"])

    def write(table: pa.Table) -> pa.Table:
        i = table.column("range")[0].as_py()
        every = np.sort(np.concatenate([x.flatten().to_numpy() for x in table.column("anchors").chunks]).view(np.uint32))
        write_array(f"{folder}/{i}.npy", np.unique(every[1:][every[1:] == every[:-1]]))
        return pa.table({"range": pa.array([i], pa.int32())})

    rows = docs.select("text").mapInArrow(anchors, "range int, anchors array<int>")
    written = {row["range"] for row in rows.groupBy("range").applyInArrow(write, "range int").collect()}
    for i in set(range(ranges)) - written:
        write_array(f"{folder}/{i}.npy", np.zeros(0, np.uint32))
    return folder, ranges


class Repeated:
    """Which anchors occur twice, from the mapped files."""

    def __init__(self, folder: str, ranges: int):
        self.ranges, self._files = ranges, [f"{folder}/{i}.npy" for i in range(ranges)]
        self._mapped: dict[int, np.ndarray] = {}

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        own, at = np.unique(mix(anchors), return_inverse=True)
        found, edges = np.zeros(len(own), bool), np.searchsorted(_range_of(own, self.ranges), np.arange(self.ranges + 1))
        for i in np.flatnonzero(np.diff(edges)):
            if i not in self._mapped:
                self._mapped[i] = map_array(self._files[i])
            if len(known := self._mapped[i]):
                part = own[edges[i] : edges[i + 1]].astype(np.uint32)
                found[edges[i] : edges[i + 1]] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
        return found[at]


def row_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Document ids (null: after all others) to order rows by."""
    ids = batch.column("doc_id").cast(pa.int64())
    return ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def spans(row: np.ndarray, position: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows at ascending positions of each row, joined where they touch: row, first unit, end."""
    if not len(row):
        return row, position, position
    new = np.append(True, (row[1:] != row[:-1]) | (position[1:] > position[:-1] + window))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(row) - 1)
    return row[new], position[new], position[last] + window

