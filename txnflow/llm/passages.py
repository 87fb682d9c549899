"""Removal of passages that stand elsewhere already, word for word or byte for byte.

Words: each window of 20 words is an edge of a de Bruijn graph.  Edges in a row that share an anchor
have one way through it and are kept as one path; where a path stands in several places, the
coordinates of its edges tell the first place from the others.

Bytes: of equal documents only the first is looked at.  The distinct stretches around an anchor are laid end to
end and their suffixes are sorted.
Neighbours with a common prefix of 50 bytes are the same string, and it stays in its first document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txnflow.llm.arrays import Lookup
from txnflow.llm.repeats import Repeated, Units, repeated_anchors, row_keys, spans, stretches
from txnflow.llm.suffixes import common_prefixes, suffix_array
from txnflow.llm.text import mix, runs, slices, utf8, words
from txnflow.workspace import checkpoint_root

WINDOW_WORDS, _RUN_WORDS = 20, 8
WINDOW_BYTES, _RUN_BYTES = 50, 24
#: There is a group of pieces to judge for so many bytes of text.
GROUP_BYTES = 1_000_000

_SPANS = "doc_id long, whole long, start long, end long"
_LAST_ID = (1 << 63) - 1


def _word_units(texts: pa.Array) -> Units:
    found = words(*utf8(texts))
    return Units(np.searchsorted(found.text, np.arange(len(texts) + 1)), runs(found.hash, _RUN_WORDS))


def _byte_units(texts: pa.Array) -> Units:
    data, begins = utf8(texts)
    n = max(0, len(data) - _RUN_BYTES + 1)
    eights = np.ndarray((max(0, len(data) - 7),), "<u8", data.tobytes() if len(data) > 7 else bytes(8), 0, (1,))
    hashes = np.zeros(n, np.uint64)
    for k in range(0, _RUN_BYTES, 8):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + eights[k : k + n]
        hashes ^= hashes >> np.uint64(29)
    return Units(begins, mix(hashes))


def _rows(docs: DataFrame) -> DataFrame:
    """Rows with the same id are told apart by a hash of the text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("whole", F.xxhash64("text"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Spans of words in windows of 20 that also start earlier, in a smaller ``doc_id`` or before in the text."""
    rows = _rows(docs)
    folder, ranges = repeated_anchors(rows, _word_units, WINDOW_WORDS, _RUN_WORDS)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = Repeated(folder, ranges)
        for batch in slices(batches):
            found = words(*utf8(batch.column("text")))
            units = Units(np.searchsorted(found.text, np.arange(batch.num_rows + 1)), runs(found.hash, _RUN_WORDS))
            own = stretches(units, WINDOW_WORDS, _RUN_WORDS)
            keep = repeated(own.anchor)
            edges = runs(found.hash, WINDOW_WORDS).view(np.int64)
            text, count, start = own.text[keep], own.count[keep], own.start[keep]
            offsets = np.append(0, np.cumsum(count))
            at = np.arange(offsets[-1]) + np.repeat(units.begins[text] + start - offsets[:-1], count)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(edges[at]))
            ids, whole = row_keys(batch), batch.column("whole").to_numpy()
            yield pa.record_batch([own.anchor[keep].view(np.int64), ids[text], whole[text], start, lists], ["anchor", "doc_id", "whole", "start", "edges"])

    def later(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("edges").combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lists)), lengths)
        position = table.column("start").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        edges, ids = lists.flatten().to_numpy(), table.column("doc_id").to_numpy()
        order = np.lexsort((position, ids[row], edges))
        again = np.zeros(len(edges), bool)
        again[order[1:]] = edges[order[1:]] == edges[order[:-1]]
        return _span_table(table, *spans(row[again], position[again], WINDOW_WORDS))

    kept = rows.mapInArrow(paths, "anchor long, doc_id long, whole long, start long, edges array<long>")
    return _by_group(kept, later)


def _span_table(table: pa.Table, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    ids, whole = table.column("doc_id").to_numpy()[row], table.column("whole").to_numpy()[row]
    return pa.table([ids, whole, start, end], ["doc_id", "whole", "start", "end"])


def _by_group(stretches_: DataFrame, judge: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Judge the stretches of each of many groups of anchors together."""
    groups = int(stretches_.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return stretches_.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(judge, _SPANS)


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Spans of UTF-8 bytes in strings of 50 that also start in a document with a smaller ``doc_id``."""
    checkpoint_root(docs.sparkSession)
    rows = _rows(docs)
    copies = _later_copies(rows).checkpoint()
    rows = _without_copies(rows, Lookup(copies.select(_row_hash(), "doc_id"), "copies"))
    folder, ranges = repeated_anchors(rows, _byte_units, WINDOW_BYTES, _RUN_BYTES)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Each slice with its stretches: anchor, text, start, a hash of the piece, and the piece."""
        repeated = Repeated(folder, ranges)
        for batch in slices(batches):
            data, begins = utf8(batch.column("text"))
            own = stretches(_byte_units(batch.column("text")), WINDOW_BYTES, _RUN_BYTES)
            keep = repeated(own.anchor)
            text, start = own.text[keep], own.start[keep]
            first = begins[text] + start
            whole = data.tobytes()
            strings = [whole[a:b] for a, b in zip(first.tolist(), (first + own.count[keep] + WINDOW_BYTES - 1).tolist(), strict=True)]
            form = np.fromiter(map(xxh64_intdigest, strings), np.uint64, len(strings)).view(np.int64)
            yield batch, own.anchor[keep].view(np.int64), text, start, form, strings

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece with its first document, once for a slice, and if it is common, once for the task."""
        common: dict[int, int] = {}
        for batch, anchor, text, _, form, strings in pieces(batches):
            ids = row_keys(batch)[text]
            order = np.lexsort((ids, form))
            begin = np.flatnonzero(np.append(True, form[order][1:] != form[order][:-1])[: len(order)])
            at, size = order[begin], np.diff(np.append(begin, len(order)))
            last = np.where(size > 1, _LAST_ID, ids[at])
            new = np.ones(len(at), bool)
            for i in np.flatnonzero(size > 1).tolist():
                key, doc = int(form[at[i]]), int(ids[at[i]])
                new[i] = doc < common.get(key, _LAST_ID + 1)
                if new[i]:
                    common[key] = doc
            at, last = at[new], last[new]
            yield pa.record_batch([anchor[at], form[at], pa.array([strings[i] for i in at.tolist()], pa.binary()), ids[at], last], ["anchor", "form", "piece", "first", "last"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, anchor, text, start, form, _ in pieces(batches):
            yield pa.record_batch([anchor, form, row_keys(batch)[text], batch.column("whole").to_numpy()[text], start], ["anchor", "form", "doc_id", "whole", "start"])

    # however often a piece occurs, it is judged once; its occurrences meet the verdict without their bytes
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    distinct = rows.mapInArrow(forms, "anchor long, form long, piece binary, first long, last long")
    judged = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(_first_holders, "anchor long, form long, begin int, end int, holder long")
    found = rows.mapInArrow(places, "anchor long, form long, doc_id long, whole long, start long")
    found = found.join(judged, ["anchor", "form"]).where("doc_id > holder")
    return found.select("doc_id", "whole", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end")).union(copies)


def _first_holders(table: pa.Table) -> pa.Table:
    """For parts of distinct pieces, the first document with the same strings of 50 bytes.

    Parts are left out where no document with the piece comes after that one.
    """
    table = table.combine_chunks()
    form, first, last = (table.column(name).to_numpy() for name in ("form", "first", "last"))
    order = np.lexsort((first, form))
    begin = np.flatnonzero(np.append(True, form[order][1:] != form[order][:-1]))
    first, last, at = first[order][begin], np.maximum.reduceat(last[order], begin), order[begin]
    form, anchor, piece = form[at], table.column("anchor").to_numpy()[at], table.column("piece").combine_chunks().take(pa.array(at))
    sizes = pc.binary_length(piece).to_numpy().astype(np.int64)
    least = np.repeat(first, sizes)
    _, kind, kinds = np.unique(anchor, return_inverse=True, return_counts=True)
    varied = kinds[kind] > 1  # a piece alone with its anchor has no string in common with others
    least[np.repeat(varied, sizes)] = _first_documents(piece.filter(pa.array(varied)), first[varied])
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    counts = (place <= sizes[of] - WINDOW_BYTES) & (least < last[of])
    of, place, least = of[counts], place[counts], least[counts]
    new = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1) | (least[1:] != least[:-1]))[: len(of)])
    end = place[np.append(new[1:], len(of)) - 1] + WINDOW_BYTES if len(of) else place
    return pa.table([anchor[of[new]], form[of[new]], place[new].astype(np.int32), end.astype(np.int32), least[new]], ["anchor", "form", "begin", "end", "holder"])


def _later_copies(rows: DataFrame) -> DataFrame:
    """The whole span of every text that a smaller ``doc_id`` has too.

    Texts are compared by two hashes; should different ones agree on the first, none counts as a copy.
    """
    marked = rows.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "whole", F.hash("text").alias("check"), F.octet_length("text").cast("long").alias("end"))
    marked = marked.where(F.col("end") >= WINDOW_BYTES)
    firsts = marked.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("check").alias("low"), F.max("check").alias("high"))
    firsts = firsts.where("first < last and low = high").select("whole", "first")
    return marked.join(firsts, "whole").where("doc_id > first").select("doc_id", "whole", F.lit(0).cast("long").alias("start"), "end")


def _row_hash() -> Column:
    return F.xxhash64(F.coalesce("doc_id", F.lit(_LAST_ID)), "whole").alias("row")


def _without_copies(rows: DataFrame, copies: Lookup) -> DataFrame:
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("row").to_pylist(), row_keys(batch).tolist(), strict=True)
            yield batch.filter(pa.array([own not in copies(row)[0] for row, own in pairs], pa.bool_())).select(["doc_id", "text", "whole"])

    return rows.withColumn("row", _row_hash()).mapInArrow(first, "doc_id long, text string, whole long")


def _first_documents(pieces: pa.Array, document: np.ndarray) -> np.ndarray:
    """For each byte, the smallest document of any piece with the same 50 bytes from there."""
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    least = np.repeat(document, sizes)
    order = suffix_array(data)
    order = order[room[order] >= WINDOW_BYTES]
    if len(order):
        group = np.flatnonzero(common_prefixes(data, order, WINDOW_BYTES) < WINDOW_BYTES)
        least[order] = np.repeat(np.minimum.reduceat(least[order], group), np.diff(np.append(group, len(order))))
    return least


def without(docs: DataFrame, found: DataFrame, cut: Callable[[str, list], dict], kind: str) -> DataFrame:
    """``doc_id`` and, from ``cut``, what is left of every text without its spans.

    The spans go to the texts, which are much larger and stay where they are.
    """
    removed = Lookup(found.select(_row_hash(), "doc_id", "start", "end"), "spans")
    fields = pa.schema([("doc_id", pa.int64()), *((name, pa.binary() if type_ == "binary" else pa.int64()) for name, type_ in (x.split() for x in kind.split(", ")))])

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, row, own in zip(batch.column("text"), batch.column("row").to_pylist(), row_keys(batch).tolist(), strict=True):
                ids, *spans_ = removed(row)
                out.append(cut(text.as_py(), list(zip(*(x[ids == own].tolist() for x in spans_), strict=True))))
            ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist([{"doc_id": i, **x} for i, x in zip(ids, out, strict=True)], fields)

    return _rows(docs).withColumn("row", _row_hash()).mapInArrow(left, f"doc_id long, {kind}")


def _joined(removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in removed:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _cut(units: bytes | list[bytes], removed: list[tuple[int, int]]) -> list:
    kept, done = [], 0
    for start, end in removed:
        kept.append(units[done:start])
        done = end
    return [*kept, units[done:]]


def _cut_bytes(text: str, removed: list[tuple[int, int]]) -> dict:
    data, removed = text.encode(), _joined(removed)
    return {"n_bytes": len(data), "n_removed": sum(b - a for a, b in removed), "n_spans": len(removed), "kept": b"".join(_cut(data, removed))}


def _cut_words(text: str, removed: list[tuple[int, int]]) -> dict:
    own, removed = text.encode().split(), _joined(removed)
    kept = b" ".join(word for part in _cut(own, removed) for word in part)
    return {"n_words": len(own), "n_removed": sum(b - a for a, b in removed), "kept": kept}


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of each ``text``.

    A byte goes when it is in a string of 50 bytes that also starts in a document with a smaller
    ``doc_id``.  Null and empty texts are empty; rows with one ``doc_id`` never take from each other;
    a null ``doc_id`` counts as the largest.  What is left may end within a character.
    """
    return without(docs, repeated_bytes(docs), _cut_bytes, "n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left of each ``text``, joined by spaces.

    A word goes when it is in a window of 20 words that also starts earlier: in a document with a
    smaller ``doc_id``, or before in the same one.  Null, empty and blank texts have no words.
    """
    return without(docs, repeated_words(docs), _cut_words, "n_words long, n_removed long, kept binary")
