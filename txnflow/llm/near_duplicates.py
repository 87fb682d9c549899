"""Near-duplicate documents by one-permutation MinHash.

Each document's distinct word shingles are hashed once and dealt into bins; the smallest hash of each
bin makes the signature, and an empty bin borrows from a bin chosen at random but alike for all
documents.  Documents that agree on a band of bins meet in a bucket, where each is first compared with
one document of the bucket, which settles most buckets at a cost that grows with the documents.  What
is left of a bucket in several groups is then compared in full, in tiles that fit a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.components import components
from txnflow.llm.text import mix, runs, slices, utf8, words
from txnflow.workspace import checkpoint_root, new_run_dir

SHINGLE_WORDS = 5
#: Two documents are linked when they share at least so many percent of their shingles.
SIMILARITY = 85
#: A pair at the threshold misses all buckets with this chance at most; it sets the number of bands.
MISSED = 3e-7
BAND_BINS = 6
#: A side of a tile has about so many documents, and so many shingles in all, at most.
TILE_DOCUMENTS, TILE_SHINGLES = 1000, 200_000


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` lower-cased words, as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    found = words(*utf8(texts), lower=True)
    begins = np.searchsorted(found.text, np.arange(len(texts) + 1))
    hashed = {size: runs(found.hash, size)}
    out = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        n = min(size, end - begin)
        if n and n not in hashed:
            hashed[n] = runs(found.hash, n)
        out.append(np.unique(hashed[n][begin : end - n + 1]) if n else np.zeros(0, np.uint64))
    return out


def _bands(similarity: int) -> int:
    """How many bands are needed; 32 for a similarity of 85%, 50 for 80%."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(similarity, 99) / 100) ** BAND_BINS))


def _signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` minima for each set, none of which is empty."""
    least, full = np.zeros((len(sets), bins), np.uint64), np.zeros((len(sets), bins), bool)
    for i, own in enumerate(sets):
        place = ((own >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        least[i, place[first]], full[i, place[first]] = own[first], True
    row, column = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        lender = (mix((column + attempt * bins).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        lends = full[row, lender]
        least[row[lends], column[lends]] = least[row[lends], lender[lends]]
        row, column = row[~lends], column[~lends]
    return least


def _describe(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    """Per document: the number of its shingles, a hash of the whole set, its buckets, and other columns."""
    for batch in slices(batches):
        sets = shingles(batch.column("text"))
        some = [x for x in sets if len(x)]
        sizes = np.array([len(x) for x in sets], np.int64)
        whole = np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
        signatures = _signatures(some, bands * BAND_BINS).reshape(len(some), bands, BAND_BINS)
        bucket = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(some), bands))
        for k in range(BAND_BINS):
            bucket = mix(bucket * np.uint64(31) + signatures[:, :, k])
        offsets = np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))).astype(np.int32)
        buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket.reshape(-1).view(np.int64)))
        others = [name for name in batch.schema.names if name not in ("doc_id", "text")]
        columns = [batch.column("doc_id"), sizes, whole, buckets, *map(batch.column, others)]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "node", "buckets", *others])


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets are similar enough."""
    for batch in slices(batches, "text_b"):
        linked = []
        for a, b in zip(shingles(batch.column("text_a")), shingles(batch.column("text_b")), strict=True):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * shared >= similarity * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _with_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        whole = np.array([mix(x).sum(dtype=np.uint64) for x in shingles(batch.column("text"))], np.uint64)
        yield pa.record_batch([pa.array(whole.view(np.int64)), batch.column("text")], ["node", "text"])


def _texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text of each ``node`` in ``wanted``, kept in the shared folder: finding them takes a pass over all texts."""
    ids = nodes.join(wanted.select("node").distinct(), "node").select(F.col("first").alias("doc_id")).distinct()
    texts = docs.join(ids, "doc_id").select("text").mapInArrow(_with_nodes, "node long, text string")
    folder = new_run_dir(docs.sparkSession, "near-duplicates") + "/texts"
    texts.groupBy("node").agg(F.first("text").alias("text")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs of nodes that are similar enough, judged on one text of each."""
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(lambda batches: _confirm(batches, similarity), "a long, b long")


def _tile_links(tile: pa.Table, similarity: int) -> pa.Table:
    """Links that join all groups of a tile that similar documents connect, and no more than that takes.

    Every pair is compared but those within the tile's largest group.
    """
    nodes = tile.column("node").to_numpy()
    sets = [own for batch in slices(iter(tile.select(["text"]).combine_chunks().to_batches())) for own in shingles(batch.column("text"))]
    sizes = np.array([len(own) for own in sets])
    begins = np.append(0, np.cumsum(sizes))
    kinds, places = np.unique(np.concatenate(sets), return_inverse=True)
    _, group, members = np.unique(tile.column("component").to_numpy(), return_inverse=True, return_counts=True)
    links = []
    for i in np.flatnonzero(group != members.argmax()):
        own = np.zeros(len(kinds), bool)
        own[places[begins[i] : begins[i + 1]]] = True
        shared = np.add.reduceat(own[places], begins[:-1], dtype=np.int64)
        near = np.flatnonzero((100 * shared >= similarity * (sizes + sizes[i] - shared)) & (group != group[i]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(nodes[i], nodes[k]) for k in near[first]]
        group[np.isin(group, joined)] = group[i]
    return pa.table([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def _links_left(met: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Links between the ``groups`` that still share a bucket of ``met``.

    Members of a bucket's largest group are compared with the others only, so a bucket costs its size
    times the number of documents outside that group.
    """
    sized = nodes.select("node", "n_shingles")
    members = met.join(groups, "node", "left").join(sized, "node").select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("n", "size", "component"))
    buckets = parts.groupBy("bucket").agg(largest.alias("largest"), F.sum("n").alias("n"), F.sum("size").alias("size")).where("n > largest.n")
    blocks = lambda n, size: F.ceil(F.greatest(n / TILE_DOCUMENTS, size / TILE_SHINGLES))
    inner, outer = blocks(F.col("largest.n"), F.col("largest.size")), blocks(F.col("n") - F.col("largest.n"), F.col("size") - F.col("largest.size"))
    buckets = buckets.select("bucket", F.col("largest.component").alias("inside"), inner.alias("inner"), outer.alias("outer"))
    within = F.col("component") == F.col("inside")
    block = F.when(within, F.col("outer") + F.pmod("node", "inner")).otherwise(F.pmod("node", "outer"))
    others = F.sequence(F.lit(0).cast("long"), F.when(within, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    tiles = members.join(buckets, "bucket").withColumn("block", block).select("bucket", "node", "component", "block", F.explode(others).alias("other"))
    tiles = tiles.select("node", "component", F.struct("bucket", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).alias("tile")).checkpoint()
    filled = tiles.join(texts, "node").groupBy("tile.bucket", "tile.x", "tile.y")
    return filled.applyInArrow(lambda tile: _tile_links(tile, similarity), "a long, b long")


def _grouped(docs: DataFrame, similarity: int, *keys: str) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id``, ``component`` (null without shingles) and ``keys``, which are longs."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"), *keys)
    bands = _bands(similarity)
    schema = ", ".join(["doc_id long, n_shingles long, node long, buckets array<long>", *(f"{key} long" for key in keys)])
    described = docs.mapInArrow(lambda batches: _describe(batches, bands), schema).checkpoint()
    docs = docs.select("doc_id", "text")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    met = nodes.select("node", F.explode("buckets").alias("bucket"))
    centre = met.groupBy("bucket").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = met.join(centre, "bucket").where("a <> node").select("bucket", "n", "a", "node").checkpoint()
    pairs = met.select("a", F.col("node").alias("b")).distinct()
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs)
    groups = components(_confirmed(pairs, texts, similarity))
    left = _links_left(met.where("n > 2").select("bucket", "node"), groups, nodes, texts, similarity)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(left))
    first = nodes.select("node", "first")
    least = groups.join(first, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = first.join(groups.join(least, "component"), "node", "left")
    grouped = grouped.select("node", F.coalesce("component_id", "first").alias("component_id"), F.coalesce("component", "node").alias("component"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(None).cast("long").alias("component"), *keys)
    return described.where("n_shingles > 0").join(grouped, "node").select("doc_id", "n_shingles", "component_id", "component", *keys).union(alone)


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its group of near-duplicates.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to,
    itself included) and ``kept`` (it is that document).  Documents with equal sets collapse into one
    before any comparison, so a text copied a million times costs no more than one.  All links between
    documents that share a bucket count, and are confirmed on the full shingle sets.  Null, empty and blank texts have no shingles and stay
    alone.  Repeated rows each get a row; a null ``doc_id`` is never kept in a group with others.
    """
    rows = _grouped(docs, similarity).select("doc_id", "n_shingles", "component_id")
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def without_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one of each group of near-duplicates, that of the smallest ``doc_id``.

    Rows are judged by ``doc_id`` and text together: of equal ones one stays, and different texts
    under one ``doc_id`` do not share their fate.  Texts without words stay, once for each ``doc_id``.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    rows = _grouped(keyed, similarity, "_row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")
    group = F.col("component").isNull().alias("alone"), F.coalesce("component", "_row_key").alias("group")
    stay = rows.groupBy(*group).agg(F.min_by("_row_key", order).alias("_row_key")).select("_row_key")
    return keyed.join(stay, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*(F.col(f"`{c}`") for c in docs.columns))
