"""Documents drawn so that their words are spread like those of a target text.

Words and runs of words are features, and features fall into buckets by their checksum.  A bucket that is more
frequent in the target than in the documents has a gain above zero.  A document's weight is the mean of
its features' gains, in thousandths.  With random noise of the right shape on each weight, the highest scores are a
draw without replacement in proportion to exp(weight / 1000).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from operator import eq
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txnflow.llm.text import slices, utf8
from txnflow.workspace import checkpoint_root

BUCKETS = 10_000
#: Features are runs of up to so many words.
MOST_WORDS = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

_PLAIN = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Letters are made small, and ASCII characters that are no letters or digits turn to spaces.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _PLAIN)


class FeatureTable:
    """The distinct features of a batch in an open table: ``slot`` of each occurrence; ``bucket`` and ``count`` by slot.

    A feature looks for its place from its hash on, and takes the first that is free or holds the same bytes.  So
    each distinct feature is checksummed once, and what is known of a slot reaches all occurrences in one step.
    """

    def __init__(self, features: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(features)).bit_length())
        owner = np.full(size, -1)
        self.slot = np.zeros(len(features), np.int64)
        keys = np.fromiter(map(xxh64_intdigest, features), np.uint64, len(features))
        home = (keys & np.uint64(size - 1)).astype(np.int64)
        open_, step = np.arange(len(features)), 0
        while len(open_):
            at = (home[open_] + step) & (size - 1)
            free = owner[at] < 0
            owner[at[free]] = open_[free]
            holder = owner[at]
            same = keys[holder] == keys[open_]
            near = np.flatnonzero(same)
            same[near] = np.fromiter(map(eq, map(features.__getitem__, holder[near].tolist()), map(features.__getitem__, open_[near].tolist())), bool, len(near))
            self.slot[open_[same]] = at[same]
            open_, step = open_[~same], step + 1
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [crc32(features[i]) % buckets for i in owner[used].tolist()]
        self.count = np.bincount(self.slot, minlength=size)


def _features(texts: pa.Array, most_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All features of several texts in order, and how many features and words each text has."""
    data, begins = utf8(texts)
    plain = data.tobytes().translate(_WORD_BYTES)
    words = [plain[a:b].split() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    if most_words > 1:
        words = [[b" ".join(own[i : i + n]) for n in range(1, most_words + 1) for i in range(len(own) - n + 1)] for own in words]
    return list(chain.from_iterable(words)), np.fromiter(map(len, words), np.int64, len(words)), n_words


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, most_words: int = MOST_WORDS) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket; one row per bucket reaches Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            table = FeatureTable(_features(batch.column("text"), most_words)[0], buckets)
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the logarithm of how much more frequent it is in the target, rounded down."""
    s_all, t_all, n = int(documents.sum()), int(target.sum()), len(documents)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in pairs])


def weight(text: Column | str, gain: np.ndarray, most_words: int = MOST_WORDS) -> Column:
    """A struct of ``n_features``, ``n_words`` and ``weight``, the mean gain of a whole text's features, rounded down."""
    kind = pa.struct([(name, pa.int64()) for name in ("n_features", "n_words", "weight")])

    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in slices(iter([pa.record_batch([texts], ["text"])])):
            features, sizes, n_words = _features(batch.column("text"), most_words)
            table = FeatureTable(features, len(gain))
            sums = np.append(0, np.cumsum(gain[table.bucket][table.slot]))
            ends = np.cumsum(sizes)
            mean = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            parts.append(pa.StructArray.from_arrays([pa.array(x) for x in (sizes, n_words, mean)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(weigh, "n_features long, n_words long, weight long")(text)


def _noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on the id and the seed only, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def _places(rows: DataFrame, percent: int) -> DataFrame:
    """``score`` and ``above``, the rows with a higher one, for the scores that are drawn; ``drawn``, how many rows are.

    A score is a mean of bounded gains and bounded noise, in whole thousandths, so there are some 100,000
    different ones at most, however many rows there are.
    """
    counts = sorted(((r["score"], r["count"]) for r in rows.groupBy("score").count().collect()), reverse=True)
    drawn, above, places = sum(n for _, n in counts) * percent // 100, 0, []
    for score, n in counts:
        if above < drawn:
            places.append((score, above, drawn))
        above += n
    return rows.sparkSession.createDataFrame(places, "score long, above long, drawn long")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, most_words: int = MOST_WORDS
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with ``least_words`` words, ``percent`` percent are drawn: those with the highest scores, of equal
    ones the smaller ``doc_id``.  ``rank`` counts them from 1 and is null for all others.  Null and empty texts have
    no features and weight 0.  Rows with one ``doc_id`` share the noise and are judged one by one.
    """
    checkpoint_root(docs.sparkSession)
    gain = gains(feature_counts(docs, most_words=most_words), feature_counts(target, most_words=most_words))
    rows = docs.select("doc_id", weight("text", gain, most_words).alias("of")).select("doc_id", "of.*")
    fits = (F.col("n_words") >= least_words).alias("fits")
    rows = rows.select("doc_id", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"), fits).checkpoint()
    within = Window.partitionBy("score", "fits").orderBy(F.col("doc_id").asc_nulls_last())
    rows = rows.withColumn("place", F.row_number().over(within)).join(F.broadcast(_places(rows.where("fits"), percent)), "score", "left")
    rank = F.col("above") + F.col("place")
    return rows.select("doc_id", "n_features", "weight", "score", F.when(F.col("fits") & (rank <= F.col("drawn")), rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn rows of ``docs``, as they are; rows that share a ``doc_id`` stay or go together."""
    drawn = importance_ranks(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
