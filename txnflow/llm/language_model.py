"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and word pairs of the training documents.  The model is kept as arrays sorted
by word hash, cut into ranges that are files in the cluster's shared folder; a scoring worker maps
them into memory and touches only the pages it looks up.  A word's id is its place in hash order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.arrays import map_array, new_array_dir, write_array
from txnflow.llm.text import mix, slices, utf8, words

_END = mix(np.array([0xE0D], np.uint64))[0]
_PAIRS_AT_ONCE = 1 << 22


class Model(NamedTuple):
    """Where the arrays lie, the first id of each range, and the totals of the training tokens."""

    folder: str
    begins: np.ndarray
    tokens: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    continuations: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text closed by an end, and where each text begins."""
    found = words(*utf8(texts), lower=True)
    sizes = np.bincount(found.text, minlength=len(texts)) + 1
    begins = np.append(0, np.cumsum(sizes))
    hashes = np.full(begins[-1], _END)
    hashes[np.arange(len(found.hash)) + found.text] = found.hash
    return hashes, begins


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class _Vocabulary:
    """Ids and counts of words, from the mapped ranges."""

    def __init__(self, folder: str, begins: np.ndarray):
        self.folder, self.begins, self._mapped = folder, begins, {}

    def array(self, name: str, i: int) -> np.ndarray:
        if (name, i) not in self._mapped:
            self._mapped[name, i] = map_array(f"{self.folder}/{name}-{i}.npy")
        return self._mapped[name, i]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of sorted hashes, -1 for words that were never seen."""
        ids = np.full(len(hashes), -1)
        edges = np.searchsorted(_range_of(hashes, len(self.begins) - 1), np.arange(len(self.begins)))
        for i in np.flatnonzero(np.diff(edges) * np.diff(self.begins)):
            known, own = self.array("words", i), hashes[edges[i] : edges[i + 1]]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            ids[edges[i] : edges[i + 1]] = np.where(known[at] == own, at + self.begins[i], -1)
        return ids

    def of(self, name: str, ids: np.ndarray) -> np.ndarray:
        """Rows of an array that has one for each id; ids are sorted and known."""
        edges = np.searchsorted(ids, self.begins)
        parts = [self.array(name, i)[ids[edges[i] : edges[i + 1]] - self.begins[i]] for i in np.flatnonzero(np.diff(edges))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _count_words(docs: DataFrame, folder: str, ranges: int) -> tuple[np.ndarray, int]:
    """Write each range's words and counts; the first id of each range, and the number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.record_batch([_range_of(hashes, ranges), hashes.view(np.int64), n], ["range", "word", "n"])

    def write(table: pa.Table) -> pa.Table:
        i = table.column("range")[0].as_py()
        hashes, counts = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
        order = np.argsort(hashes)
        write_array(f"{folder}/words-{i}.npy", hashes[order])
        write_array(f"{folder}/counts-{i}.npy", counts[order])
        return pa.table({"range": [i], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    rows = docs.select("text").mapInArrow(count, "range long, word long, n long")
    totals = rows.groupBy("range", "word").agg(F.sum("n").alias("n")).groupBy("range")
    sizes, tokens = np.zeros(ranges, np.int64), 0
    for row in totals.applyInArrow(write, "range long, words long, tokens long").collect():
        sizes[row["range"]], tokens = row["words"], tokens + row["tokens"]
    return np.append(0, np.cumsum(sizes)), tokens


def _discounts(of_counts: dict[int, int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and 3 or more, from the number of entries with counts 1 to 4."""
    n1, n2, n3, n4 = (of_counts.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found, strict=True))


def train(docs: DataFrame) -> Model:
    """A model of every ``text`` of ``docs``; null texts are empty, and each text ends with an end token.

    Word pairs are summed up in each task before they are shuffled, so a frequent pair is a few rows.
    Spark's driver sees only totals per range of words.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_array_dir(spark, "language-model")
    begins, tokens = _count_words(docs, folder, ranges)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, waiting = _Vocabulary(folder, begins), []

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            own = np.searchsorted(begins, keys >> 32, "right") - 1
            return pa.record_batch([own.astype(np.int32), keys, n.astype(np.int32)], ["range", "pair", "n"])

        for batch in slices(batches):
            hashes, _ = _tokens(batch.column("text"))
            known, at = np.unique(hashes, return_inverse=True)
            ids = vocabulary.ids(known)[at]
            before = np.append(ids[-1], ids[:-1])  # every text ends, and so begins, with an end
            waiting.append(before << 32 | ids)
            if sum(map(len, waiting)) > _PAIRS_AT_ONCE:
                yield summed()
                waiting = []
        if waiting:
            yield summed()

    def write(table: pa.Table) -> pa.Table:
        i = table.column("range")[0].as_py()
        keys, counts = _summed(table.column("pair").to_numpy(), table.column("n").to_numpy().astype(np.int64))
        before = (keys >> 32) - begins[i]
        size = int(begins[i + 1] - begins[i])
        of_context = [np.bincount(before, x, size) for x in (counts, counts == 1, counts == 2, counts > 2)]
        write_array(f"{folder}/contexts-{i}.npy", np.stack(of_context, 1).astype(np.int64))
        write_array(f"{folder}/pairs-{i}.npy", keys)
        write_array(f"{folder}/pair_counts-{i}.npy", counts.astype(np.uint32))
        after, contexts = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        own = np.searchsorted(begins, after, "right") - 1
        few = np.arange(1, 5)  # negative ids carry the number of pairs with each count
        columns = [np.append(own, np.full(4, -1)), np.append(after, -few), np.append(contexts, np.bincount(np.minimum(counts, 5), minlength=6)[1:5])]
        return pa.table(columns, ["range", "word", "n"])

    def write_continuations(table: pa.Table) -> pa.Table:
        i = table.column("range")[0].as_py()
        ids, n = table.column("word").to_numpy(), table.column("n").to_numpy()
        if i < 0:
            return pa.table([np.full(len(ids), 0), -ids, n], ["of_words", "count", "n"])
        dense = np.bincount(ids - begins[i], n, int(begins[i + 1] - begins[i])).astype(np.int64)
        write_array(f"{folder}/continuations-{i}.npy", dense)
        few = np.bincount(np.minimum(dense, 5), minlength=6)[1:5]
        return pa.table([np.full(5, 1), np.arange(5), np.append(dense.sum(), few)], ["of_words", "count", "n"])

    pairs = docs.select("text").mapInArrow(count_pairs, "range int, pair long, n int").groupBy("range")
    after = pairs.applyInArrow(write, "range long, word long, n long").groupBy("range", "word").agg(F.sum("n").alias("n"))
    totals = after.groupBy("range").applyInArrow(write_continuations, "of_words long, count long, n long")
    of: dict[int, dict[int, int]] = {0: {}, 1: {}}
    for row in totals.groupBy("of_words", "count").agg(F.sum("n").alias("n")).collect():
        of[row["of_words"]][row["count"]] = row["n"]
    return Model(folder, begins, tokens, _discounts(of[0]), _discounts(of[1]), of[1].get(0, 0))


def _taken(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


class _Scorer:
    def __init__(self, model: Model):
        self.model, self.vocabulary = model, _Vocabulary(model.folder, model.begins)
        self.size = int(model.begins[-1])

    def _word_probability(self, ids: np.ndarray) -> np.ndarray:
        """From the number of different words before each word, spread a little over unseen words."""
        total = max(self.model.continuations, 1)
        n = np.zeros(len(ids), np.int64)
        n[ids >= 0] = self.vocabulary.of("continuations", ids[ids >= 0])
        if not hasattr(self, "_spare"):
            taken = sum(_taken(self.vocabulary.array("continuations", i), self.model.word_discounts).sum() for i in np.flatnonzero(np.diff(self.model.begins)))
            self._spare = taken / total if self.model.continuations else 1.0
        return (n - _taken(n, self.model.word_discounts)) / total + self._spare / (self.size + 1)

    def _pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(pairs), np.int64)
        edges = np.searchsorted(pairs >> 32, self.model.begins)
        for i in np.flatnonzero(np.diff(edges)):
            known, own = self.vocabulary.array("pairs", i), pairs[edges[i] : edges[i + 1]]
            if len(known):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                counts[edges[i] : edges[i + 1]] = np.where(known[at] == own, self.vocabulary.array("pair_counts", i)[at], 0)
        return counts

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, begins = _tokens(texts)
        known, at = np.unique(hashes, return_inverse=True)
        ids = self.vocabulary.ids(known)
        seen = ids >= 0
        counts, contexts = np.zeros(len(ids), np.int64), np.zeros((len(ids), 4), np.int64)
        counts[seen] = self.vocabulary.of("counts", ids[seen])
        if seen.any():
            contexts[seen] = self.vocabulary.of("contexts", ids[seen])
        total = np.maximum(contexts[:, 0], 1)
        d = self.model.pair_discounts
        spare = np.where(contexts[:, 0] > 0, (d[0] * contexts[:, 1] + d[1] * contexts[:, 2] + d[2] * contexts[:, 3]) / total, 1.0)
        before = np.append(at[-1], at[:-1])
        pairs, pair_at = np.unique(np.where(seen[before] & seen[at], ids[before] << 32 | np.maximum(ids[at], 0), -1), return_inverse=True)
        n = self._pair_counts(pairs)
        chance = ((n - _taken(n, d))[pair_at]) / total[before] + spare[before] * self._word_probability(ids)[at]
        base = np.log10((counts + 0.1) / (self.model.tokens + 0.1 * (self.size + 1)))
        first = begins[:-1]
        return [np.diff(begins), np.add.reduceat(seen[at].astype(np.int64), first), np.add.reduceat(base[at], first), np.add.reduceat(np.log10(chance), first)]


def log_probability(text: Column | str, model: Model) -> Column:
    """A struct: ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text.

    ``score`` is the model's log10 probability of the text and its end, so perplexity is
    10 ** (-score / n_tokens); ``base_score`` is that of single words with 0.1 added to each count.
    A null text is empty: its one token is the end.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for column in columns:
            parts = [scorer.score(part.column("text")) for part in slices(iter([pa.record_batch([column], ["text"])]))]
            values = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 4
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, [pa.int64()] * 2 + [pa.float64()] * 2, strict=True)], names)

    return F.arrow_udf(score, "n_tokens long, n_known long, base_score double, score double")(text)
