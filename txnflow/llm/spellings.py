"""Spelling variants: words one letter apart, found through numbered trie nodes.

The nodes of a trie of all words, and of a trie of all reversed words, are numbered.  A word then is a
row of pairs (prefix node, suffix node): a pair with nothing between the two spells the word itself, and
a pair that skips a letter spells the word without it.  Words that differ by a replaced letter skip to the
same pair; where one has a letter more, its skipping pair is a plain pair of the other.  So equal
pairs of whole numbers give exactly the words one letter apart, in time that grows with their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.workspace import checkpoint_root

#: Words with fewer letters have too many neighbours that are words of their own.
LEAST_LETTERS = 7
#: Words seen less often are left out.
LEAST_COUNT = 2
#: A word is a variant of a near word that occurs so many times as often.
FORM_RATIO = 10

_PART, _SHARED = 1 << 40, 1 << 39


def _common(a: str, b: str) -> int:
    """How many letters two words share at the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _shared_nodes(lasts: list[tuple[int, str]], own: int) -> tuple[str, list[int]]:
    """The last word of a partition and its nodes, each numbered by the first partition that ends within it."""
    word = lasts[own][1]
    nodes, open_ = [0] * (len(word) + 1), 0
    for part, last in lasts[: own + 1]:
        common = _common(last, word)
        for i in range(open_ + 1, common + 1):
            nodes[i] = part * _PART + _SHARED + i
        open_ = max(open_, common)
    return word, nodes


def _with_nodes(words: DataFrame) -> DataFrame:
    """``id`` and ``nodes``, the numbers of all starts of ``word``, the empty one first.

    ``words`` is sorted over all partitions, holds no word twice and keeps its partitions when it is read
    again.  Words with a common start are neighbours, so each compares with the one before it only.  Starts that go
    on in the next partition are told by the partitions' last words, one for each.
    """
    part = F.spark_partition_id()
    lasts = sorted((r["part"], r["last"]) for r in words.groupBy(part.alias("part")).agg(F.max("word").alias("last")).collect())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes, used = "", [0], -1
        for batch in batches:
            if not batch.num_rows:
                continue
            if used < 0:
                own = next(i for i, (p, _) in enumerate(lasts) if p == batch.column("part")[0].as_py())
                last, shared = _shared_nodes(lasts, own)
                if own:
                    before, nodes = _shared_nodes(lasts, own - 1)
                base, used = lasts[own][0] * _PART, 0
            out = []
            for word in batch.column("word").to_pylist():
                common = _common(word, before)
                nodes = nodes[: common + 1]
                nodes += shared[common + 1 : _common(word, last) + 1]
                fresh = len(word) + 1 - len(nodes)
                nodes += range(base + used + 1, base + used + 1 + fresh)
                used, before = used + fresh, word
                out.append(nodes)
            yield pa.record_batch([batch.column("id"), pa.array(out, pa.list_(pa.int64()))], ["id", "nodes"])

    return words.select(part.alias("part"), "id", "word").mapInArrow(number, "id long, nodes array<long>")


def _sorted(words: DataFrame) -> DataFrame:
    return words.repartitionByRange("word").sortWithinPartitions("word")


def _pairs(words: DataFrame) -> DataFrame:
    """A row for each pair of nodes of each word: ``before``, ``after`` and ``x``, the word and what the pair skips."""
    backward = _sorted(words.select("id", F.reverse("word").alias("word"))).checkpoint()
    nodes = _with_nodes(words.select("id", "word")).join(_with_nodes(backward).withColumnRenamed("nodes", "back"), "id")
    rows = nodes.join(words.select("id", "n", F.split("word", "").alias("letters")), "id")
    size = F.size("nodes")
    # of equal letters in a row, leaving out one or another is the same; the first stands for all
    first = lambda i: ~F.get("letters", i).eqNullSafe(F.get("letters", i - 1))
    pair = lambda i, skipped, kind: F.struct(F.get("nodes", i).alias("before"), F.get("back", size - 1 - i - skipped).alias("after"), kind.alias("first"))
    skipping = F.transform(F.sequence(F.lit(0), size - 2), lambda i: pair(i, 1, first(i)))
    whole = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, 0, F.lit(None).cast("boolean")))
    rows = rows.select("id", "n", F.explode(F.concat(skipping, whole)).alias("pair"))
    return rows.select("pair.before", "pair.after", F.struct((-F.col("n")).alias("less"), "id").alias("word"), F.col("pair.first").alias("first"))


def _near(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``id``, ``n_near``, and ``best``, the most frequent near word.

    A pair of nodes is skipped to by as many words as there are letters, at most, and is the whole of one,
    so what shares a pair stays small however many words there are.
    """
    skipped = F.col("first").isNotNull()
    groups = _pairs(words).groupBy("before", "after").agg(
        F.array_sort(F.collect_list(F.when(skipped, F.struct("word", "first")))).alias("longer"),
        F.min(F.when(~skipped, F.col("word"))).alias("whole"),
    )
    groups = groups.where(F.size("longer") + F.col("whole").isNotNull().cast("int") > 1)
    groups = groups.withColumn("more", F.filter("longer", lambda x: x["first"]))
    link = lambda id_, near, best: F.struct(id_.alias("id"), near.cast("long").alias("near"), best.alias("best"))

    def of_longer(x: Column, i: Column) -> Column:
        other = F.get("longer", F.when(i == 0, 1).otherwise(0))["word"]
        whole = F.when(x["first"], F.col("whole"))
        return link(x["word"]["id"], F.size("longer") - 1 + whole.isNotNull().cast("int"), F.least(other, whole))

    links = F.concat(F.transform("longer", of_longer), F.array(link(F.col("whole")["id"], F.size("more"), F.get("more", F.lit(0))["word"])))
    rows = groups.select(F.explode(links).alias("x")).select("x.*").where("id is not null and near > 0")
    return rows.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_groups(words: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each distinct frequent ``word``.

    ``words`` has a row for each occurrence.  Two words are near if one letter (code point) is put in, left out or
    replaced.  The form of a word is its most frequent near word (the first in code-point order of several) if that
    occurs ``ratio`` times as often at least, else null.  The root follows forms to the last, or is the word itself.
    Null words are left out, as are those with fewer than ``letters`` letters or ``count`` occurrences.
    """
    checkpoint_root(words.sparkSession)
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)
    known = _sorted(counted).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    near = _near(known).join(known.select("id", "n"), "id")
    near = near.select("id", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("form")).checkpoint()
    links = near.where("form is not null").select("id", F.col("form.id").alias("form_id"), (-F.col("form.less")).alias("form_n"))
    roots = links.select("id", F.col("form_id").alias("root_id"))
    # each form is ratio times as frequent as its word, so chains are short; every round doubles the steps taken
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(most, ratio)).bit_length()):
        following = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        roots = roots.join(following, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id")).checkpoint()
    spelled = lambda name: known.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    named = links.join(roots, "id").join(spelled("form"), "form_id").join(spelled("root"), "root_id").select("id", "form", "form_n", "root")
    rows = known.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left")
    return rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
