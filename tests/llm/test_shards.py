"""Shards: how even they are, that nothing is lost, and what stays together."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from txnflow.llm.shards import ROW_BYTES, sharded

SCHEMA = "doc_id long, text string, `group` string, slot string"


def _check(rows: list, docs: list[tuple], shards: int) -> dict[int, int]:
    """Every row is there once, slots have no gaps; the bytes of each shard."""
    assert Counter(tuple(r)[:3] for r in rows) == Counter(d[:3] for d in docs)
    slots, size = defaultdict(list), Counter(dict.fromkeys(range(shards), 0))
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += len((r["text"] or "").encode()) + ROW_BYTES
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return size


def test_even_shards_of_odd_rows(spark):
    rng = random.Random(9)
    texts = ["ab é " * rng.randrange(1, 80) + str(i % 900) for i in range(1500)] + [None, "", " "] * 5 + ["x" * 3000]
    docs = [(i, text, "g", "old") for i, text in enumerate(texts)]
    docs += [docs[7], docs[7], (None, "no id", None, None), (3, "same id, other text", None, None)]
    rows = sharded(spark.createDataFrame(docs, SCHEMA), 5).collect()
    size = _check(rows, docs, 5)
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 5
    count = Counter(r["shard"] for r in rows)
    assert max(count.values()) < 1.2 * min(count.values())
    where = defaultdict(set)
    for r in rows:
        where[r["text"] or ""].add(r["shard"])
    assert {len(s) for s in where.values()} == {1}


def test_a_text_too_frequent_for_one_shard(spark):
    """A made-up page that is half of all rows fills a few shards, not all, and none beyond its share."""
    docs = [(i, "the same page" if i % 2 else f"page {i}", "g", None) for i in range(4000)]
    rows = sharded(spark.createDataFrame(docs, SCHEMA), 10).collect()
    size = _check(rows, docs, 10)
    assert max(size.values()) < 1.05 * min(size.values())
    assert len({r["shard"] for r in rows if r["doc_id"] % 2}) >= 5


def test_fewer_rows_than_shards(spark):
    assert _check(sharded(spark.createDataFrame([], SCHEMA), 4).collect(), [], 4)[0] == 0
    docs = [(1, None, "g", None), (2, "a", "g", None)]
    assert len({r["shard"] for r in sharded(spark.createDataFrame(docs, SCHEMA), 4).collect()}) == 2
