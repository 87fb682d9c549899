"""Importance resampling against a plain version, on made-up documents and odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from txnflow.llm.importance import FeatureTable, importance_ranks, resample

SCHEMA = "doc_id long, text string, score string, rank string"


def _words(text: str | None) -> list[str]:
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def _expected(docs: list[tuple], target: list[str | None], most_words: int, percent: int, least_words: int) -> list[tuple]:
    def buckets(text: str | None) -> list[int]:
        own = _words(text)
        return [crc32(" ".join(own[i : i + n]).encode()) % 10000 for n in range(1, most_words + 1) for i in range(len(own) - n + 1)]

    s, t = Counter(b for d in docs for b in buckets(d[1])), Counter(b for x in target for b in buckets(x))
    s_all, t_all = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000))))
    rows = []
    for doc_id, text, *_ in docs:
        own = buckets(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own)) // len(own) if own else 0
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = [r for r, d in zip(rows, docs, strict=True) if len(_words(d[1])) >= least_words]
    order = sorted(fit, key=lambda r: (-r[3], r[0]))[: len(fit) * percent // 100]
    return [(*r, order.index(r) + 1 if r in order else None) for r in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    texts = [text(["river", "Stone", "ÜBER", "a-b", "7"] if i % 3 else ["math", "proof"], rng.randrange(3, 60)) for i in range(300)]
    texts += [None, "", " .,- ", "x" * 100_000, text(["long", "text"], 50_000), texts[0], texts[0]]
    return [(i, x, "old", "old") for i, x in enumerate(texts)]


@pytest.mark.parametrize("most_words", [1, 2])
def test_ranks_equal_a_plain_version(spark, rows, most_words):
    target = ["a proof in Math", None, "math, math!", ""]
    got = importance_ranks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(x,) for x in target], "text string"), percent=30, least_words=10, most_words=most_words)
    assert sorted(tuple(r) for r in got.collect()) == sorted(_expected(rows, target, most_words, 30, 10))


def test_draw_leans_to_the_target(spark, rows):
    docs = spark.createDataFrame([*rows, (None, "no id " * 20, "", ""), rows[5]], SCHEMA)
    drawn = resample(docs, spark.createDataFrame([("math proof " * 50,)], "text string"))
    assert drawn.columns == docs.columns
    texts = [r["text"] for r in drawn.collect()]
    assert 20 < len(texts) < 32 and sum("proof" in x for x in texts) > 0.6 * len(texts)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_ranks(none, none).count() == 0
    assert importance_ranks(spark.createDataFrame(rows, SCHEMA), none).where("rank is not null").count() > 0


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    """With one hash for all, only the bytes tell features apart."""
    monkeypatch.setattr("txnflow.llm.importance.xxh64_intdigest", lambda _: 5)
    table = FeatureTable([b"a", b"b", b"a", b"c", b"b", b"a"], 100)
    assert table.count[table.slot].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.bucket[table.slot].tolist() == [crc32(x) % 100 for x in (b"a", b"b", b"a", b"c", b"b", b"a")]
