"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from txnflow.llm.spellings import spelling_groups


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(words: list[str | None], letters: int, count: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= letters and c >= count}
    near = {w: [v for v in n if _near(v, w)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if n[v] >= ratio * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.fixture(params=["true", "false"])
def merged(spark, request):
    """With small partitions merged into one, and with words spread over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_equals_comparing_all_words(spark, merged):
    rng = random.Random(4)
    # made-up words of few letters, so that many are near, over all planes; also long runs of one letter
    words: list[str | None] = ["".join(rng.choices("aabé😀", k=rng.randrange(3, 7))) for _ in range(6000)]
    words += ["aaaaab"] * 900 + ["aaaaaab"] * 40 + ["aaaaaaab"] * 3 + ["x" * 3000] * 50 + ["x" * 3001] * 2 + [None, None, "", ""]
    rng.shuffle(words)
    table = spark.createDataFrame([(w, "other") for w in words], "word string, n string")
    got = spelling_groups(table, letters=3, count=2, ratio=3).collect()
    expected = _expected(words, 3, 2, 3)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r["root"] not in (r["form"], r["word"]) for r in got)


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([(None,), ("short",)], "word string")).count() == 0
