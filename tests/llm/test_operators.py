"""The corpus operators on small rows, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm import fingerprints, language, language_model, mixing, near_duplicates, neighbours, packing, passages, personal_data
from txnflow.llm.components import components
from txnflow.llm.suffixes import suffix_array

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, lang string, spans string, score string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "cloud", "bright", "walks", "über", "7"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, and odd rows with clashing columns."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randrange(20, 90)) for _ in range(25)]
    shared = _prose(rng, 60)
    texts += [texts[0], texts[1] + " more", f"{_prose(rng, 30)} {shared} {_prose(rng, 9)}", f"{shared}\n{shared}", None, "", " \n\t ", "one", "A b", "a B", _prose(rng, 20_000), "x" * 70_000]
    out = [(i, text, "hot" if i % 3 else None, "en", "s", "t") for i, text in enumerate(texts)]
    return [*out, out[3], (None, "no id here", "hot", None, None, None), (0, "same id, other text", "rare", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _left(text: str | None, rows: list, row: int, bytes_: bool) -> bytes:
    """Units left by comparing every window with every earlier one."""
    window, split = (50, lambda x: [bytes([c]) for c in x.encode()]) if bytes_ else (20, lambda x: x.encode().split())
    own, gone = split(text or ""), set()
    key = lambda i: (rows[i][0] is None, rows[i][0] or 0)
    earlier = {tuple(u[k : k + window]) for i, r in enumerate(rows) if key(i) < key(row) for u in [split(r[1] or "")] for k in range(len(u) - window + 1)}
    for k in range(len(own) - window + 1):
        if (w := tuple(own[k : k + window])) in earlier:
            gone |= set(range(k, k + window))
        elif not bytes_:
            earlier.add(w)
    return (b"" if bytes_ else b" ").join(u for i, u in enumerate(own) if i not in gone)


def test_repeated_strings_and_passages(spark, rows):
    own = [r for r in rows if r[0] not in (0, 3) and len(r[1] or "") < 5000]
    own += [(i, own[5][1], "hot", "en", None, None) for i in (90, 91)]
    table = spark.createDataFrame(own, SCHEMA)
    for bytes_, drop in ((True, passages.drop_repeated_bytes), (False, passages.drop_repeated_words)):
        got = {r["doc_id"]: bytes(r["kept"]) for r in drop(table).collect()}
        assert got == {r[0]: _left(r[1], own, i, bytes_) for i, r in enumerate(own)}


def test_suffix_array_equals_plain_sorting():
    rng = random.Random(1)
    for _ in range(300):
        data = bytes(rng.choices(b"ab" if rng.random() < 0.5 else b"abcde", k=rng.randrange(40)))
        assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = near_duplicates.near_duplicates(docs).collect()
    sets = [set(s.tolist()) for s in near_duplicates.shingles(pa.array([r[1] for r in rows]))]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda i: [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
    expected = [(r[0], len(sets[i]), min(ids(i), default=None)) for i, r in enumerate(rows)]
    order = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=order) == sorted(expected, key=order)


def test_near_duplicates_within_a_template_family(spark, monkeypatch):
    """Made-up documents of one template, mostly a little too unlike to be linked, each with a near copy."""
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 20)
    rng = random.Random(8)
    template = [f"w{i}" for i in range(400)]

    def edited(words: list[str], edits: int) -> list[str]:
        places = set(rng.sample(range(len(words)), edits))
        return [f"e{rng.random()}" if i in places else w for i, w in enumerate(words)]

    family = [edited(template, 4) for _ in range(100)]
    texts = [" ".join(words) for words in [*family, *(edited(words, 6) for words in family)]]
    sets = [set(s.tolist()) for s in near_duplicates.shingles(pa.array(texts))]
    near = [(i, j) for i in range(200) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    group = list(range(200))
    for i, j in near:
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert len(set(group)) > 10
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(edges).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_language_of_held_out_texts_and_odd_ones(spark):
    english = [(f"the {a} was with the {b} and they had thought", "en") for a in ("house", "weather", "tooth") for b in ("ship", "earth")]
    german = [(f"der {a} ist nicht mit der {b} und sie haben gedacht", "de") for a in ("schnee", "zug") for b in ("kirche", "schule")]
    profiles = language.learn_profiles(spark.createDataFrame([*english, *german, (None, "en"), ("x", None)], "text string, lang string"))
    texts = spark.createDataFrame([("they thought the other",), ("sie haben nicht geschlafen",), (None,), ("12 -- !",)], "text string")
    assert [r[0]["lang"] for r in texts.select(language.language("text", profiles)).collect()] == ["en", "de", "und", "und"]


def test_language_model_is_a_distribution(spark):
    model = language_model.train(spark.createDataFrame([("a b a b c",), ("b a B",), (None,), ("c c a b",)], "text string"))
    scorer = language_model._Scorer(model)
    score = lambda text: 10 ** scorer.score(pa.array([text]))[3][0]
    # all texts of up to two words, with one unseen word that stands for the rest
    vocabulary = ["a", "b", "c", "zz"]
    ended = sum(score(t) for t in ["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)])
    assert 0 < ended < 1
    assert score("a b") > score("b c") > score("zz zz")
    assert model.tokens == 16


def test_language_model_knows_pairs_seen_once(spark):
    scorer = language_model._Scorer(language_model.train(spark.createDataFrame([("p q",), ("r s",)], "text string")))
    seen, unseen = scorer.score(pa.array(["p q", "p s"]))[3]
    assert seen > unseen + 0.3


def test_personal_data_formats_and_contexts(spark):
    # made-up addresses and numbers
    text = "Mail a.b@c-d.org, call +1 (650) 555-0199 or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 😀 x@y"
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.formatted(text)]
    assert found == [("email", "a.b@c-d.org"), ("phone", "+1 (650) 555-0199"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    rows = [(f"login u{i}@host{i}.org today",) for i in range(10, 90)] + [("login u77@host77 today",), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    patterns = personal_data.learn_patterns(docs)
    assert personal_data.learn_patterns(docs.where("false")) == {}
    cleaned = [r[0] for r in docs.select(personal_data.redacted("text", patterns)).collect()]
    assert cleaned[0] == "login <email> today" and cleaned[-2:] == [None, ""]


def test_personal_data_of_unseen_form_in_known_contexts(spark):
    """Made-up numbers: the formats know those with a country code, and their context gives the others away."""
    rng = random.Random(2)
    number = lambda: f"{rng.randrange(200, 999)}-555-0{rng.randrange(100, 999)}"
    known = [f"please call +1-{number()} before noon" for _ in range(80)]
    unseen = [f"or call {number()}." for _ in range(6)]
    clean = [f"order {number()} shipped" for _ in range(60)] + [f"call 10{i} people" for i in range(20)] + ["call 2024-05-01x later", None, ""]
    docs = spark.createDataFrame([(x,) for x in known + unseen + clean], "text string")
    patterns = personal_data.learn_patterns(docs)
    found = [r["all"] for r in docs.select(personal_data.personal_data("text", patterns).alias("all")).collect()]
    assert all(len(x) == 1 and x[0]["kind"] == "phone" for x in found[:86])
    assert [x[0]["by_format"] for x in found[:86]] == [True] * 80 + [False] * 6
    assert unseen[0][found[80][0]["start"] : found[80][0]["end"]] == unseen[0][8:-1]
    assert not any(found[86:])


def test_packing_round_trip(spark, rows):
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    rows = [*rows, (500, "a <|endoftext|> b<|endoftext|>", "hot", None, None, None), (501, "<|endoftext|", "hot", None, None, None)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), RANKS).collect()
    ids = [i for p in pieces for i in np.frombuffer(p["ids"], "<u4").tolist()]
    assert ids == [i for r in rows for i in [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.END_ID]]
    filled: dict[int, int] = {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0) and len(p["ids"]) == 4 * p["length"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 1024 and sum(filled.values()) > 0.9 * 1024 * (len(filled) - 1)


def test_mixing_stays_within_a_block(spark, docs, rows):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("case when id % 10 < 6 then 'a' when id % 10 < 9 then 'b' end").alias("source"))
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, weight double")
    order = [r["source"] for r in mixing.mix(many, weights, block_rows=1).orderBy("mix_position").collect()]
    assert len(order) == 4000
    for source, weight in weights.collect():
        done = np.cumsum([x == source for x in order[:1500]])
        assert np.abs(done - weight * np.arange(1, 1501)).max() < 1
    mixed = mixing.mix(docs, mixing.size_weights(docs))
    assert mixed.count() == len(rows) and mixed.select("mix_position").distinct().count() == len(rows)


@pytest.mark.parametrize(
    ("weights", "slots"),
    [([0.9985, 0.001, 0.0005], 100_000), ([i**-0.7 for i in range(1, 21)], 20_000), ([1 / i for i in range(1, 1001)], 2_000), ([50.0, *[1.0] * 50], 5_000)],
)
def test_schedule_keeps_to_the_given_weights(spark, weights, slots):
    table = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "source string, weight double")
    own = {int(r["source"]): [s for s in r["slots"] if s < slots] for r in mixing.cycle_slots(table, slots).collect()}
    assert sorted(s for of in own.values() for s in of) == list(range(slots))
    for i, weight in enumerate(weights):
        done = np.zeros(slots)
        done[own[i]] = 1
        assert np.abs(np.cumsum(done) - weight / sum(weights) * np.arange(1, slots + 1)).max() < 1


def test_mixing_puts_sources_without_a_weight_last(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("source"))
    mixed = mixing.mix(many, spark.createDataFrame([("s1", 2.0), ("s2", None), ("s3", -1.0), ("gone", 5.0)], "source string, weight double"), block_rows=2)
    order = [r["source"] for r in mixed.orderBy("mix_position").collect()]
    assert len(order) == 3000 == mixed.select("mix_position").distinct().count()
    assert set(order[:30]) == {"s1", "s2", "s3"}


def test_fingerprints(docs, rows):
    terms = fingerprints.lexicon(docs, low=0.0)
    got = fingerprints.fingerprints(docs.withColumn("fingerprint", F.lit("old")), terms)
    assert got.count() == len(rows)
    texts = {(r["doc_id"], r["fingerprint"]) for r in got.collect()}
    prints = dict(sorted(texts, key=lambda x: x[0] or 0, reverse=True))
    assert prints[25] in {f for i, f in texts if i == 0}
    likeness = got.where("doc_id = 1").crossJoin(got.where("doc_id in (2, 26)").select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("other")))
    near = {r["b"]: r["near"] for r in likeness.select("b", fingerprints.likeness("fingerprint", "other").alias("near")).collect()}
    assert near[26] > near[2]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)).round(2).tolist() + [[1.0] * 6] * 60 + [None, [0.0] * 6, [float("nan")] * 6, [None, *[1.0] * 5]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    for query in range(0, 360, 20):
        scores = sorted((-float((np.array(vectors[i]) * np.array(vectors[query])).sum()), i) for i in range(360) if i != query)
        assert [r["vec_id"] for r in got if r["query_id"] == query] == [i for _, i in scores[:5]]


def test_empty_tables(spark, empty):
    assert language.learn_profiles(empty).languages == []
    assert empty.select(language_model.log_probability("text", language_model.train(empty))).count() == 0
    for result in (
        near_duplicates.near_duplicates(empty),
        passages.drop_repeated_bytes(empty),
        passages.drop_repeated_words(empty),
        packing.pack(empty, RANKS),
        mixing.mix(empty, mixing.size_weights(empty)),
        fingerprints.fingerprints(empty, fingerprints.lexicon(empty)),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0
