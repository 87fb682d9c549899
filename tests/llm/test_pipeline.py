"""The stages of the corpus pipeline, one after the other, on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    text = "the {} house stood by the river and they had seen it with {} other people in the {} evening"
    rows = [(i, text.format(a, b, c), "en", "s") for i, (a, b, c) in enumerate([("old", "two", "late"), ("new", "ten", "warm"), ("old", "two", "late")])]
    rows += [(8, None, None, None), (9, "12345", "en", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in packed.select("doc_id").distinct().collect()) == [0, 1]


def test_near_duplicates_are_dropped_by_row(spark):
    """Made-up rows: a copy with 81% in common, a repeated row, and a copy under the id of another text."""
    a, b, c = ([f"{name}{i}" for i in range(100)] for name in "abc")
    edited = [*a[:30], "x", *a[31:60], "y", *a[61:]]
    rows = [(i, " ".join(words)) for i, words in ((1, a), (2, edited), (3, b), (3, b), (4, c), (4, a))] + [(5, None), (5, None), (6, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"], (r["text"] or "")[:2]) for r in kept) == [(1, "a0"), (3, "b0"), (4, "c0"), (5, ""), (6, "")]


def test_packing_follows_the_order_of_several_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, " ".join(str(rng.random()) for _ in range(1 + i * i))) for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    docs = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(docs.inputFiles()) == 3
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    found = [r["doc_id"] for r in pieces]
    assert found == sorted(found) and set(found) == set(range(30))
