"""The operators applied to a folder of tables, with production settings.

Each function takes a session and the folder that holds ``documents.parquet`` or
``embeddings.parquet``, and returns one row per document, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import importance, language, language_model, mixing, near_duplicates, neighbours, packing, passages, personal_data, shards

#: Shards that the documents are written to.
SHARDS = 40


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int) -> Column:
    """One document in ``folds``, chosen by its id, teaches nothing and serves to judge."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four in five of the labelled ones."""
    docs = _documents(spark, folder)
    profiles = language.learn_profiles(docs.where(~_held_out(5)))
    found = docs.select("doc_id", _held_out(5).alias("held_out"), language.language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model of nine in ten of them."""
    docs = _documents(spark, folder)
    model = language_model.train(docs.where(~_held_out(10)))
    scored = docs.select("doc_id", _held_out(10).alias("held_out"), language_model.log_probability("text", model).alias("of"))
    return scored.select("doc_id", "held_out", "of.n_tokens", "of.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "of.base_score", "of.score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one of each group stays."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    docs = _documents(spark, folder)
    patterns = personal_data.learn_patterns(docs)
    rows = docs.select("doc_id", personal_data.personal_data("text", patterns).alias("all"))
    rows = rows.withColumn("base", F.filter("all", lambda x: x["by_format"]))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return rows.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    docs = _documents(spark, folder)
    return mixing.mix(docs.select("doc_id", "source", "n_chars"), mixing.size_weights(docs))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences, by the vocabulary that TOKENIZER_DIR holds."""
    pieces = packing.pack(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    rows = passages.drop_repeated_bytes(_documents(spark, folder))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that stand earlier."""
    rows = passages.drop_repeated_words(_documents(spark, folder))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a draw towards the benchmark's words takes, and in which order."""
    return importance.importance_ranks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards are equal in bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    rows = shards.sharded(_documents(spark, folder).select("doc_id", "text", shards.row_bytes("text").alias("size"), checksum), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
