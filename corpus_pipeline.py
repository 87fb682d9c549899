"""From raw documents to training sequences: the stages, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the
columns of ``docs``.  ``run`` applies them to the documents of a folder.  ``docs`` needs ``doc_id``,
``text``, ``lang`` and ``source``; ``n_chars``, where there is one, follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import language, mixing, near_duplicates, packing, personal_data
from txnflow.workspace import new_run_dir

#: Of documents that share so many percent of their word sequences, one is enough.
NEAR_DUPLICATE_SIMILARITY = 80
#: Texts that fit no language better than this are not prose in any known language.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those unlike every language that ``lang`` names."""
    found = language.language("text", language.learn_profiles(docs))
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, and of equal rows, one."""
    return near_duplicates.without_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    docs_text = docs.withColumn("text", personal_data.redacted("text", personal_data.learn_patterns(docs)))
    return docs_text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs_text


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which sources keep to their target weights."""
    return mixing.mix(docs, mixing.size_weights(docs)).orderBy("mix_position").drop("mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents, in the order in which their files were written, into sequences of 1024 tokens.

    A scan deals files out by size, so the order is restored from their names, which are numbered.
    """
    place = [F.length("_metadata.file_name"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    placed = docs.select("doc_id", "text", F.struct(*place).alias("place")).orderBy("place")
    return packing.pack(placed, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet``; each result is kept in the shared folder for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{i}")
        docs = spark.read.parquet(f"{kept}/{i}")
    return docs
