"""One set of messages fed to two stores, with an account of what became of each message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow import workspace
from txnflow.functions.relational import relational_violation, to_relational
from txnflow.schemas import ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.keyed_table import ID_KEY, KeyedTable, from_id_key, to_id_key
from txnflow.streaming.ingest import decoded_messages, quarantine_rows, write_once

_ORDER = ["partition", "offset"]


def message_outcomes(messages: DataFrame, stores: dict[str, KeyedTable], refused: dict[str, Column] | None = None) -> DataFrame:
    """``messages`` with a column for each of ``stores``, by its name: what an insert does with each decoded message.

    ``bad`` and ``refused`` messages add nothing; of the others, ``held`` ones have an id that is stored,
    ``added`` ones are the first with theirs, and ``repeat`` ones come after those.  Messages are grouped and
    joined by id once for all stores.
    """
    place, refuses = F.struct(*_ORDER), {name: (refused or {}).get(name, F.lit(False)) for name in stores}
    offered = messages.where("ok").select("transactionId", *(F.when(~refuses[name], place).alias(f"_first_{name}") for name in stores))
    firsts = to_id_key(offered).groupBy(*ID_KEY).agg(*(F.min(f"_first_{name}").alias(f"_first_{name}") for name in stores))
    for name, store in stores.items():
        stored = store.stored_ids(store.load_ids()).withColumnRenamed("_stored_id", "transactionId")
        firsts = firsts.join(to_id_key(stored).withColumn(f"_stored_{name}", F.lit(True)), ID_KEY, "left")
    outcomes = [
        F.when(~F.col("ok"), "bad")
        .when(refuses[name], "refused")
        .when(F.col(f"_stored_{name}"), "held")
        .when(place == F.col(f"_first_{name}"), "added")
        .otherwise("repeat")
        .alias(name)
        for name in stores
    ]
    return from_id_key(to_id_key(messages).join(firsts, ID_KEY, "left")).select(*messages.columns, *outcomes)


def feed_stores(messages: DataFrame, keyed: KeyedTable, relational: KeyedTable, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Add messages to both stores; ``partition``, ``offset``, and what each store did with the message.

    ``folder`` belongs to this feed.  What is to happen is written there first, then each store takes its
    rows as one load.  If a feed stops on the way, calling it again with the same folder does what is
    missing and nothing twice.
    """
    spark, name = messages.sparkSession, folder.rstrip("/").rsplit("/", 1)[-1]
    if not workspace.exists(spark, f"{folder}/outcomes"):
        decoded = decoded_messages(messages, root_tag).persist()
        try:
            write_once(spark, quarantine_rows(decoded), folder, "quarantine")
            rows = decoded.select(*_ORDER, *TRANSACTION_FIELDS, "ok")
            refused = {"relational": relational_violation("wrap").isNotNull()}
            rows = message_outcomes(rows, {"keyed": keyed, "relational": relational}, refused)
            write_once(spark, rows.drop("ok"), folder, "outcomes")
        finally:
            decoded.unpersist()
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    order = [F.col("transactionId")]  # added rows have different ids
    keyed.insert_if_absent(outcomes.where("keyed = 'added'"), order, load_id=name)
    relational.insert_if_absent(to_relational(outcomes.where("relational = 'added'")), order, load_id=name)
    return outcomes.select(*_ORDER, "keyed", "relational")
