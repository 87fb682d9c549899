"""Which all-or-nothing batches a strict, key-unique table accepts, decided set-at-a-time.

Batches are applied in ``batch_id`` order.  A batch is rejected when any of its rows is
invalid, when an id occurs twice in it, when an id is already in the table, or when an id was
added by an earlier accepted batch.  Everything but the last rule is a plain aggregate.  The
last rule chains batches together only through shared ids, so it is resolved by a few rounds
of joins over the (batch, id) pairs of ids that several candidate batches share:

* a batch whose every shared id has no undecided or accepted earlier batch is accepted;
* a batch with a shared id first taken by an earlier accepted batch is rejected.

Each round decides at least the earliest undecided batch; usually one or two rounds decide
all.  The small state table is checkpointed (reliably) every round, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.workspace import checkpoint_root


def batch_outcomes(rows: DataFrame, existing_ids: DataFrame, row_violation: Column) -> DataFrame:
    """``batch_id, rows, accepted`` for every batch of ``rows``.

    ``rows`` has ``batch_id`` and ``transactionId``; ``existing_ids`` has ``transactionId``
    (the table before the first batch); ``row_violation`` is a reason column, null for a valid
    row.  Ids compare exactly.
    """
    checkpoint_root(rows.sparkSession)
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(row_violation.isNotNull()).alias("_invalid"),
    )
    pairs = rows.where(F.col("transactionId").isNotNull()).groupBy("batch_id", "transactionId").agg(
        F.count(F.lit(1)).alias("_n")
    )
    taken = existing_ids.where(F.col("transactionId").isNotNull()).select(
        F.col("transactionId").alias("_tid")
    ).distinct()
    pair_flags = pairs.join(taken, F.col("transactionId") == F.col("_tid"), "left").select(
        "batch_id", "transactionId", "_n", F.col("_tid").isNotNull().alias("_in_table")
    )
    local_bad = pair_flags.groupBy("batch_id").agg(
        F.max((F.col("_n") > 1) | F.col("_in_table")).alias("_conflict")
    )
    local = per_batch.join(local_bad, "batch_id", "left").select(
        "batch_id",
        "rows",
        ((F.col("_invalid") > 0) | F.coalesce(F.col("_conflict"), F.lit(False))).alias("_local_bad"),
    )
    candidates = local.where(~F.col("_local_bad")).select("batch_id")
    cand_pairs = pairs.join(candidates, "batch_id", "left_semi").select("batch_id", "transactionId")
    shared_ids = cand_pairs.groupBy("transactionId").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    shared = cand_pairs.join(shared_ids.select("transactionId"), "transactionId", "left_semi")
    # state: batch_id -> 'A' accepted, 'R' rejected, 'U' undecided (only batches with shared ids)
    state = shared.select("batch_id").distinct().withColumn("_s", F.lit("U"))
    state = state.checkpoint()
    while state.where(F.col("_s") == "U").limit(1).count():
        live = shared.join(state.where(F.col("_s") != "R"), "batch_id")
        # Earliest batch per id that is not rejected, and whether it is accepted.
        first = live.groupBy("transactionId").agg(F.min_by(F.struct("batch_id", "_s"), F.col("batch_id")).alias("_f"))
        judged = (
            live.where(F.col("_s") == "U")
            .join(first, "transactionId")
            .groupBy("batch_id")
            .agg(
                F.max((F.col("_f.batch_id") < F.col("batch_id")) & (F.col("_f._s") == "A")).alias("_blocked"),
                F.max(F.col("_f.batch_id") < F.col("batch_id")).alias("_waiting"),
            )
            .select(
                "batch_id",
                F.when(F.col("_blocked"), F.lit("R")).when(~F.col("_waiting"), F.lit("A")).alias("_new"),
            )
        )
        state = (
            state.join(judged, "batch_id", "left")
            .select("batch_id", F.coalesce(F.col("_new"), F.col("_s")).alias("_s"))
        )
        state = state.checkpoint()
    decided = state.select("batch_id", (F.col("_s") == "A").alias("_shared_ok"))
    return local.join(decided, "batch_id", "left").select(
        "batch_id",
        "rows",
        (~F.col("_local_bad") & F.coalesce(F.col("_shared_ok"), F.lit(True))).alias("accepted"),
    )
