"""Mixing of sources to target weights, as a fair schedule of their blocks.

Time runs in slots of one block.  A source of weight w should have had w * t blocks at time t, so its
block k may not start before k / w and must be done by (k + 1) / w.  Taking the eligible block with
the earliest deadline keeps every source within one block of its share at all times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.workspace import checkpoint_root

#: Documents of one source that stay together.
BLOCK_ROWS = 16
#: The schedule repeats after so many slots.  Only then can a source drift, by less than a block each time.
CYCLE_SLOTS = 1 << 17
#: Slots that are planned before they are added to the schedule, so that it is copied less often.
_STEP = 256
#: Rows that are numbered together in one task.
_GROUP_ROWS = 5_000


def size_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """Weights by size ** ``power``, which favours small sources: ``source``, ``weight``."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return docs.groupBy("source").agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def _block(source: Column, weight: Column, k: Column) -> Column:
    """Block ``k`` of a source, ordered by its deadline; the release is the first slot that it may take."""
    turn = 1.0 / weight
    deadline = F.ceil((k + 1) * turn - 1e-9)
    return F.struct(deadline.alias("deadline"), source.alias("source"), F.floor(k * turn + 1e-9).alias("release"), k.alias("k"), weight.alias("weight"))


def _schedule(weights: Column, slots: Column) -> Column:
    """For each of ``slots`` slots, the place in ``weights``, which add up to 1, of the source that it goes to."""

    def take(state: Column, slot: Column) -> Column:
        waiting = state["waiting"]
        first = F.coalesce(F.array_min(F.filter(waiting, lambda x: x["release"] <= slot)), F.array_min(waiting))

        def follow(chosen: Column) -> Column:
            following = F.transform(waiting, lambda x: F.when(x["source"] == chosen["source"], _block(x["source"], x["weight"], x["k"] + 1)).otherwise(x))
            return F.struct(following.alias("waiting"), F.concat(state["order"], F.array(chosen["source"])).alias("order"))

        return _bound(first, follow)

    def take_some(state: Column, begin: Column) -> Column:
        own = F.struct(state["waiting"].alias("waiting"), none.alias("order"))
        planned = F.aggregate(F.sequence(begin, F.least(begin + _STEP, slots) - 1), own, take)
        return _bound(planned, lambda x: F.struct(x["waiting"].alias("waiting"), F.concat(state["order"], x["order"]).alias("order")))

    none = F.array().cast("array<int>")
    start = F.struct(F.transform(weights, lambda weight, i: _block(i, weight, F.lit(0).cast("long"))).alias("waiting"), none.alias("order"))
    return F.aggregate(F.sequence(F.lit(0), slots - 1, F.lit(_STEP)), start, take_some, lambda state: state["order"])


def cycle_slots(weights: DataFrame, cycle: int = CYCLE_SLOTS) -> DataFrame:
    """Each source's slots in one cycle: ``source``, ``slots`` (ascending), ``cycle`` (its length).

    ``weights`` is the stated list of sources, one row each.  A source too light for a slot, or whose weight is null or
    not positive, gets one at the end of the cycle.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    listed = weights.select(F.struct("source", weight.alias("weight")).alias("x")).agg(F.array_sort(F.collect_list("x")).alias("sources"))
    heavy = F.filter("sources", lambda x: x["weight"].isNotNull())
    total = F.aggregate("heavy", F.lit(0.0), lambda sum_, x: sum_ + x["weight"])
    planned = listed.where(F.size("sources") > 0).withColumn("heavy", heavy).withColumn("total", total)
    order = F.when(F.size("heavy") > 0, _schedule(F.transform("heavy", lambda x: x["weight"] / F.col("total")), F.lit(cycle)))
    slots = planned.select("heavy", F.posexplode(order).alias("slot", "place"))
    own = slots.groupBy(F.get("heavy", F.col("place"))["source"].alias("source")).agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    # the light ones come after the planned slots, each in a slot of its own
    names = planned.select(F.posexplode("sources").alias("i", "x"), F.size("sources").alias("more")).select("i", "more", F.col("x.source").alias("name"))
    slots = names.join(own, F.col("name").eqNullSafe(F.col("source")), "left")
    return slots.select(F.col("name").alias("source"), F.coalesce("slots", F.array(F.col("i") + cycle)).alias("slots"), (F.col("more") + cycle).alias("cycle"))


def mix(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS, cycle: int = CYCLE_SLOTS) -> DataFrame:
    """All rows of ``docs`` with their place in the mix, ``mix_position`` (unique, with gaps).

    In that order each source named in ``weights`` is within one block of ``block_rows`` rows of its
    weighted share, until the first source is used up; the others then go on in proportion.  No row
    is dropped or repeated.  Rows without a source count as one source; sources missing from
    ``weights`` come last.  Within a source, rows go by ``doc_id``; of equal rows either may be first.
    Columns of ``docs`` are kept, and one named ``mix_position`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.drop("mix_position")
    count = docs.count()
    groups, cycle = count // _GROUP_ROWS + 1, min(cycle, count // block_rows + 1)
    key = F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"))
    plan = cycle_slots(weights, cycle).select(key.alias("planned"), "slots", "cycle").checkpoint()
    keyed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), key.alias("own"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
    # sources without a weight are numbered together, under a null key
    keyed = keyed.join(F.broadcast(plan.select("planned")), F.col("own") == F.col("planned"), "left").withColumnRenamed("planned", "key")
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = keyed.groupBy("key", "part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    parts = parts.select(F.col("key").alias("of_key"), F.col("part").alias("of_part"), "before")
    within = Window.partitionBy("key", "part").orderBy("row.doc_id")
    numbered = keyed.withColumn("n", F.row_number().over(within) - 1)
    numbered = numbered.join(parts, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("part") == F.col("of_part")))
    numbered = numbered.join(F.broadcast(plan), F.col("key") == F.col("planned"), "left").withColumn("n", F.col("n") + F.col("before"))
    block = F.floor(F.col("n") / block_rows)
    turn = F.floor(block / F.size("slots"))
    slot = turn * F.col("cycle") + F.get("slots", (block % F.size("slots")).cast("int"))
    position = F.when(F.col("slots").isNull(), F.lit(1 << 62) + F.col("n")).otherwise(slot * block_rows + F.col("n") % block_rows)
    return numbered.select("row.*", position.alias("mix_position"))
