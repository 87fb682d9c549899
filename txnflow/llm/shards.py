"""Sharding: documents dealt to shards that hold about the same bytes, tokens and rows.

Equal texts form a group, and small groups are taken together in bundles, whose number does not grow with the
corpus.  Each group or bundle is a vector of bytes, tokens and rows.  The largest is placed first, and
each one where the dot product of its vector with what the shard can still take is highest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.workspace import checkpoint_root

#: What every row costs besides its text.
ROW_BYTES = 16
#: Bundles per shard.  With fewer groups than bundles, most groups are placed by themselves.
BUNDLES = 512
#: A group stays whole up to this part of a shard in each measure; a larger one is spread over several.
WHOLE = 0.5
#: No task numbers more rows at once than about this part of a shard.
_PIECE = 1 / 16
#: How much more even bytes count than even tokens and rows.
_PULL = np.array([4.0, 1.0, 1.0])

_MEASURES = ["bytes", "tokens", "rows"]


class Item(NamedTuple):
    """What is placed as one: its part of a shard in each measure, and its units, by number."""

    size: np.ndarray
    units: list[int]


def row_bytes(text: Column | str) -> Column:
    """Bytes of a row in a shard; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _place(items: list[Item], shards: int) -> list[int]:
    """The shard of each item, largest first."""
    left, out = np.ones((shards, len(_MEASURES))), [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i].size.max()):
        out[i] = int(np.argmax(left @ (items[i].size * _PULL)))
        left[out[i]] -= items[i].size
    return out


def _items(sizes: np.ndarray, keys: list[tuple[int, int]]) -> list[Item]:
    """Bundles by themselves; the pieces of one group together, as many as make up WHOLE of a shard."""
    groups: dict[tuple[int, bool], list[int]] = {}
    for i, (key, piece) in enumerate(keys):
        groups.setdefault((key, piece >= 0), []).append(i)
    items = []
    for own in groups.values():
        parts = min(len(own), math.ceil(sizes[own].sum(0).max() / WHOLE)) if len(own) > 1 else 1
        for units in np.array_split(own, parts):
            items.append(Item(sizes[units].sum(0), units.tolist()))
    return items


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """All rows of ``docs`` with their ``shard``, from 0, and their ``slot`` there, gapless from 0.

    Shards are about equal in bytes (``row_bytes``), and as far as that allows in tokens (words) and rows.  Rows with
    equal texts are in one shard, or in few where they are too many; null and empty texts count as equal.  Rows
    that also share a ``doc_id`` always stay together.  Other columns are kept; ``shard`` and ``slot`` are replaced.

    Only sizes reach Spark's driver: those of BUNDLES bundles for each shard and of the groups too large for one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs, cuts, bundles = docs.drop("shard", "slot"), 2 * shards * round(1 / _PIECE), shards * BUNDLES
    name = lambda x: name(f"_{x}") if x in docs.columns else x
    group, cut, large, pieces, before = map(name, ("group", "cut", "large", "pieces", "before"))
    keyed = docs.withColumns({group: F.xxhash64(F.coalesce("text", F.lit(""))), cut: F.pmod(F.xxhash64("doc_id"), F.lit(cuts))})
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    measured = keyed.select(group, cut, row_bytes("text").alias("bytes"), tokens.alias("tokens"), F.lit(1).alias("rows"))
    sums = [F.sum(c).alias(c) for c in _MEASURES]
    measured = measured.groupBy(group, cut).agg(*sums).checkpoint()
    share = [(x or 1) / shards for x in measured.agg(*sums).first()]

    parts = F.ceil(F.greatest(*(F.col(c) / F.lit(s) for c, s in zip(_MEASURES, share, strict=True))) / _PIECE)
    groups = measured.groupBy(group).agg(*sums).select(F.col(group).alias(large), parts.alias(pieces)).where(F.col(pieces) > 1).checkpoint()

    def unit(rows: DataFrame) -> DataFrame:
        """Rows of a large group go by its hash and a piece; all others by a bundle, with piece -1."""
        rows = rows.join(F.broadcast(groups), F.col(group) == F.col(large), "left")
        piece = F.coalesce(F.floor(F.col(cut) * F.col(pieces) / cuts), F.lit(-1)).cast("int")
        return rows.withColumns({large: F.coalesce(large, F.pmod(group, F.lit(bundles))), pieces: piece})

    units = unit(measured).groupBy(large, pieces).agg(*sums).collect()
    sizes = np.array([[r[c] for c in _MEASURES] for r in units], float).reshape(-1, len(_MEASURES))
    items = _items(sizes / share, [(r[0], r[1]) for r in units])
    filled, places = [0] * shards, []
    for item, shard in zip(items, _place(items, shards), strict=True):
        for i in item.units:
            places.append((units[i][0], units[i][1], shard, filled[shard]))
            filled[shard] += units[i]["rows"]
    placed = spark.createDataFrame(places, f"{large} long, {pieces} int, shard int, {before} long")
    rows = unit(keyed).join(F.broadcast(placed), [large, pieces])
    within = Window.partitionBy(large, pieces).orderBy(F.col("doc_id").asc_nulls_last())
    return rows.withColumn("slot", F.col(before) + F.row_number().over(within) - 1).select(*(F.col(f"`{c}`") for c in docs.columns), "shard", "slot")
