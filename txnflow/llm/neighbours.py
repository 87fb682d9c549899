"""Nearest vectors by largest inner product, through a learned partition of the vectors.

A sample's neighbour graph is cut into parts of equal size with few edges between them, and a small
classifier learns which part a vector belongs to.  Every vector is filed under its most probable
part; a query searches its several most probable parts, exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The partition is learned from so many vectors at most, chosen by a hash of their ids.
SAMPLE_ROWS = 10_000
#: Vectors of the sample in a part, and the most parts there are.
PART_ROWS, MOST_PARTS = 250, 32
#: Queries search as many parts as hold this share of the neighbours in the sample.
SHARE_FOUND = 0.97

_NEIGHBOURS = 10
_CHUNK_ROWS = 20_000


class Router(NamedTuple):
    """Weights of the classifier (the last row is the constant term), and how many parts to search."""

    weights: np.ndarray
    scale: float
    searched: int


def _neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k largest inner products with each row, itself left out."""
    near = np.empty((len(vectors), k), np.int64)
    for i in range(0, len(vectors), 1000):
        products = vectors[i : i + 1000] @ vectors.T
        products[np.arange(len(products)), np.arange(i, i + len(products))] = -np.inf
        near[i : i + 1000] = np.argpartition(-products, k - 1, axis=1)[:, :k]
    return near


def _halved(vectors: np.ndarray, rows: np.ndarray, parts: int, part: np.ndarray, first: int = 0) -> None:
    """Number the parts of ``rows``, cut again and again across their widest direction."""
    if parts == 1:
        part[rows] = first
        return
    own = vectors[rows] - vectors[rows].mean(0)
    along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
    order, middle = rows[np.argsort(along, kind="stable")], len(rows) * (parts // 2) // parts
    _halved(vectors, order[:middle], parts // 2, part, first)
    _halved(vectors, order[middle:], parts - parts // 2, part, first + parts // 2)


def _balanced(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """A part for each row: few neighbours apart, and no part a tenth larger than the mean."""
    part = np.zeros(len(vectors), np.int64)
    _halved(vectors, np.arange(len(vectors)), parts, part)
    most = int(1.1 * len(part) / parts) + 1
    for _ in range(10):
        votes = np.zeros((len(part), parts), np.int32)
        np.add.at(votes, (np.arange(len(part))[:, None], part[near]), 1)
        np.add.at(votes, (near, part[:, None]), 1)
        rows, wanted = np.arange(len(part)), votes.argmax(1)
        gain = votes[rows, wanted] - votes[rows, part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            if sizes[wanted[i]] < most:
                sizes[part[i]] -= 1
                sizes[wanted[i]] += 1
                part[i] = wanted[i]
    return part


def _probabilities(vectors: np.ndarray, router: Router) -> np.ndarray:
    return vectors * router.scale @ router.weights[:-1] + router.weights[-1]


def learn_router(vectors: np.ndarray) -> Router:
    """Cut the neighbour graph of the rows into parts and fit the classifier to where neighbours lie."""
    parts = min(MOST_PARTS, len(vectors) // PART_ROWS)
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1.0, 1)
    near = _neighbours(vectors, _NEIGHBOURS)
    part = _balanced(vectors, near, parts)
    target = np.zeros((len(part), parts))
    np.add.at(target, (np.arange(len(part))[:, None], np.column_stack([part, part[near]])), 1 / (_NEIGHBOURS + 1))
    scale = float(1 / vectors.std())
    inputs = np.column_stack([vectors * scale, np.ones(len(vectors))])
    weights, speed, size = np.zeros((inputs.shape[1], parts)), 0.0, 0.0
    for step in range(1, 301):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(1, keepdims=True) - target) / len(inputs)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights = weights - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    router = Router(weights, scale, parts)
    scores = _probabilities(vectors, router)
    filed = scores.argmax(1)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.sort(place[np.arange(len(part))[:, None], filed[near]].ravel())
    return router._replace(searched=int(needed[int(SHARE_FOUND * (len(needed) - 1))]) + 1)


def _parts(vector: Column, router: Router, sizes: np.ndarray | None, wanted: int) -> Column:
    """The part a vector is filed under or, with the parts' sizes, all parts that a query searches."""

    def route(vectors: pa.Array) -> pa.Array:
        rows = np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)
        if not len(rows):
            return pa.array([], pa.list_(pa.int64()))
        order = np.argsort(-_probabilities(rows, router), axis=1, kind="stable")
        if sizes is None:
            return pa.array(order[:, :1].tolist(), pa.list_(pa.int64()))
        enough = np.maximum((np.cumsum(sizes[order], axis=1) <= wanted).sum(1) + 1, router.searched)
        return pa.array([own[:n].tolist() for own, n in zip(order, enough, strict=True)], pa.list_(pa.int64()))

    return F.arrow_udf(route, "array<long>")(vector)


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best of these candidates for each of these queries."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(candidates) and len(queries):
        matrix = lambda table: np.array(table.column("vector").to_pylist(), np.float64)
        ids, rows = candidates.column("vec_id").to_numpy(), matrix(candidates)
        for query, own in zip(queries.column("vec_id").to_numpy(), matrix(queries), strict=True):
            near = rows @ own
            near[ids == query] = -np.inf
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            best = np.flatnonzero((near >= least - 1e-9 * max(1.0, abs(least))) & (near > -np.inf)) if np.isfinite(least) else np.flatnonzero(near > -np.inf)
            exact = (rows[best] * own).sum(1)  # equal vectors get equal scores, whatever their place
            best = np.lexsort((ids[best], -exact))[:k], best
            found[0].append(np.full(len(best[0]), query))
            found[1].append(ids[best[1]][best[0]])
            found[2].append(exact[best[0]])
    return pa.table([np.concatenate(x) for x in found], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found to every row for which ``queries`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``.  ``score`` is the inner product in double
    precision; ties go to the smaller ``vec_id``, and a vector is not its own neighbour.  Vectors that
    are null, zero or not finite take no part.  Of equal vectors the ``k + 1`` smallest ids are filed,
    which is all that any answer can hold.  A part is searched in chunks, so none has to fit one task.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), queries.alias("asks"))
    rows = rows.where(F.forall("vector", usable) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).where("false")
    router = learn_router(np.array([row["vector"] for row in sample]))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    filed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    filed = filed.select("vec_id", "vector", F.get(_parts(F.col("vector"), router, None, k), F.lit(0)).alias("part"))
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for row in filed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    chunks = int(sizes.max()) // _CHUNK_ROWS + 1
    filed = filed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)))
    asked = rows.where("asks").select("vec_id", "vector", F.explode(_parts(F.col("vector"), router, sizes, k)).alias("part"))
    asked = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    pairs = filed.groupBy("part", "chunk").cogroup(asked.groupBy("part", "chunk"))
    found = pairs.applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
