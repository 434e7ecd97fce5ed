"""Nearest neighbours with vantage-point trees.

Vectors are dealt into shards of bounded size. Each shard builds a tree: a
vantage point and a radius split its vectors into an inner and an outer half,
and so on. A query skips a half that the triangle inequality proves to be farther than the
neighbours it already has. ``relax`` below one skips more than is proven, which
is faster and may miss some; one is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.files import read_source

NEIGHBOURS = 10
SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
LEAF_VECTORS = 128
# Numbers that one distance computation holds at a time (32 MB).
CHUNK = 4_000_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``."""
    step = max(1, CHUNK // max(1, b.size))
    parts = [np.sqrt(((a[i : i + step, None] - b[None]) ** 2).sum(axis=2)) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.empty((0, len(b)))


def possibly_nearer(queries: np.ndarray, vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Which vectors may be within each query's limit; one matrix product rules out most of the others.

    The product rounds differently than :func:`distances`, so close calls stay in.
    """
    size = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)[None]
    return ~(size * (1 - 1e-9) - 2 * queries @ vectors.T > limits[:, None] ** 2)


class VantageTree:
    """A tree over vectors; ``nearest`` searches it for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) > LEAF_VECTORS:
            point = self.vectors[rows[len(rows) // 2]]
            away = distances(self.vectors[rows], point[None])[:, 0]
            radius = float(np.median(away))
            inner = away <= radius
            if not inner.all():  # else most vectors are copies of one another
                return point, radius, self._split(rows[inner]), self._split(rows[~inner])
        return rows

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest vectors of each query, ties to the smaller id; inf where there are fewer.

        A vector with the query's own id does not count.
        """
        best = np.full((len(queries), k), np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)), ids, queries, best, relax)
        return best

    def _visit(self, node, active: np.ndarray, ids: np.ndarray, queries: np.ndarray, best, relax: float) -> None:
        if not len(active):
            return
        if isinstance(node, tuple):
            point, radius, inner, outer = node
            gap = distances(queries[active], point[None])[:, 0] - radius
            inside = gap <= 0
            self._visit(inner, active[inside], ids, queries, best, relax)
            self._visit(outer, active[~inside], ids, queries, best, relax)
            # Rounding must not skip a vector that ties with the farthest one held.
            open_ = np.abs(gap) <= relax * best[0][active, -1] * (1 + 1e-12) + 1e-12
            self._visit(outer, active[inside & open_], ids, queries, best, relax)
            self._visit(inner, active[~inside & open_], ids, queries, best, relax)
            return
        near = possibly_nearer(queries[active], self.vectors[node], best[0][active, -1])
        near &= ids[active, None] != self.ids[node][None]
        active, near = active[near.any(axis=1)], near[near.any(axis=1)]
        if not len(active):
            return
        found = np.full(near.shape, np.inf)
        query, vector = np.nonzero(near)
        found[near] = np.sqrt(((queries[active[query]] - self.vectors[node[vector]]) ** 2).sum(axis=1))
        away = np.concatenate((best[0][active], found), axis=1)
        names = np.concatenate((best[1][active], np.broadcast_to(self.ids[node], found.shape)), axis=1)
        order = np.lexsort((names, away), axis=1)[:, : best[0].shape[1]]
        best[0][active] = np.take_along_axis(away, order, axis=1)
        best[1][active] = np.take_along_axis(names, order, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or empty, all components finite, not all zero."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, relax: float = 1.0,
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest rows of each row that ``is_query`` selects: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. ``score`` is the Euclidean distance in
    double precision, ties go to the smaller vec_id. Rows that cannot be compared or lack a vec_id
    take no part; vectors of different length are not compared; other columns are ignored.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("width"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-max(1, n) // shard_vectors), -(-max(1, asked) // QUERY_BLOCK)

    def dealt(own: str, parts: int, other: str, copies: int) -> list[Column]:
        # An int like the exploded number: keys of different types would not meet in one task.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return [part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)]

    # Every block of queries meets every shard.
    index = rows.select("vec_id", "vector", "width", *dealt("shard", shards, "block", blocks))
    queries = rows.where("is_query").select("vec_id", "vector", "width", *dealt("block", blocks, "shard", shards))

    def search(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        tree = VantageTree(stored["vec_id"].to_numpy(), np.stack(stored["vector"]))
        ids = asking["vec_id"].to_numpy()
        away, names = tree.nearest(ids, np.stack(asking["vector"]), k, relax)
        found = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": names.ravel(), "score": away.ravel()})
        return found[np.isfinite(found["score"])]

    keys = ["width", "shard", "block"]
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    return nearest_neighbours(read_source(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
