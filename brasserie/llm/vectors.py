"""Nearest neighbours of a query set, with cross-polytope hashing.

A hash table turns all vectors with the same pseudo-random rotation (random
signs and a fast Hadamard transform, three times) and files each unit vector
under the signed axis it lies nearest to. A query looks into the few axes that
it lies nearest to itself, in every table; what it finds there is ranked by
exact distance on the original vectors. A query that finds too few there is
compared with all vectors.

Queries are a small share of the rows. They go out in blocks of bounded size;
the indexed vectors stay where they are read, are hashed there, and each task
returns only the nearest few that it holds for each query. So no vector is
shuffled, and a crowd of near-equal vectors cannot gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_ROWS_AT_ONCE = 4096


class PolytopeTables:
    """``tables`` rotations of vectors with ``size`` components; codes are ``2 * axis``, plus 1 on its negative side."""

    def __init__(self, size: int, tables: int, seed: int = 5):
        self.width = 1 << max(size - 1, 0).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.width))

    def rotated(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        padded = np.zeros((len(unit), self.width))
        padded[:, : unit.shape[1]] = unit
        for signs in self.signs:
            yield reduce(lambda x, s: hadamard(x * s), signs, padded)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """(table, row): the nearest signed axis of each vector."""
        return np.array([(axis := np.abs(x).argmax(axis=1)) * 2 + (x[np.arange(len(x)), axis] < 0) for x in self.rotated(unit)])

    def probes(self, unit: np.ndarray, n: int) -> np.ndarray:
        """(table, row, code): True for the ``n`` signed axes nearest to each vector."""
        looked = []
        for x in self.rotated(unit):
            along = np.stack([x, -x], axis=2).reshape(len(x), -1)
            near = np.zeros(along.shape, bool)
            np.put_along_axis(near, np.argsort(-along, axis=1, kind="stable")[:, :n], True, axis=1)
            looked.append(near)
        return np.array(looked)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / math.sqrt(width)


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null or empty, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, tables: int = 16, probes: int = 8, query_block: int = 20_000
) -> DataFrame:
    """The ``k`` nearest found for every query row: (query_id, rank, vec_id, score), score being the Euclidean distance.

    ``vectors`` has vec_id and embedding. Ties go to the smaller vec_id. Rows
    with an unusable vector, or without an id, take no part. Vectors are
    compared only with those of the same length. A query does not find rows
    with its own id. It finds fewer than ``k`` only if there are no more.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    queries = rows.where("asks").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    hashed = cut_lineage(_search(rows, queries, k, tables, probes, query_block))
    served = hashed.where(F.col("rank") == k).select("query_id")
    short = cut_lineage(queries.join(served, queries.vec_id == served.query_id, "left_anti"))
    if short.isEmpty():
        return hashed
    return hashed.join(served, "query_id", "left_semi").union(_search(rows, short, k, 0, 0, query_block))


def _search(rows: DataFrame, queries: DataFrame, k: int, tables: int, probes: int, query_block: int) -> DataFrame:
    """Ranked finds of ``queries`` among ``rows``; without tables, every row is compared."""
    blocks = max(1, math.ceil(queries.count() / query_block))
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        shared = rows.sparkSession.sparkContext.broadcast(_by_length(asked, tables, probes))  # about query_block vectors
        found.append(rows.select("vec_id", "embedding").mapInPandas(_searcher(shared, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_length(asked: pd.DataFrame, tables: int, probes: int) -> dict[int, tuple]:
    """Queries of each vector length: ids, vectors, hash tables and the places they look into."""
    found = {}
    for size, own in asked.groupby(asked.embedding.map(len)):
        points = np.stack(own.embedding.to_list())
        hashing = PolytopeTables(size, tables) if tables else None
        found[size] = own.vec_id.to_numpy(), points, hashing, hashing and hashing.probes(_unit(points), probes)
    return found


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _searcher(shared, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by query: distances and ids of the nearest so far
        for batch in batches:
            sizes = batch.embedding.map(len).to_numpy()
            for size, (asked, queries, hashing, looked) in shared.value.items():
                own = batch[sizes == size]
                for at in range(0, len(own), _ROWS_AT_ONCE):
                    part = own.iloc[at : at + _ROWS_AT_ONCE]
                    ids, points = part.vec_id.to_numpy(), np.stack(part.embedding.to_list())
                    codes = hashing.codes(_unit(points)) if hashing else []
                    for i, query in enumerate(asked):
                        met = np.full(len(ids), hashing is None)
                        for table, code in enumerate(codes):
                            met |= looked[table, i][code]
                        rows = np.flatnonzero(met & (ids != query))
                        gap = np.sqrt(((points[rows] - queries[i]) ** 2).sum(axis=1))
                        far, near = best.get(query, (np.empty(0), np.empty(0, np.int64)))
                        far, near = np.append(far, gap), np.append(near, ids[rows])
                        if len(far) > k:
                            close = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1])
                            close = close[np.lexsort((near[close], far[close]))[:k]]
                            far, near = far[close], near[close]
                        best[query] = far, near
        for query, (far, near) in best.items():
            yield pd.DataFrame({"query_id": query, "vec_id": near, "score": far})

    return search


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
