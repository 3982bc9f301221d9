"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from brasserie.llm.vectors import hadamard, nearest


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(40, 24)), 25, axis=0) + 0.3 * rng.normal(size=(1000, 24))
    points[500:530] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [float("nan")] * 24), (2080, [None] * 24), (2100, [float("inf")] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest(vectors, F.col("vec_id") % 20 == 0, k=5, query_block=30).toPandas()
    assert set(out.query_id) == set(range(0, 1000, 20))
    hits = 0
    for query, own in out.sort_values("rank").groupby("query_id"):
        gap = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        gap[query] = np.inf
        true = np.lexsort((np.arange(1000), gap))[:5]
        assert np.allclose(own.score, gap[own.vec_id]) and own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(true) & set(own.vec_id))
    assert hits >= 0.9 * 250
    assert out[out.query_id == 500].sort_values("rank").vec_id.tolist() == [501, 502, 503, 504, 505]
    assert nearest(vectors.where("false"), F.lit(True)).isEmpty()


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=24 if i < 5 else 32).tolist()) for i in range(17)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.lit(True), k=10, tables=1, probes=1).toPandas().groupby("query_id").vec_id.nunique()
    assert found.to_dict() == {i: 4 if i < 5 else 10 for i in range(17)}
