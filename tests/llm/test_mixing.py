"""Source targets and Pareto order samples."""

import pytest

from brasserie.llm import mixing

KIND = "doc_id long, text string, source string"


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i % 40), s) for k, (s, n) in enumerate([("a", 400), ("b", 4000), ("c", 600), (None, 300)]) for i in range(k * 10_000, k * 10_000 + n)]
    rows += [(-1, None, "a"), (-2, "", "b"), (-3, " \n", None)]
    out = mixing.mix(spark.createDataFrame(rows, KIND)).toPandas()
    assert len(out) == len(rows) and out.copies.between(0, 2).all()
    assert (out[out["size"] == 0].copies == 0).all()
    by = out.assign(taken=out.copies * out["size"]).groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 40).all()
    again = mixing.mix(spark.createDataFrame(rows[::-1], KIND)).toPandas()
    assert dict(zip(out.doc_id, out.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))


def test_documents_are_repeated_with_their_own_columns(spark):
    docs = spark.createDataFrame([(i, "x y", "a") for i in range(20)], KIND).selectExpr("*", "doc_id AS copies", "1 AS _bin")
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == 30
    assert mixing.apply_mix(docs.where("false")).isEmpty()
