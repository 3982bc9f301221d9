"""Learning toxicity from positives and unlabelled text: held-out accuracy, the risk's slope and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from brasserie.llm import toxicity as t


def invented_docs(n):
    """Made up for the test: random syllables; every tenth text has mild insults in it."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ko", "ri", "tu", "mel", "son"]) for _ in range(rng.randrange(1, 5)))
    for i in range(n):
        words = [word() for _ in range(rng.choice([5, 40, 40, 400]))]
        if toxic := i % 10 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Nitwit", "nitwits!", "blockhead", "dunce"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    rows = list(invented_docs(2000))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    got = t.score_documents(docs, labels, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0").collect()
    wrong = [r.doc_id for r in got if (r.score >= 0.5) != (r.doc_id % 10 == 0)]
    assert len(got) == 500 and len(wrong) <= 5


def test_slope_is_that_of_the_risk():
    rng = np.random.default_rng(1)
    some = lambda n: t.Texts([rng.choice(6, rng.integers(0, 5), replace=False) for _ in range(n)])
    texts, w = some(8), rng.normal(size=7)
    loss = lambda w: np.logaddexp(0, texts.logits(w[:-1], w[-1])).mean()
    slope = texts.gradient(t._likely(texts.logits(w[:-1], w[-1])) / texts.n, 6)
    steps = np.eye(7) * 1e-6
    assert np.allclose(slope, [(loss(w + d) - loss(w - d)) / 2e-6 for d in steps], atol=1e-6)


def test_odd_rows(spark):
    rows = [(1, "dunce"), (1, "dunce"), (None, None), (2, ""), (3, "x" * 1_000_000), (4, "\x00 é 漢字")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    found = t.score_documents(docs, labels, F.lit(True)).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert all(r.score < 1e-9 for r in t.score_documents(docs, labels.limit(0), F.lit(True)).collect())
    assert t.score_documents(docs.limit(0), labels, F.lit(True)).collect() == []
