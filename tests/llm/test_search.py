"""Ranked search against scoring every document, and the bounds it prunes by."""

import math
import random
import re
from collections import Counter

import numpy as np

from brasserie.llm import search as s


def plain_search(docs, queries, k):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    held = [(doc, Counter(words(text))) for doc, text in docs if words(text)]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    for item, text in queries:
        scores = []
        for doc, c in held:
            m = 100 - 75 + 75 * c.total() * n_docs // total
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if c[w])
            scores += [(-score, doc)] if score > 0 else []
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


def test_same_as_scoring_every_document(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "a-b", "漢字", "X1"]
    some = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, some(rng.choice([1, 5, 30, 400]))) for i in range(900)] + [(900 + i, "w3 w5") for i in range(30)] + [(950, None), (951, " - ")]
    rng.shuffle(docs)
    queries = [(i, some(rng.choice([1, 3, 20]))) for i in range(25)] + [(30, "w3 W5 w3"), (31, "unseen"), (32, None), (33, "")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        got = s.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                       spark.createDataFrame(queries, "item_id long, text string"), 10, most_terms=40).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in got) == sorted(plain_search(docs, queries, 10))


def test_bounds_cover_every_document_of_an_interval():
    rng = np.random.default_rng(2)
    terms, docs = np.divmod(rng.choice(5 * 80, 150, replace=False), 80)
    p = s.Postings(terms, docs, rng.integers(1, 100, 150), 80)
    wanted, times = np.array([0, 2, 4]), np.array([1, 3, 1])
    lo = rng.integers(0, 79, 50)
    hi = lo + 1 + rng.integers(0, 80 - lo)
    bound, top = p.bounds(wanted, times, lo, hi)
    for a, b, most, doc in zip(lo, hi, bound, top):
        _, score = p.scores(wanted, times, np.array([a]), np.array([b]))
        assert score.max(initial=0) <= most and (not most or a <= doc < b)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a", 2), (1, "a", 3), (2, "a " * 200_000, 4)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(1, "a b"), (1, "a b")], "item_id long, text string")
    assert s.search(docs, queries.limit(0)).collect() == s.search(docs.limit(0), queries).collect() == []
    got = s.search(docs, queries).collect()
    assert sorted((r.rank, r.doc_id or 0) for r in got if r["rank"] == 1) == [(1, 0), (1, 0)]
