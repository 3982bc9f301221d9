"""Winnowed fingerprints: the match guarantee, ties and odd texts."""

import random

from pyspark.sql import functions as F

from brasserie.llm import winnowing as w


def kept(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("k", w.winnow(F.col("text")))
    return [(r.h, r.p) for r in sorted(rows.select("i", w.hashes(F.col("k")).alias("h"), w.positions(F.col("k")).alias("p")).collect())]


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    texts = []
    for _ in range(40):
        shared = words(6)
        texts += [" ".join(words(rng.randrange(30)) + shared + words(9)), " ".join(words(rng.randrange(30)) + shared)]
    found = kept(spark, texts)
    assert all(set(a[0]) & set(b[0]) for a, b in zip(found[::2], found[1::2], strict=True))


def test_every_window_keeps_its_rightmost_smallest(spark):
    text = "a b a b a b a b a b c d e f"
    tokens = text.split()
    runs = [tuple(tokens[i : i + 3]) for i in range(12)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(runs)], "i int, a string, b string, c string")
    value = {r.i: r.h for r in rows.select("i", F.expr("xxhash64(a, b, c) >> 32").alias("h")).collect()}
    want = sorted({min(range(i, i + 4), key=lambda j: (value[j], -j)) for i in range(9)})
    assert kept(spark, [text])[0][1] == want


def test_odd_texts(spark):
    none, empty, one, two, long = kept(spark, [None, "", "one", "one two", "x" * 100_000])
    assert none == empty == ([], []) and len(one[0]) == len(two[0]) == 1 and len(long[0]) >= 1
    alike = spark.range(1).select(w.likeness(F.array().cast("array<bigint>"), F.array().cast("array<bigint>")).alias("x"))
    assert alike.first().x == 1.0


def test_passages_in_unbroken_text_share_a_hash(spark):
    rng = random.Random(3)
    for first, last in ((0x4E00, 0x9FA5), (0x0E01, 0x0E2E), (0x61, 0x7A)):
        some = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
        texts = []
        for shift in range(16):
            shared = some(17)
            texts += [some(20) + shared + some(5), some(20 + shift) + shared]
        found = kept(spark, texts)
        assert all(set(a[0]) & set(b[0]) for a, b in zip(found[::2], found[1::2], strict=True))
