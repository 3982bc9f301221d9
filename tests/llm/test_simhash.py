"""SimHash fingerprints, links and groups against plain Python."""

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from brasserie.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["one", "One  TWO three", "É é a b c d e f", "", None, " ".join(map(str, range(70_000)))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.fp % (1 << 64) for r in rows.select("i", simhash.fingerprint(F.col("text")).alias("fp")).collect()}
    assert got == {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert spark.range(1).select(F.xxhash64(F.lit("a b c")).alias("h")).first().h % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42)


def test_links_are_all_close_pairs_even_in_a_crowd(spark):
    rng = random.Random(3)
    crowd = {rng.getrandbits(64) for _ in range(50)}
    center = rng.getrandbits(64)
    crowd |= {center ^ sum(1 << b for b in rng.sample(range(14), rng.randint(0, 4))) for _ in range(400)}
    want = {frozenset(p) for p in combinations(crowd, 2) if (p[0] ^ p[1]).bit_count() <= 2}
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in crowd]
    got = simhash.links(spark.createDataFrame(signed, "fp long")).collect()
    assert len(got) == len(want) and {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in got} == want


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 105)], "a long, b long")
    roots = {r.fp: r.root for r in simhash.components(chain).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 105: 100}


def test_long_chains_in_any_order_take_few_passes(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(simhash, "cut_lineage", lambda df, cut=simhash.cut_lineage: stored.append(df) or cut(df))
    members = random.Random(1).sample(range(1000), 1000)
    chain = spark.createDataFrame(list(zip(members, members[1:], strict=False)), "a long, b long")
    roots = {r.fp: r.root for r in simhash.components(chain).collect()}
    assert roots == dict.fromkeys(range(1000), 0)
    assert len(stored) <= 30
    assert simhash.components(chain.limit(0)).isEmpty()


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (3, "a b c d", 2), (9, "other words in here", 3), (9, "other words in here", 3), (7, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect()), key=str) == [(3, "a b c d", 2), (7, None, 4), (9, "other words in here", 3)]
    assert simhash.keep_one_of_each(docs.where("false")).isEmpty()


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "soup of the day"), (None, "a table near the window"), (1, "bread and salted butter"), (1, "closed on every monday"), (2, "soup of the day")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect()), key=str) == sorted(rows[1:], key=str)
