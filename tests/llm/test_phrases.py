"""Phrase counts and collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from brasserie.llm import phrases as p


def plain_counts(rows, most_words):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, most_words + 1):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts, total


def plain_collocations(rows, most_words, least, top):
    counts, total = plain_counts(rows, most_words)
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in frequent.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(k[0] == lang and len(k[1]) > len(words) and 100 * f >= 50 * a and inside(k[1]) for k, f in frequent.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks = Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score


@pytest.fixture()
def rows():
    rng = random.Random(5)
    words = ["of", "The", "x", "é", "ÉA", "new", "york", "New York", "a\ta", "b"]
    some = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "en", "en", None, "und", "fr"]), some()) for _ in range(300)] + [("en", None), ("fr", ""), (None, " . ")]


@pytest.mark.parametrize("most_words", [2, 3, 4])
def test_same_as_counting_every_phrase(spark, rows, most_words):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in p.collocations(docs, most_words, 10, top=40).collect())
    assert got == sorted(plain_collocations(rows, most_words, 10, 40)) and len(got) > 20


def test_spilling_and_bursting_lose_nothing(rows):
    texts = [text.encode() for lang, text in rows if lang == "en" and text]
    trie, got = p.PhraseTrie("en", 3, full=2), Counter()
    for i, text in enumerate(texts):
        trie.add([text])
        runs = list(trie.spill(trie.held // 2 if i % 3 else 0)) + list(trie.spill(0) if i == len(texts) - 1 else [])
        for names, counts in runs:
            names = names.to_pylist()
            assert names == sorted(set(names))
            got.update(dict(zip(names, counts.to_pylist())))
    want, _ = plain_counts([("en", t.decode()) for t in texts], 3)
    assert got == {" ".join(w).encode(): n for (_, w), n in want.items() if len(w) == 3}


def test_no_documents(spark):
    assert p.collocations(spark.createDataFrame([], "lang string, text string, extra int")).collect() == []
    few = spark.createDataFrame([("en", "a b " * 9)] * 2, "lang string, text string")
    assert [(r.phrase, r.a, r.l, r.r, r.n, r.score) for r in p.collocations(few).collect()] == [("a b a", 16, 18, 18, 36, 790123), ("b a b", 16, 18, 18, 36, 790123)]
