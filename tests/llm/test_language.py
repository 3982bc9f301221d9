"""Language identification on texts of made-up words with different letters for each language."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from brasserie.llm import language

LETTERS = {"aa": "abcde", "bb": "klmno", "cc": "stuvw"}


def prose(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    known = [(i, prose(lang, 60, i), lang) for i in range(40) for lang in LETTERS]
    field = language.fit(spark.createDataFrame([*known, (None, None, "aa"), (1, "", None)], "doc_id long, text string, lang string"))
    assert field.languages == ["aa", "bb", "cc"]
    new = [(100 + i, prose(lang, 30, 1000 + i), lang) for i in range(10) for lang in LETTERS]
    long = (7, prose("bb", 50_000, 5), "bb")
    odd = [(1, None, "und"), (2, "", "und"), (3, "12 34 -- \n", "und")]
    docs = spark.createDataFrame([*new, long, *odd], "doc_id long, text string, want string").withColumn("score", F.lit("clash"))
    rows = docs.select("want", language.identify(spark, field, F.col("text")).alias("x")).select("want", "x.*").collect()
    assert all(r.want == r.lang and 0 <= r.score <= 1 for r in rows)


def test_switched_text_is_labelled_word_by_word(spark):
    field = language.train([(lang, prose(lang, 60, i)) for i in range(40) for lang in LETTERS])
    labels = [x for _, x in language.label_words(field, prose("aa", 20, 77) + " " + prose("cc", 20, 78))]
    assert sum(a == b for a, b in zip(labels, ["aa"] * 20 + ["cc"] * 20, strict=True)) >= 38


def test_sample_is_bounded_and_covers_every_language(spark):
    rows = [(None if lang == "cc" else i, f"{lang} {i}", lang) for i in range(2000) for lang in LETTERS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = language.labelled_passages(docs.union(docs), per_language=40).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in drawn} == dict.fromkeys(LETTERS, 40)
    assert language.labelled_passages(docs, most_languages=2).select("lang").distinct().count() == 2


def test_texts_in_a_language_that_was_not_learned_go(spark):
    known = [(i, prose(lang, 60, i), lang) for i in range(40) for lang in ("aa", "bb")]
    # Made-up texts: the last ones have no label, and letters that no labelled text has.
    odd = [(100, prose("cc", 60, 1), None), (101, prose("aa", 60, 2) + " stuvw", None), (102, "stuvw", None)]
    docs = spark.createDataFrame([*known, *odd], "doc_id long, text string, lang string")
    kept = [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()]
    assert sorted(kept) == sorted([i for i, _, _ in known] + [101, 102])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = spark.createDataFrame([("word",)], "text string").select(language.identify(spark, language.fit(empty), F.col("text")).alias("x"))
    assert found.first().x.lang == "und"


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "soup of the day", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
