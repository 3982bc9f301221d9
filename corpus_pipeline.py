"""Training corpus from raw documents: known languages only, no near duplicates, sources mixed, texts tokenized.

Each stage takes the session, the documents that the stage before it kept,
and the data folder. All but the last return documents with their columns
unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.llm import language, mixing, pieces, simhash
from brasserie.sources.sinks import scratch_root

LEAST_SHARE = 0.35
LEAST_FAMILIAR = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language, passages in others included.

    Texts without a letter or a leading language go, and so do texts in a
    language that no labelled document has, as far as its words look different.
    If no document has a label to learn from, every text with a letter stays.
    """
    field = language.fit(docs)
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(spark, field, F.col("text")).alias("found"))
    known = (F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_SHARE)
    return found.where(known & (F.col("found.familiar") >= LEAST_FAMILIAR)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.apply_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return pieces.tokenize(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
