"""Toxic texts, learned from confirmed toxic examples and unlabelled text.

Nobody labels the texts that are fine, so the classifier is fitted to
positives and to a mixture. With ``prior`` the toxic share of the mixture, the
risk on fine texts is the mixture's risk less the part that its toxic texts
have in it. That difference is negative only when the model has learned the
examples by heart; steps then go the other way (non-negative risk).

A text's features are its words and their runs of five bytes, present or not.
Only those that toxic examples have significantly more often than the mixture
take part, so a very long text does not add up to a toxic one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.llm.search import words
from brasserie.sources.sinks import cut_lineage

_BITS = 22
_GRAM = 5
_WORDS_KEPT = 500_000


class Features(dict):
    """Hashed features of words, remembered; ``chosen`` narrows them to those of a model."""

    def __init__(self, chosen: set[int] | None = None):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        marked = b"<" + word + b">"
        parts = {marked, *(marked[i : i + _GRAM] for i in range(len(marked) - _GRAM + 1))}
        found = {zlib.crc32(p) >> (32 - _BITS) for p in parts}
        self[word] = kept = tuple(found if self.chosen is None else found & self.chosen)
        return kept

    def of(self, text: bytes | None) -> set[int]:
        if len(self) > _WORDS_KEPT:
            self.clear()
        return set(chain.from_iterable(map(self.__getitem__, set(words(text)))))


class Texts:
    """The features of many texts, as flat arrays."""

    def __init__(self, features: list[np.ndarray]):
        self.n = len(features)
        self.rows = np.repeat(np.arange(self.n), [len(f) for f in features])
        self.features = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.n) + bias

    def gradient(self, slope: np.ndarray, size: int) -> np.ndarray:
        """For ``size`` weights and the bias, from the slope of each text's loss."""
        return np.append(np.bincount(self.features, slope[self.rows], size), slope.sum())


def _likely(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_weights(toxic: Texts, mixed: Texts, size: int, prior: float, steps: int = 200) -> np.ndarray:
    """Weights of ``size`` features and a bias that minimise the non-negative risk, by Adam over all texts at once."""
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        t, m = toxic.logits(w[:-1], w[-1]), mixed.logits(w[:-1], w[-1])
        fine_risk = np.logaddexp(0, m).mean() - prior * np.logaddexp(0, t).mean()
        as_fine = mixed.gradient(_likely(m) / mixed.n, size) - toxic.gradient(prior * _likely(t) / toxic.n, size)
        slope = toxic.gradient(-prior * _likely(-t) / toxic.n, size) + as_fine if fine_risk >= 0 else -as_fine
        slope[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def _features(chosen: set[int] | None = None):
    """Column function: hashed features of a text, all or only the chosen ones."""

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Features(chosen)
        for batch in batches:
            yield pd.Series([np.fromiter(known.of(text), np.int32) for text in batch])

    return found


def significant(texts: DataFrame, least: float = 4.0, most: int = 4096) -> list[int]:
    """Features that toxic texts have more often than the mixture, by at least ``least`` standard deviations."""
    n = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("mixed")).first()
    found = texts.select("toxic", F.explode(_features()("text")).alias("feature"))
    seen = found.groupBy("feature").agg(F.count_if("toxic").alias("toxic"), (F.count_if(~F.col("toxic")) / max(n.mixed, 1)).alias("rate"))
    due = n.toxic * F.col("rate")
    z = (F.col("toxic") - due) / F.sqrt(due * (1 - F.col("rate")) + 1)
    return sorted(r.feature for r in seen.where(z >= least).orderBy(z.desc(), "feature").limit(most).select("feature").collect())


def _thinned(df: DataFrame, by: str, rows: int, most: int) -> DataFrame:
    """About ``most`` of the ``rows`` rows, chosen by a hash of ``by``."""
    return df.where(F.pmod(F.xxhash64(by), F.lit(1 << 30)) < int((1 << 30) * min(most / max(rows, 1), 1.0)))


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = 4000, most_mixed: int = 12_000) -> tuple[dict[int, float], float]:
    """Weights by feature, and the bias.

    ``docs`` (doc_id, text) are the unlabelled texts, ``toxic_ids`` (doc_id)
    the confirmed toxic ones among them and ``prior`` their true share. Learns
    from about ``most_toxic`` and ``most_mixed`` texts, however many there are.
    """
    some = _thinned(toxic_ids.distinct(), "doc_id", toxic_ids.distinct().count(), most_toxic)
    toxic = docs.join(F.broadcast(some), "doc_id")  # about most_toxic ids
    mixed = _thinned(docs, "text", docs.count(), most_mixed)
    texts = [df.select(F.col("text").cast("binary").alias("text"), F.lit(t).alias("toxic")).distinct() for df, t in ((toxic, True), (mixed, False))]
    sample = cut_lineage(texts[0].unionByName(texts[1]))
    chosen = significant(sample)
    rows = sample.select("toxic", _features(set(chosen))("text").alias("features")).toPandas()
    toxic, mixed = (Texts([np.searchsorted(chosen, f) for f in rows.features[rows.toxic == t]]) for t in (True, False))
    if not toxic.n or not mixed.n:
        return {}, -np.inf
    weights = fit_weights(toxic, mixed, len(chosen), prior)
    return dict(zip(chosen, weights.tolist())), float(weights[-1])


def toxicity(spark: SparkSession, model: tuple[dict[int, float], float], text: Column) -> Column:
    """How likely each text is toxic, 0 to 1. Null and blank texts get the score of a text without any sign."""
    shared = spark.sparkContext.broadcast(model)  # at most 4096 weights

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        known = Features(set(weights))
        for batch in batches:
            sums = [sum(map(weights.__getitem__, sorted(known.of(text)))) for text in batch]
            yield pd.Series(_likely(np.array(sums, float) + bias))

    return scored(text.cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, prior: float | None = None) -> DataFrame:
    """``docs`` with a toxicity ``score``, learned where ``learn`` (a condition on doc_id) holds.

    ``labels`` has doc_id and toxic (1: confirmed). ``prior``, the toxic share
    of all texts, is taken from the labels unless given. Without a toxic
    example every score is close to 0. Null texts are scored as empty, and rows that
    repeat a doc_id one by one.
    """
    known = labels.where(learn & F.col("toxic").isNotNull())
    if prior is None:
        prior = min(max(known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0, 0.001), 0.5)
    model = fit(docs.where(learn).select("doc_id", "text"), known.where("toxic = 1").select("doc_id"), prior)
    return docs.withColumn("score", toxicity(docs.sparkSession, model, F.col("text")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of them, by the checksum of the id, is held out to judge the model on."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scores = score_documents(docs, labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
