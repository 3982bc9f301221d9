"""Log-likelihood of whole documents under a recurrent language model, beside a word-frequency baseline.

Word counts come from all training documents, and the network is trained on
all of them where they are read. The most frequent words form its vocabulary.
Any other word is predicted as "other" by the network and told apart by its
smoothed frequency among the others, so the score is a probability over all
texts.

Counts of frequent words, a table of fixed size, travel with the tasks that
read the texts. Only the remaining words are joined with the full count
table; none of them is frequent, so that join has no hot key.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.llm.recurrent import END, RecurrentModel, train
from brasserie.sources.sinks import cut_lineage

_SPACE = r"[\x20\x09-\x0D]+"
_CARRIED = 60_000
_WORDS_AT_ONCE = 400_000
_TOKENS_A_COPY = 1_000_000
_MEANS = 16  # tasks that average the copies before the driver does


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; only A-Z are lower-cased, words end at ASCII white space."""
    words = docs.select(F.explode(F.split("text", _SPACE)).alias("word")).where("word != ''")
    written = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return written.groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))


def fit(model: RecurrentModel, training: DataFrame, ids: dict[bytes, int], tokens: int, rounds: int = 3, lanes: int = 512) -> RecurrentModel:
    """The model fitted to all texts of ``training``, which have ``tokens`` tokens; ``ids`` has the network's words.

    Each round takes another share of the texts. Every task fits its own copy
    of the model to all its texts of that share; the next round starts from
    the mean of the copies, weighted by their tokens. Every text is read once,
    and each step takes in ``lanes`` texts side by side, whatever the size of
    the corpus; a larger one is read by more tasks of about the same size.
    """
    context = training.sparkSession.sparkContext
    words = context.broadcast(ids)
    other = len(model.inputs) - 1
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = 0.0, 0
        for batch in batches:
            for row, n in zip(batch.weights, batch.tokens, strict=True):
                total, seen = total + n * np.frombuffer(row, np.float32).astype(float), seen + n
        if seen:
            yield pd.DataFrame({"weights": [(total / seen).astype(np.float32).tobytes()], "tokens": [seen]})

    for i in range(rounds):
        start = context.broadcast(model)

        def fitted(batches: Iterator[pd.DataFrame], start=start, rate=0.01 * 0.3**i) -> Iterator[pd.DataFrame]:
            def blocks() -> Iterator[np.ndarray]:
                held: list[int] = []
                for batch in batches:
                    for text in batch.text:
                        held.extend(words.value.get(w, other) for w in text.lower().split())
                        held.append(END)
                        if len(held) > _WORDS_AT_ONCE:
                            yield np.array(held)
                            held = []
                if held:
                    yield np.array(held)

            own = start.value.unpacked(start.value.packed())
            if n := train(own, blocks(), 1, lanes, rate=rate):
                yield pd.DataFrame({"weights": [own.packed().tobytes()], "tokens": [n]})

        texts = training.where(share == i).select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        copies = texts.coalesce(tokens // _TOKENS_A_COPY + 1).mapInPandas(fitted, "weights binary, tokens long")
        found = copies.repartition(_MEANS).mapInPandas(average, "weights binary, tokens long").toPandas()
        for mean in average(iter([found])):
            model = model.unpacked(np.frombuffer(mean.weights[0], np.float32))
    return model


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    vocabulary: int = 3072,
    members: int = 64,
    hidden: int = 16,
) -> DataFrame:
    """Scores of every text of ``docs`` (doc_id, text), learned from ``training`` (doc_id, text).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, in
    log10. A text's tokens are its words and one end; null counts as empty.
    The network's weights and the word counts are both learned from all
    training texts. Rows that repeat a doc_id are scored one by one.
    """
    spark = docs.sparkSession
    counts = cut_lineage(word_counts(training))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    ends = training.count()
    n_train, distinct = total.n + ends, total.words + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(_CARRIED).collect()

    seen = np.array([ends, *(r.n for r in top)], float)
    carried = {r.word.encode(): i for i, r in enumerate(top, END + 1)}
    inner = seen[:vocabulary]
    others = n_train - inner.sum()
    model = RecurrentModel.new(np.maximum(inner, 0.5), others, members, hidden)
    model = fit(model, training, {w: i for w, i in carried.items() if i < vocabulary}, n_train)
    # Smoothed mass of all words outside the vocabulary, one unseen word included.
    rest = math.log10(n_train + distinct + 1 - (inner + 1).sum()) if distinct + 1 > len(inner) else 0.0
    shared = spark.sparkContext.broadcast((carried, np.log10(seen + 1), seen > 0, model))  # at most _CARRIED words

    @F.pandas_udf("tokens long, known long, base double, score double, rare array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place, weight, is_known, network = shared.value
        outside = len(network.inputs) - 1

        def judged(texts: list[np.ndarray], rare: list[list[str]]) -> pd.DataFrame:
            lengths = np.array([len(x) for x in texts])
            flat, begin = np.concatenate(texts), np.cumsum(lengths) - lengths
            logs, out = np.where(flat >= 0, weight[flat], 0.0), (flat < 0) | (flat >= vocabulary)
            inside = np.where(out, outside, flat)
            per_text = lambda x: np.add.reduceat(x, begin)
            net = network.score(np.split(inside, begin[1:])) / math.log(10)
            return pd.DataFrame({
                "tokens": lengths,
                "known": per_text(((flat >= 0) & is_known[flat]).astype(np.int64)),
                "base": per_text(logs),
                "score": net + per_text(np.where(out, logs - rest, 0.0)),
                "rare": rare,
            })

        for batch in batches:
            texts, rare, held = [], [], 0
            for text in batch:
                words = (text or b"").lower().split()  # on bytes both touch ASCII only
                found = [place.get(w, -1) for w in words]
                rare.append([w.decode() for w, i in zip(words, found, strict=True) if i < 0] if -1 in found else [])
                texts.append(np.array([*found, END], np.int64))
                held += len(found)
                if held > _WORDS_AT_ONCE:
                    yield judged(texts, rare)
                    texts, rare, held = [], [], 0
            if texts:
                yield judged(texts, rare)

    marked = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scored.asNondeterministic()(F.col("text").cast("binary")).alias("s"))
    judged = cut_lineage(marked.select("doc_id", "row", "s.*"))
    rare = judged.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    seen_rare = F.coalesce(F.col("n"), F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(F.log10(seen_rare + 1)).alias("more"), F.sum((seen_rare > 0).cast("long")).alias("more_known"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return judged.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + zero("more_known")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more") - F.col("tokens") * math.log10(n_train + distinct + 1)).alias("base_score"),
        (F.col("score") + zero("more")).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, to compare models on: a seventh of them, by the checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scores = score_texts(docs, docs.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
