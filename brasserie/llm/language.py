"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a probability for each language from its affixes,
character n-grams and lexicon entries and from its neighbours, through
learned transitions (forward-backward). A text that switches language is
thereby labelled word by word; its own language is the one with the largest
expected number of words.

The field is trained on a bounded sample of labelled passages. Prediction
covers every word of every text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.llm.packing import TimeMajor
from brasserie.llm.sampling import early_draw

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_SPACE = r"[\x20\x09-\x0D]+"
_BUCKETS = 1 << 15
_CACHED_WORDS = 300_000
_WORDS_AT_ONCE = 1_000_000
_TRUSTED_WORDS = 10  # every text counts as if it had so many familiar words more


def labelled_passages(docs: DataFrame, per_language: int = 300, words: int = 120, most_languages: int = 200) -> DataFrame:
    """A bounded training sample: (lang, passage), at most ``per_language`` passages for each language.

    Documents are drawn by hash; from each, ``words`` consecutive words are
    taken from a place that the hash chooses. Rows without text or language
    are left out. Of more than ``most_languages`` languages, those with the
    most documents are taken.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.desc("texts"), "lang").limit(most_languages)
    drawn = known.select("lang", "text", F.xxhash64("doc_id", "text").alias("draw")).join(F.broadcast(sizes), "lang")
    split = drawn.where(early_draw(F.col("draw"), per_language, F.col("texts"))).withColumn("w", F.split("text", _SPACE))
    start = F.pmod("draw", F.greatest(F.size("w") - words, F.lit(1))).cast("int") + 1
    passages = split.select("lang", "draw", F.array_join(F.slice("w", start, words), " ").alias("passage"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    return passages.withColumn("nth", nth).where(F.col("nth") <= per_language).select("lang", "passage")


class HashedGrams(dict):
    """Bucket of each feature string, filled on demand."""

    def __missing__(self, gram: str) -> int:
        self[gram] = bucket = zlib.crc32(gram.encode("utf-8", "surrogatepass")) % _BUCKETS
        return bucket


@dataclass
class LanguageField:
    """Trained weights: ``emission`` by hashed feature and language, ``transition`` between neighbouring words."""

    languages: list[str]
    lexicon: dict[str, tuple[int, ...]]
    emission: np.ndarray
    transition: np.ndarray
    met: np.ndarray  # by hashed feature: whether a training word has it

    def scores(self, words: list[str], buckets: HashedGrams) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word for each language, without its neighbours, and the share of its features met in training."""
        flat, begin = features(words, self.lexicon, buckets)
        met = np.add.reduceat(self.met[flat], begin, dtype=np.float32) / np.diff(begin, append=len(flat))
        return np.add.reduceat(self.emission[flat], begin, axis=0), met


def features(words: list[str], lexicon: dict[str, tuple[int, ...]], buckets: HashedGrams) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words: prefixes and suffixes, trigrams, lexicon entries.

    Returns the buckets of all words, one word after the other, and where each word's begin.
    """
    flat: list[int] = []
    begin = []
    for word in words:
        begin.append(len(flat))
        marked = f"<{word}>"
        found = [marked[:2], marked[:4], marked[-2:], marked[-4:], marked[-5:]]
        found += [marked[i : i + 3] for i in range(len(marked) - 2)]
        found += [f"lexicon {k}" for k in lexicon.get(word, ())]
        flat += map(buckets.__getitem__, found)
    return np.array(flat, np.int64), np.array(begin, np.int64)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _training_sequences(passages: list[tuple[str, str]], languages: list[str], length: int = 48):
    """Word and label arrays of equal length; every second sequence switches language after 12 to 24 words."""
    rng = np.random.default_rng(7)
    label = {x: k for k, x in enumerate(languages)}
    cut = [(label[lang], _words(text)) for lang, text in passages]
    pieces = []
    for k, words in cut:
        at = 0
        while at < len(words):
            size = length if len(pieces) % 2 else int(rng.integers(12, 25))
            pieces.append((k, words[at : at + size]))
            at += size
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    stream = [(w, k) for k, words in pieces for w in words]
    whole = -(-len(stream) // length) * length
    return list(islice(cycle(stream), whole)), length


def train(passages: list[tuple[str, str]], rounds: int = 40, penalty: float = 1e-4) -> LanguageField:
    """Fit the field to (language, passage) pairs by gradient ascent on the labels' conditional likelihood."""
    languages = sorted({lang for lang, text in passages if _words(text)})
    counts: dict[str, Counter] = {lang: Counter() for lang in languages}
    for lang, text in passages:
        if lang in counts:
            counts[lang].update(_words(text))
    lexicon: dict[str, tuple[int, ...]] = {}
    for k, lang in enumerate(languages):
        for word, n in counts[lang].items():
            if n >= 3:
                lexicon[word] = (*lexicon.get(word, ()), k)
    n = len(languages)
    field = LanguageField(languages, lexicon, np.zeros((_BUCKETS, n)), np.zeros((n, n)), np.zeros(_BUCKETS, bool))
    if n:
        field.met[features(sorted(set().union(*counts.values())), lexicon, HashedGrams())[0]] = True
    if n < 2:
        return field
    stream, length = _training_sequences([p for p in passages if p[0] in counts], languages)
    index = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in stream))}
    flat, begin = features(list(index), lexicon, HashedGrams())
    sizes = np.diff(begin, append=len(flat))
    ids = np.array([index[w] for w, _ in stream]).reshape(-1, length)
    truth = np.array([k for _, k in stream]).reshape(-1, length)
    onehot = np.eye(n)[truth]
    pairs = np.einsum("sti,stj->ij", onehot[:, :-1], onehot[:, 1:])
    seen = [np.full_like(field.emission, 1e-8), np.full_like(field.transition, 1e-8)]
    for _ in range(rounds):
        by_word = np.add.reduceat(field.emission[flat], begin, axis=0)
        posterior, joint = _posteriors(by_word[ids], field.transition)
        miss = (onehot - posterior).reshape(-1, n)
        to_word = np.stack([np.bincount(ids.ravel(), miss[:, k], len(index)) for k in range(n)], 1)
        spread = np.repeat(to_word, sizes, axis=0)
        slope = np.stack([np.bincount(flat, spread[:, k], _BUCKETS) for k in range(n)], 1) / len(stream)
        steps = (slope - penalty * field.emission, (pairs - joint) / len(stream) - penalty * field.transition)
        for weight, step, past in zip((field.emission, field.transition), steps, seen, strict=True):
            past += step * step
            weight += 0.3 * step / np.sqrt(past)
    return field


def _posteriors(score: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of equally long sequences (s, t, label), and expected transition counts."""
    move = np.exp(transition)
    local = np.exp(score - score.max(axis=2, keepdims=True))
    steps = score.shape[1]
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t in range(steps):
        now = local[:, t] * (ahead[:, t - 1] @ move if t else 1.0)
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    joint = np.zeros_like(transition)
    for t in range(steps - 2, -1, -1):
        later = local[:, t + 1] * back[:, t + 1]
        both = ahead[:, t][:, :, None] * move * later[:, None, :]
        joint += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = later @ move.T
        back[:, t] = now / now.sum(axis=1, keepdims=True)
    posterior = ahead * back
    return posterior / posterior.sum(axis=2, keepdims=True), joint


def word_posteriors(layout: TimeMajor, score: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Label probabilities for packed words of many texts, by forward-backward over each whole text."""
    move = np.exp(transition).astype(np.float32)
    local = np.exp(score - score.max(axis=1, keepdims=True))
    ahead = np.empty_like(local)
    starts, active = layout.starts.tolist(), layout.active.tolist()
    state = None
    for t, k in enumerate(active):
        now = local[starts[t] : starts[t] + k]
        if t:
            now = now * (state[:k] @ move)
        state = now / now.sum(axis=1, keepdims=True)
        ahead[starts[t] : starts[t] + k] = state
    later, turned = None, np.ascontiguousarray(move.T)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        back = np.ones((k, score.shape[1]), np.float32)
        if later is not None:
            step = later @ turned
            back[: len(later)] = step / step.sum(axis=1, keepdims=True)
        at = slice(starts[t], starts[t] + k)
        later = local[at] * back
        ahead[at] *= back
    return ahead / ahead.sum(axis=1, keepdims=True)


def label_words(field: LanguageField, text: str) -> list[tuple[str, str]]:
    """Each word of one text with its most likely language."""
    words = _words(text)
    if not words or not field.languages:
        return []
    score = field.scores(words, HashedGrams())[0].astype(np.float32)
    best = word_posteriors(TimeMajor(np.array([len(words)])), score, field.transition).argmax(axis=1)
    return [(w, field.languages[k]) for w, k in zip(words, best, strict=True)]


def identify(spark: SparkSession, field: LanguageField, text: Column) -> Column:
    """struct(lang, score, familiar) of a text column: the language with most expected words, and its share of them.

    ``familiar`` tells a text in a language that was not learned: it is the
    share of its words' features that training words have, and close to 1
    for learned languages. A few odd words alone do not lower it much.
    ``und`` with zeros when the text is null or holds no letter, or when the
    field knows no language.
    """
    shared = spark.sparkContext.broadcast(field)  # fixed size: feature buckets by languages, and the sample's lexicon

    @F.pandas_udf("lang string, score double, familiar double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known: dict[str, int] = {}
        buckets = HashedGrams()
        scores, met = np.zeros((0, max(len(model.languages), 1)), np.float32), np.zeros(0, np.float32)

        def judged(texts: list[str | None], ids: list[np.ndarray]) -> pd.DataFrame:
            nonlocal scores, met
            lengths = np.array([len(x) for x in ids])
            lettered = np.array([bool(n) and any(map(str.isalpha, t)) for t, n in zip(texts, lengths, strict=True)])
            if not lettered.any() or not model.languages:
                return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "familiar": 0.0})
            if fresh := list(islice(known, len(scores), None)):
                fresh_scores, fresh_met = model.scores(fresh, buckets)
                scores, met = np.concatenate([scores, fresh_scores.astype(np.float32)]), np.append(met, fresh_met)
            layout, words = TimeMajor(lengths), np.concatenate(ids)
            posterior = word_posteriors(layout, scores[layout.pack(words)], model.transition)
            share = layout.sum_by_sequence(posterior) / np.maximum(lengths, 1)[:, None]
            names = np.array(model.languages, object)[share.argmax(axis=1)]
            sure = np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
            seen = np.bincount(np.repeat(np.arange(len(ids)), lengths), met[words], len(ids))
            familiar = np.where(lettered, (seen + _TRUSTED_WORDS) / (lengths + _TRUSTED_WORDS), 0.0)
            return pd.DataFrame({"lang": np.where(lettered, names, UNKNOWN), "score": sure, "familiar": familiar})

        for batch in batches:
            texts, ids, held = [], [], 0
            for text in batch:
                texts.append(text)
                ids.append(np.array([known.setdefault(w, len(known)) for w in _words(text or "")], np.int32))
                held += len(ids[-1])
                if held > _WORDS_AT_ONCE:
                    yield judged(texts, ids)
                    texts, ids, held = [], [], 0
                    if len(known) > _CACHED_WORDS:
                        known, buckets, scores, met = {}, HashedGrams(), scores[:0], met[:0]
            if texts:
                yield judged(texts, ids)

    return predict.asNondeterministic()(text)


def fit(labelled: DataFrame, per_language: int = 300) -> LanguageField:
    """Train on the bounded sample of ``labelled`` (doc_id, text, lang)."""
    rows = labelled_passages(labelled, per_language).collect()
    return train(sorted((r.lang, r.passage) for r in rows))


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, to measure accuracy on: a third of them, by the checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    field = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", identify(spark, field, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
