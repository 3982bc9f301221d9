"""Phrases whose words occur together far more often than chance would have it.

Phrases are counted size by size. A phrase can only be frequent if both
phrases one word shorter inside it are, so each pass leaves out what the pass
before has ruled out. It learns that from a bit table of fixed size: a set bit
may be wrong, which costs a little counting, but a clear bit never is, so no
frequent phrase is missed however large the corpus.

Each task counts in a trie of word ids with hash containers as leaves. A full
container bursts into one for each next word. When the trie holds too much,
its largest subtrees leave as sorted runs, which Spark merges phrase by
phrase: a very common word begins so many phrases that all of them together
could overload a task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

# Lower-case A-Z; these characters end a piece, and phrases lie within pieces.
_ENDS = b".,;:!?\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))
_BLANK, _END = 0, 1
_TEXT_AT_ONCE = 2_000_000
_BITS = 26
_BUCKET = 1 << 15  # bits in a row of Spark's bitmap functions
_TOTAL = ""  # stands for all words of a language, as no word is empty


class _Ids(dict):
    """Numbers words as they come."""

    def __init__(self):
        self.words = [b"", b"\n"]
        super().__init__({b"": _BLANK, b"\n": _END})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        return n


class _Branch(dict):
    """A burst container: next word id to container or branch."""


def _extended(code: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash codes of phrases, each one word longer."""
    return (code ^ word) * np.uint64(0x9E3779B97F4A7C15)


def _places(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - _BITS)).astype(np.int64)


def _crc(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


class PhraseTrie:
    """Counts the phrases of ``size`` words in the texts of one language.

    ``likely`` is the bit table of the phrases one word shorter that may be
    frequent; others are passed over.
    """

    def __init__(self, language: str, size: int, likely: np.ndarray | None = None, full: int = 4096):
        self.start = _crc([language.encode()])
        self.size, self.likely, self.full = size, likely, full
        self.clear()

    def clear(self) -> None:
        self.ids, self.codes = _Ids(), _crc([])
        self.root: dict = {}
        self.words = self.held = 0

    def add(self, texts: list[bytes]) -> None:
        tokens = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        words = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
        words = words[words != _BLANK]
        self.words += int((words != _END).sum())
        places = len(words) - self.size + 1
        if places <= 0:
            return
        columns = [words[i : i + places] for i in range(self.size)]
        kept = np.logical_and.reduce([c != _END for c in columns])
        if self.likely is not None:
            self.codes = np.append(self.codes, _crc(self.ids.words[len(self.codes) :]))
            code = np.broadcast_to(self.start, places + 1)
            for i in range(self.size - 1):
                code = _extended(code, self.codes[words[i : i + places + 1]])
            at = _places(code)
            known = (self.likely[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            kept &= known[:-1] & known[1:]
        self._count([c[kept] for c in columns])

    def _count(self, columns: list[np.ndarray]) -> None:
        key = columns[0]
        for c in columns[1:]:
            if len(key) and int(key.max()) > 1 << 31:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.ids.words) + c
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        first, *rest = (c[at].tolist() for c in columns)
        root, full = self.root, self.full
        for word, path, times in zip(first, zip(*rest) if rest else repeat(()), n.tolist()):
            above, last, leaf = root, word, root.get(word)
            while type(leaf) is _Branch:
                above, last, path = leaf, path[0], path[1:]
                leaf = leaf.get(last)
            if leaf is None:
                leaf = above[last] = {}
            if path in leaf:
                leaf[path] += times
            else:
                leaf[path] = times
                self.held += 1
                if len(leaf) > full and len(path) > 1:
                    above[last] = branch = _Branch()
                    for p, t in leaf.items():
                        branch.setdefault(p[0], {})[p[1:]] = t

    def _size(self, node: dict) -> int:
        return sum(map(self._size, node.values())) if type(node) is _Branch else len(node)

    def _leaves(self, node: dict, path: tuple) -> Iterator[tuple[tuple, dict]]:
        if type(node) is _Branch:
            for word, below in node.items():
                yield from self._leaves(below, (*path, word))
        else:
            yield path, node

    def _run(self, paths: list[int], counts: list[int]) -> tuple[pa.Array, pa.Array]:
        """Phrases in byte order with their counts; ``paths`` has the word ids of one after the other."""
        names = pa.array(self.ids.words, pa.binary())
        ids = np.array(paths, np.int64).reshape(-1, self.size)
        phrases = pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in ids.T), b" ")
        order = pc.sort_indices(phrases)
        return phrases.take(order), pa.array(counts, pa.int64()).take(order)

    def spill(self, keep: int) -> Iterator[tuple[pa.Array, pa.Array]]:
        """The largest subtrees as a sorted run, until at most ``keep`` phrases are left."""
        paths, counts = [], []
        sizes = {w: self._size(node) for w, node in self.root.items()} if self.held > keep else {}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= keep:
                break
            self.held -= sizes[word]
            for path, leaf in self._leaves(self.root.pop(word), (word,)):
                for rest in leaf:
                    paths += path
                    paths += rest
                counts += leaf.values()
        yield self._run(paths, counts)
        if not keep:
            if self.size == 1 and self.words:
                yield pa.array([_TOTAL.encode()], pa.binary()), pa.array([self.words], pa.int64())
            self.clear()


def _count_size(docs: DataFrame, size: int, likely, limit: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``size`` words that ``likely``, a broadcast bit table, leaves possible."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def rows(language: str, keep: int) -> Iterator[pa.RecordBatch]:
            for phrases, n in tries[language].spill(keep):
                yield pa.record_batch([pa.repeat(language, len(n)), phrases, n], schema)

        def take(language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            if language not in tries:
                tries[language] = PhraseTrie(language, size, likely and np.frombuffer(likely.value, np.uint8))
            tries[language].add(texts)
            while sum(t.held + len(t.ids.words) for t in tries.values()) > limit:
                largest = max(tries, key=lambda x: tries[x].held + len(tries[x].ids.words))
                trie = tries[largest]
                yield from rows(largest, trie.held // 2 if trie.held > len(trie.ids.words) else 0)

        for batch in batches:
            texts, length = defaultdict(list), defaultdict(int)
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts[language].append(text)
                length[language] += len(text)
                if length[language] > _TEXT_AT_ONCE:
                    yield from take(language, texts.pop(language))
                    length.pop(language)
            for language, rest in texts.items():
                yield from take(language, rest)
        for language in tries:
            yield from rows(language, 0)

    spilled = docs.mapInArrow(runs, "lang string, phrase binary, n long")
    return spilled.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bit_table(counts: DataFrame) -> bytes:
    """Bits of the phrases of ``counts``; 8 MB, whatever their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for language, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                code = _crc([language.encode()])
                for word in _crc(phrase.encode().split(b" ")):
                    code = _extended(code, word)
                found.append(_places(code)[0])
            yield pa.record_batch([pa.array(found, pa.int64())], ["place"])

    place = counts.select("lang", "phrase").mapInArrow(places, "place long")
    rows = place.groupBy(F.floor(F.col("place") / _BUCKET).alias("row")).agg(
        F.bitmap_construct_agg(F.col("place") % _BUCKET).alias("bits")
    )
    table = np.zeros((1 << _BITS) // 8, np.uint8)
    for r in rows.toLocalIterator():
        table[r.row * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(r.bits, np.uint8)
    return table.tobytes()


def count_phrases(docs: DataFrame, most_words: int, least: int, limit: int = 600_000) -> DataFrame:
    """Exact counts of all phrases of up to ``most_words`` words that occur at least ``least`` times in their language.

    ``docs`` has lang and text. Returns lang, phrase, size and n; the phrase
    "" of size 1 stands for all words of the language. ``limit`` bounds the
    words and phrases that one task holds.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.where("text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    likely, found = None, None
    for size in range(1, most_words + 1):
        counts = _count_size(texts, size, likely, limit).where(F.col("n") >= least)
        counts = cut_lineage(counts.select("lang", F.col("phrase").cast("string").alias("phrase"), F.lit(size).alias("size"), "n"))
        found = counts if found is None else found.unionByName(counts)
        if size < most_words:
            likely = context.broadcast(_bit_table(counts.where(F.col("phrase") != _TOTAL)))
    return found


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``docs`` has lang (null: ``und``) and text. A phrase that occurs a times
    is cut in two where its parts, occurring l and r times, tie it least:
    score = 1000000 * a * a / (l * r), rounded down, the first such cut on
    ties. Phrases are left out if a longer one that occurs at least ``share``
    percent as often holds them. Repeated rows count again; null and blank
    texts have no words, and a table without phrases gives no rows.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = count_phrases(docs, most_words, least)
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals of 38 digits keep the products exact.
    score = F.expr("CAST(1000000 AS DECIMAL(7, 0)) * a * a div (CAST(l AS DECIMAL(19, 0)) * r)")
    tied = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    weakest = tied.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("from"))
    inner = inner.select("lang", part(F.col("from"), F.col("length")).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where((F.col("size") == 1) & (F.col("phrase") == _TOTAL)).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in the documents of each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
