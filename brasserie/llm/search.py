"""The best documents for each query by the words they share, without scoring every document.

Documents are searched in blocks, each with posting lists sorted by document
and a sparse table that answers "which posting of this range weighs most" at
once. The sum of these maxima over a query's terms bounds every document of an
interval. The interval with the highest bound is opened first: its heaviest
document is scored and splits it in two. Intervals bounded below the k-th best
score so far are never opened, so the result is exact.

Queries come in blocks of limited size too, as their terms travel to every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

# Words are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_LAST = (1 << 63) - 1


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Postings:
    """Posting lists of one block of documents, with range maxima.

    ``terms`` and ``docs`` name the term and the document (from 0 to ``size``)
    of each posting, ``impact`` what it adds to a score.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, size: int):
        key = terms.astype(np.int64) * size + docs
        order = np.argsort(key, kind="stable")
        self.size, self.key, self.impact = size, key[order], impact[order]
        longest = int(np.bincount(terms).max(initial=1))
        heaviest = [np.arange(len(key), dtype=np.int32)]
        while 2 << (len(heaviest) - 1) <= longest:
            half, below = 1 << (len(heaviest) - 1), heaviest[-1]
            right = np.append(below[half:], below[len(below) - half :])
            heaviest.append(np.where(self.impact[right] > self.impact[below], right, below))
        self.heaviest = np.array(heaviest)

    def _ranges(self, terms: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = terms[:, None] * self.size
        return np.searchsorted(self.key, base + lo), np.searchsorted(self.key, base + hi)

    def bounds(self, terms: np.ndarray, times: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score in each interval of documents, and its heaviest document."""
        begin, end = self._ranges(terms, lo, hi)
        some = end > begin
        level = np.frexp(np.maximum(end - begin, 1))[1] - 1
        begin = np.where(some, begin, 0)
        left, right = self.heaviest[level, begin], self.heaviest[level, np.where(some, end - (1 << level), 0)]
        best = np.where(self.impact[right] > self.impact[left], right, left)
        most = np.where(some, self.impact[best], 0) * times[:, None]
        top = best[most.argmax(0), np.arange(len(lo))]
        return most.sum(0), self.key[top] % self.size

    def scores(self, terms: np.ndarray, times: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the intervals that hold a term, and their scores."""
        begin, end = (x.ravel() for x in self._ranges(terms, lo, hi))
        length = end - begin
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        docs, place = np.unique(self.key[at] % self.size, return_inverse=True)
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, place, self.impact[at] * np.repeat(np.repeat(times, len(lo)), length))
        return docs, total

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, floor: int = 1, leaf: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` first documents by score, then by number, that score ``floor`` or more.

        Intervals of up to ``leaf`` documents are scored whole. The best few
        intervals are opened at a time, twice as many each time.
        """
        docs = total = np.zeros(0, np.int64)
        lo, hi, at_once = np.array([0]), np.array([self.size]), 2
        bound, top = self.bounds(terms, times, lo, hi)
        while (open_ := bound >= floor).any():
            lo, hi, bound, top = lo[open_], hi[open_], bound[open_], top[open_]
            order = np.argsort(-bound, kind="stable")
            first, rest = order[:at_once], order[at_once:]
            small = hi[first] - lo[first] <= leaf
            split = top[first]
            found = self.scores(terms, times, np.where(small, lo[first], split), np.where(small, hi[first], split + 1))
            docs, total = np.append(docs, found[0]), np.append(total, found[1])
            kept = np.lexsort((docs, -total))[:k]
            docs, total = docs[kept], total[kept]
            if len(docs) == k:
                floor = max(floor, int(total[-1]))
            first, split = first[~small], split[~small]
            new_lo, new_hi = np.append(lo[first], split + 1), np.append(split, hi[first])
            new_bound, new_top = self.bounds(terms, times, new_lo, new_hi)
            lo, hi = np.append(lo[rest], new_lo), np.append(hi[rest], new_hi)
            bound, top = np.append(bound[rest], new_bound), np.append(top[rest], new_top)
            at_once *= 2
        kept = total >= floor
        return docs[kept], total[kept]


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple[int, Counter]]]:
    """(item_id, terms) of all queries that have a term, in lists of about ``most_terms`` terms."""
    block, terms = [], 0
    for item, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        if found := Counter(words(text)):
            block.append((item, found))
            terms += len(found)
        if terms >= most_terms:
            yield block
            block, terms = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, words in all, and the numbers and counts of the query terms, for every document that has a word."""
    shared = docs.sparkSession.sparkContext.broadcast(number)  # the terms of one block of queries

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value
        for batch in batches:
            ids, lengths, terms, times = [], [], [], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if count := Counter(words(text)):
                    common = place.keys() & count.keys()
                    ids.append(doc)
                    lengths.append(count.total())
                    terms.append([place[w] for w in common])
                    times.append([count[w] for w in common])
            columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "times"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(found, "doc_id long, n long, terms array<int>, times array<long>")


def _search_block(matches: DataFrame, queries: list[tuple[int, Counter]], number: dict[bytes, int], k: int) -> DataFrame:
    totals = matches.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weight = np.full(len(number), 0, np.int64)
    # One row for each term of the block.
    for r in matches.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[r.term] = math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * r["count"] + 1)))
    asked = [(item, np.array([number[w] for w in terms]), np.array(list(terms.values()))) for item, terms in queries]
    shared = matches.sparkSession.sparkContext.broadcast((asked, weight))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")]))  # null ids come last
            ids = pc.fill_null(batch["doc_id"], _LAST).to_numpy()
            held = pc.list_value_length(batch["terms"]).to_numpy()
            terms, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
            if not len(terms):
                continue
            length = 100 - 75 + (75 * batch["n"].to_numpy() * totals.docs) // totals.words
            docs = np.repeat(np.arange(len(ids)), held)
            impact = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[docs]))
            block = Postings(terms, docs, impact, len(ids))
            for i, (_, wanted, repeats) in enumerate(asked):
                floor = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                found, score = block.best(wanted, repeats, k, floor)
                found, score = np.append(best[i][0], ids[found]), np.append(best[i][1], score)
                kept = np.lexsort((found, -score))[:k]
                best[i] = found[kept], score[kept]
        sizes = [len(d) for d, _ in best]
        if sum(sizes):
            item = np.repeat(np.arange(len(asked)), sizes)
            found, score = (np.concatenate(x) for x in zip(*best))
            columns = [pa.array(item), pa.array([asked[i][0] for i in item], pa.int64()), pa.array(found, mask=found == _LAST), pa.array(score)]
            yield pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])

    found = matches.mapInArrow(ranked, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, most_terms: int = 200_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, ties by doc_id.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Each occurrence
    of a term in the query adds its weight, which falls with the documents that
    hold it, times its frequency in the document, damped and set against the
    document's length. All arithmetic is in whole numbers.

    Null and blank texts match nothing. Rows that repeat an id are ranked one
    by one, and so are queries; documents without an id come last among ties.
    Returns item_id, rank, doc_id and score.
    """
    found = None
    for block in _query_blocks(queries, most_terms):
        number = {w: i for i, w in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        rows = cut_lineage(_search_block(cut_lineage(_matches(docs, number)), block, number, k))
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, to find where benchmark text has leaked into the corpus."""
    docs, queries = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, queries)
