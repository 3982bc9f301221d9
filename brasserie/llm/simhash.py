"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's shingle
hashes have it. Fingerprints that differ in few bits are linked, and a
document's group is everything it reaches over links.

Pairs are found by the pigeonhole principle: when 64 bits are cut into
``d + r`` blocks, two fingerprints with at most ``d`` differing bits agree on
at least ``r`` whole blocks. Distinct fingerprints meet by joining on every
choice of ``r`` blocks and are then verified bit by bit. A block value that
many fingerprints share (a large family of near copies) is cut again into
finer blocks, where only ``2 ** 8`` different fingerprints can share a value,
so no join ever compares all members of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_SEED = 42
_CROWDED = 64


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text; 0 when it has no word."""
    words = text.lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], _SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a bigint; null text counts as empty."""

    @F.pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(x or b"", shingle) for x in texts], dtype="int64")

    return hashed.asNondeterministic()(text.cast("binary"))


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """A signed 64-bit mask for each choice of ``blocks - max_bits`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = map(sum, combinations(masks, blocks - max_bits))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def _meeting(fps: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """(choice, bits, fp, members) of block values that at least two fingerprints share."""
    masks = F.lit(np.array(_block_masks(max_bits, blocks), np.int64))  # one constant, however many choices there are
    keyed = fps.select("fp", F.posexplode(masks).alias("choice", "mask"))
    keyed = keyed.select("choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bits"), "fp")
    shared = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return keyed.join(shared, ["choice", "bits"])


def _verified(meeting: DataFrame, max_bits: int) -> DataFrame:
    left, right = meeting.select("choice", "bits", F.col("fp").alias("a")), meeting.select("choice", "bits", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, ["choice", "bits"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Every pair ``a < b`` of the distinct fingerprints ``fp`` with at most ``max_bits`` differing bits."""
    if max_bits == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    meeting = cut_lineage(_meeting(fps, max_bits, max_bits + 4))
    crowded = meeting.where(F.col("members") > _CROWDED).select("fp").distinct()
    fine = _meeting(crowded, max_bits, 8 * max_bits)
    pairs = _verified(meeting.where(F.col("members") <= _CROWDED), max_bits).union(_verified(fine, max_bits))
    return cut_lineage(pairs.distinct())


def _root_of_root(trees: DataFrame) -> DataFrame:
    above = trees.select(F.col("fp").alias("root"), F.col("root").alias("above"))
    return trees.join(above, "root").select("fp", "was", F.col("above").alias("root"))


def _attach(edges: DataFrame) -> DataFrame:
    """(fp, root): every ``fp`` joins its smallest neighbour, and all that are joined, however far, share a root."""
    near = edges.groupBy("fp").agg(F.min("other").alias("root"))
    back = near.select(F.col("fp").alias("root"), F.col("root").alias("back"))
    # Two that chose each other are the only circle there can be; the smaller one becomes the root.
    is_root = (F.col("back") == F.col("fp")) & (F.col("fp") < F.col("root"))
    trees = cut_lineage(near.join(back, "root").select("fp", F.when(is_root, F.col("fp")).otherwise(F.col("root")).alias("root")))
    while True:
        moved = cut_lineage(_root_of_root(_root_of_root(trees.withColumn("was", F.col("root")))))
        trees = moved.select("fp", "root")
        if moved.where("root != was").isEmpty():
            return trees


def components(pairs: DataFrame) -> DataFrame:
    """(fp, root) for every linked fingerprint; ``root`` is the smallest one it reaches.

    Each round joins whole trees: every root takes its smallest neighbour, and
    only the links between the new trees go on. At most half of the roots are
    left each time, whatever the order of a chain, so rounds grow with the
    logarithm of its length and get ever smaller. Tables between rounds are
    stored in the shared checkpoint folder.
    """
    edges = pairs.union(pairs.select("b", "a")).toDF("fp", "other")
    rounds = []
    while not rounds or not edges.isEmpty():
        trees = _attach(edges)
        rounds.append(trees)
        other = trees.select(F.col("fp").alias("other"), F.col("root").alias("to"))
        between = edges.join(trees, "fp").join(other, "other").where("root != to")
        edges = cut_lineage(between.select(F.col("root").alias("fp"), F.col("to").alias("other")).distinct())
    roots = rounds.pop()
    for trees in reversed(rounds):
        later = roots.select(F.col("fp").alias("root"), F.col("root").alias("last"))
        roots = trees.join(later, "root", "left").select("fp", F.coalesce("last", "root").alias("root"))
    roots = cut_lineage(roots)
    smallest = roots.groupBy("root").agg(F.min("fp").alias("smallest"))
    return roots.join(smallest, "root").select("fp", F.col("smallest").alias("root"))


def group_documents(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id): ``component_id`` is the smallest doc_id reachable over links.

    Null and empty texts have fingerprint 0. Rows that repeat a doc_id are
    grouped by their own texts. A group whose ids are all null has a null component.
    """
    return _grouped(docs, shingle, max_bits).drop("root")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``group_documents`` and each group's smallest fingerprint, ``root``, which no other group has."""
    hashed = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    distinct = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = components(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return hashed.join(rooted.join(smallest, "root").select("fp", "component_id", "root"), "fp").select("doc_id", "fp", "component_id", "root")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    found = group_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays, null ids last."""
    groups = cut_lineage(_grouped(docs, shingle, max_bits))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("_kept"), F.col("first.fp").alias("_kept_fp"))
    same_id = F.col("doc_id").eqNullSafe(F.col("_kept"))
    if groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").isEmpty():
        return docs.join(kept, same_id, "left_semi")
    # An id alone does not tell these rows apart.
    marked = docs.withColumn("_fp", fingerprint(F.col("text"), shingle))
    return marked.join(kept, same_id & (F.col("_fp") == F.col("_kept_fp")), "left_semi").dropDuplicates(["doc_id", "_fp"]).drop("_fp")
