"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words. Inside a source every document has
an expected number of copies; its whole part is certain, and the fraction is
the document's inclusion probability in a Pareto order sample: documents are
ranked by the odds of a uniform number divided by the odds of inclusion, and
the lowest ranks are taken until the source's remaining words are reached.
The uniform numbers are hashes of the document ids, so a rerun takes the same
documents.

No step sorts a whole source in one task. Ranks are cut into narrow bins; a
table of words per bin finds the bin in which a source reaches its target, and
only that bin's documents are ordered one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_WORD = r"[^\x20\x09-\x0D]+"
_BINS_PER_UNIT = 1024  # bins per unit of log odds: none holds over 1/4096 of equally likely documents


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def fill(parts: DataFrame, by: list[str], amount: Column) -> DataFrame:
    """Share ``amount`` among the rows of each group by ``weight``, none above its ``most``.

    What a full row cannot take is shared again among the others by weight.
    Adds ``level``, the amount per unit of weight, so that a row's share is
    ``least(most, level * weight)``. When everything is full, ``level`` is
    large enough to fill every row.

    A row is full if the amount covers all rows at the level that fills it,
    which running sums over the rows ordered by that level tell at once. The
    table has a row for each source, or for each source and preference level,
    never one for each document.
    """
    fills_at = F.col("most") / F.col("weight")
    up_to = Window.partitionBy(*by).orderBy("_fills_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*by)
    held = F.sum("most").over(up_to) + F.col("_fills_at") * (F.sum("weight").over(group) - F.sum("weight").over(up_to))
    full = F.when(F.col("_full"), F.col("most")).otherwise(0.0)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0.0)).over(group)
    return (
        parts.withColumn("_fills_at", fills_at)
        .withColumn("_full", held <= amount)
        .withColumn(
            "level",
            F.when(open_weight > 0, (amount - F.sum(full).over(group)) / F.nullif(open_weight, F.lit(0.0))).otherwise(F.max("_fills_at").over(group)),
        )
        .drop("_fills_at", "_full")
    )


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, dealt to the sources by weight.

    ``weights`` repeat over the sources in code point order, null last. A
    target stops at ``most_copies`` times its source's size; the excess goes
    to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    table = F.array(*(F.lit(float(w)) for w in weights))
    parts = sources.select(
        "source",
        "source_size",
        F.get(table, (nth % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * float(most_copies)).alias("most"),
    )
    everything = Window.partitionBy()
    filled = fill(parts.withColumn("amount", F.sum("source_size").over(everything) * share), [], F.col("amount"))
    return filled.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, preference: str | None = None
) -> DataFrame:
    """Copies of each document in the mix: (doc_id, source, size, source_size, target, copies).

    ``docs`` has doc_id, text and source. Expected copies of the documents of
    one source are proportional to their preference: by default the number of
    binary digits of their word count, so a longer document is somewhat
    likelier than a scrap; ``preference`` names a column of small positive
    integers to use instead (null counts as 1). No document gets more than
    ``most_copies`` copies. Documents without words, null texts included, get
    none.
    """
    size = word_count(F.col("text"))
    wanted = F.length(F.bin("size")) if preference is None else F.greatest(F.coalesce(F.col(preference), F.lit(1)), F.lit(1))
    own = docs.select("doc_id", "source", size.alias("size"), *([preference] if preference else []))
    sized = cut_lineage(own.select("doc_id", "source", "size", wanted.cast("double").alias("preference")))
    targets = source_targets(sized, weights, share, most_copies)

    levels = sized.where("size > 0").groupBy("source", "preference").agg(F.sum("size").cast("double").alias("words"))
    parts = levels.join(targets, levels["source"].eqNullSafe(targets["source"])).select(
        levels["source"], "preference", "target", (F.col("words") * most_copies).alias("most"), (F.col("words") * F.col("preference")).alias("weight")
    )
    copies = F.least(F.lit(float(most_copies)), F.col("level") * F.col("preference"))
    expected = fill(parts, ["source"], F.col("target")).select(F.col("source").alias("_source"), F.col("preference").alias("_preference"), copies.alias("expected"))

    same = (F.col("size") > 0) & sized["source"].eqNullSafe(expected["_source"]) & (sized["preference"] == expected["_preference"])
    whole = F.floor(F.col("expected") + 1e-9)
    chance = F.greatest(F.col("expected") - whole, F.lit(0.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + 0.5) / float(1 << 53)
    order = F.log(uniform / (1 - uniform)) - F.log(F.col("chance") / (1 - F.col("chance")))
    drawn = (
        sized.join(expected, same, "left")
        .withColumn("whole", F.coalesce(whole, F.lit(0)).cast("bigint"))
        .withColumn("chance", F.coalesce(chance, F.lit(0.0)))
        .withColumn("rank", F.when(F.col("chance") > 1e-9, order))
        .withColumn("bin", F.floor(F.col("rank") * _BINS_PER_UNIT))
        .select("doc_id", "source", "size", "whole", "rank", "bin")
    )
    drawn = cut_lineage(drawn)

    # Words by rank bin; in one bin of each source the remaining target is reached.
    per_bin = drawn.groupBy("source", "bin").agg(
        F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain")
    )
    of_source, before = Window.partitionBy("source"), Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = per_bin.select(
        "source", "bin", "words", F.sum("certain").over(of_source).alias("certain"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier")
    )
    cut = reached.join(targets, reached["source"].eqNullSafe(targets["source"])).select(
        reached["source"].alias("_source"), F.col("bin").alias("_bin"), "words", "source_size", "target", (F.col("target") - F.col("certain") - F.col("earlier")).alias("left")
    )
    placed = drawn.join(cut, drawn["source"].eqNullSafe(cut["_source"]) & drawn["bin"].eqNullSafe(cut["_bin"]))
    split = F.col("rank").isNotNull() & (F.col("left") > 0) & (F.col("left") < F.col("words"))
    settled = placed.where(~split).withColumn("extra", F.when(F.col("rank").isNotNull() & (F.col("left") >= F.col("words")), 1).otherwise(0))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document that crosses the target is taken when that ends nearer to it.
    ordered = placed.where(split).withColumn(
        "extra", F.when(F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("left"), 1).otherwise(0)
    )
    kept = ["doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).cast("bigint").alias("copies")]
    return settled.select(*kept).union(ordered.select(*kept))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document; sources weigh 5, 2, 1."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it; its columns stay as they are.

    Rows that share a doc_id are repeated alike.
    """
    taken = mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias("_mixed"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_mixed"])).select(*(docs[c] for c in docs.columns))
