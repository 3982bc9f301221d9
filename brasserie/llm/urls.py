"""Allow or block pages by their address: stated rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.llm.sampling import early_draw
from brasserie.sources.sinks import cut_lineage

ALLOW, BLOCK = "allow", "block"
RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]
_SIZES = (3, 4, 5)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits the columns ``host`` and ``path``; null if none does.

    A rule is a host and the start of a path. It fits its host and all
    subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + name) & F.col("path").startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _with_grams(pages: DataFrame) -> DataFrame:
    """Add ``grams``: character n-grams of host and path, with their ends marked."""
    framed = F.concat(F.lit("<"), F.col("host"), F.lit("|"), F.col("path"), F.lit(">"))
    pages = pages.withColumn("letters", F.split(framed, ""))
    for n in _SIZES:
        pages = NGram(n=n, inputCol="letters", outputCol=f"grams{n}").transform(pages)
    return pages.withColumn("grams", F.concat(*(f"grams{n}" for n in _SIZES))).drop("letters", *(f"grams{n}" for n in _SIZES))


def train(labelled: DataFrame, buckets: int = 1 << 15) -> PipelineModel | None:
    """Fit to (host, path, verdict) rows; None if there are none."""
    if labelled.isEmpty():
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    rows = hashing.transform(_with_grams(labelled)).select("features", (F.col("verdict") == BLOCK).cast("double").alias("label"))
    fitted = LogisticRegression(regParam=0.001, maxIter=40, standardization=False).fit(rows)
    return PipelineModel([hashing, fitted])


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, most_labelled: int = 20_000) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for each row of ``pages`` (page_id, url).

    The classifier judges addresses that no rule fits. It learns from
    ``labelled`` (url, verdict); by default from distinct addresses of
    ``pages`` that the rules decide. At most ``most_labelled`` of them are
    used, drawn by hash. Without any, such addresses are allowed. A null
    address has an empty host and path and is judged like any other.
    """
    own = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    own = own.withColumn("found", matching_rule(rules))
    if labelled is None:
        known = own.where("found IS NOT NULL").select("host", "path", "found.verdict")
    else:
        known = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "verdict")
    draw = F.xxhash64("host", "path")
    addresses = known.agg(F.approx_count_distinct(draw)).first()[0]
    early = known.where(early_draw(draw, most_labelled, max(addresses, 1))).distinct()
    model = train(cut_lineage(early.orderBy(draw, "host", "path", "verdict").limit(most_labelled)))
    if model is None:
        scored = own.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_with_grams(own)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "block_score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
