"""Reading feeds as streams and publishing micro-batch results.

A feed is Parquet landing in a folder (or a single file). The file source
tracks which files it has taken in its checkpoint, so a restarted query
resumes without reading a file twice.

Each micro-batch commits its results under its batch id
(:func:`brasserie.sources.sinks.commit_batch`): a batch that broke off half-way
is written again in full when it is replayed, a complete one is skipped.
:func:`publish_latest` also merges old batches, so a long-running stream does
not leave its readers ever more folders to go through.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.sources.sinks import commit_batch, last_batch, read_committed


def feed_glob(path: str) -> str:
    """A glob that matches ``path`` itself, so a single file can be streamed like a folder."""
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_glob(path))


def latest_per_key(published: DataFrame, keys: list[str]) -> DataFrame:
    """The most recently committed row of every key."""
    values = [c for c in published.columns if c not in keys and c != "committed_at"]
    latest = published.groupBy(*keys).agg(F.max_by(F.struct(*values), "committed_at").alias("_latest"))
    return latest.select(*keys, "_latest.*")


def publish_latest(rows: DataFrame, path: str, keys: list[str], batch_id: int, merge_every: int) -> None:
    """Commit a micro-batch of rows that replace the earlier rows of their keys.

    Every ``merge_every``-th batch also takes in what is still valid of the
    batches before it. Readers start there, so the number must stay the same
    for one ``path``.
    """
    if batch_id > 0 and batch_id % merge_every == 0:
        earlier = _latest_up_to(rows.sparkSession, path, rows.schema, keys, batch_id - 1, merge_every)
        both = earlier.withColumn("committed_at", F.lit(0)).unionByName(rows.withColumn("committed_at", F.lit(1)))
        rows = latest_per_key(both, keys).select(*rows.columns)
    commit_batch(rows, path, str(batch_id))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], merge_every: int) -> DataFrame:
    """The valid row of every key that :func:`publish_latest` has committed."""
    return _latest_up_to(spark, path, schema, keys, int(last_batch(spark, path) or 0), merge_every)


def _latest_up_to(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], last: int, merge_every: int) -> DataFrame:
    batches = range(last - last % merge_every, last + 1)
    return latest_per_key(read_committed(spark, path, schema, *map(str, batches)), keys)


def run_to_end(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
