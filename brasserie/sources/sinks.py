"""Where jobs write: snapshots, stores and quarantine folders.

Parquet tables cannot be updated in place, so every job that changes data
writes a new snapshot to a new path and never deletes what is there.
Scratch output (checkpoints, per-run folders) goes under the shared folder
the cluster names in ``spark.checkpoint.dir``; a machine-local temporary
folder would vanish with its executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "batch string, attempt string, committed_at long"


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: jobs must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared scratch root."""
    return f"{scratch_root(spark)}/brasserie-runs/{job}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new snapshot; refuses to replace anything already at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def commit_batch(df: DataFrame, path: str, batch: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add the rows of one batch to the table at ``path``, all or none of them, and once.

    Every attempt writes to a folder of its own and is then listed in
    ``{path}/commits``. An attempt that broke off is never listed, so readers
    do not see its part files, and running the batch again starts afresh.
    """
    spark = df.sparkSession
    if not _commits(spark, path).where(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/rows/attempt={attempt}")
    # Batches are listed in the order in which they were committed.
    listed = spark.createDataFrame([(batch, attempt, time.time_ns())], _COMMIT)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_committed(spark: SparkSession, path: str, schema: T.StructType, *batches: str | None) -> DataFrame:
    """Rows of all committed batches, or of those named, with ``committed_at`` to tell later batches from earlier ones."""
    typed = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    commits, folders = _commits(spark, path), [f"{path}/rows"]
    named = [b for b in batches if b is not None]
    if named:  # only their own folders are listed and read
        commits = commits.where(F.col("batch").isin(named))
        folders = [f"{path}/rows/attempt={r.attempt}" for r in commits.select("attempt").collect()]
    try:
        rows = spark.read.schema(typed).option("basePath", f"{path}/rows").parquet(*folders) if folders else spark.createDataFrame([], typed)
    except AnalysisException:
        rows = spark.createDataFrame([], typed)
    return rows.join(commits.select("attempt", "committed_at"), "attempt").drop("attempt")


def last_batch(spark: SparkSession, path: str) -> str | None:
    """The batch that was committed last to the table at ``path``."""
    return _commits(spark, path).agg(F.max_by("batch", "committed_at")).first()[0]


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{path}/commits")
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later stages then read fixed files: a lost executor cannot make them
    recompute rows differently, and nothing is held in executor memory.
    A single write (unlike an uncached ``checkpoint()``, which computes its
    input twice) keeps the cost to one pass.
    """
    path = f"{scratch_root(df.sparkSession)}/brasserie-lineage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
