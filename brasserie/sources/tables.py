"""Typed scans of the stored tables.

Each table lives as Parquet at ``{data_dir}/{name}.parquet`` (a file or a
folder of part files). Scans use the declared schema from
:mod:`brasserie.schema` rather than inferring one, and they fail fast when
the stored files miss a declared column or store it with another type: a
silent NULL column or a late cast error on an executor would be worse.
One Spark job reads the footers of all part files, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` listing every missing or mistyped column."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _one_of_each_layout(spark: SparkSession, parts: list[str]) -> list[str]:
    """A part file for every different set of stored columns and types."""

    def layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.part:
                store, path = FileSystem.from_uri(part)
                with store.open_input_file(path) as file:
                    yield pd.DataFrame({"part": [part], "layout": [str(pq.read_schema(file).remove_metadata())]})

    paths = spark.createDataFrame([(p,) for p in parts], "part string")
    found = paths.mapInPandas(layouts, "part string, layout string").groupBy("layout").agg(F.min("part").alias("part"))
    return [r.part for r in found.collect()]


def load_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed scan of one table: declared names, types and column order, rows unchanged.

    Extra stored columns are not read. Values are not trimmed, re-cased or
    defaulted; repeats and NULLs stay as stored.

    Each part file must have every declared column. Where only Spark can open
    the store (neither a plain file system nor HDFS), Spark merges all footers
    instead: that finds columns of another type, and those that no part has.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    parts = stored.inputFiles()
    if len(parts) == 1:
        check_schema(stored.schema, declared, path)
    elif all(p.startswith(("file:", "hdfs:")) for p in parts):
        for part in _one_of_each_layout(spark, parts):
            check_schema(spark.read.parquet(part).schema, declared, part)
    else:
        try:
            merged = spark.read.option("mergeSchema", True).parquet(path).schema
        except PySparkException as e:
            raise SchemaMismatch(f"{path}: {e}") from e
        check_schema(merged, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_raw_text(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a raw feed with an explicit schema in which the typed fields are text.

    Raw records are kept exactly as typed; parsing belongs to the intake job.
    """
    return load_table(spark, data_dir, name, schema)


class Tables:
    """Lazy, cached access to the typed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


TYPED_TABLE_LOAD_SQL = "SELECT * FROM reservation"
