"""Parquet tables that jobs create, append to, or stage results in.

A target table is a folder of Parquet files.  It may also sit on top of a
read-only snapshot (``base``): reads see the snapshot plus everything appended
to the folder, and appends never touch the snapshot.  That is how a load runs
against a target it may not modify, and equally how a team can keep an old
export frozen while new loads land beside it.

Writes go through Spark's file commit protocol: files of a failed job never
become visible, so a retried load cannot half-apply.

A rebuild replaces a target without touching the old files: it writes a new
folder under ``<path>.snapshots`` and then names that folder in a small pointer
table, ``<path>.current``.  Readers see the old rows until the pointer is
written and only the new ones afterwards.  Old folders stay for their owner to
retire.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("name", T.StringType())])


def _newest_pointer(spark: SparkSession, path: str):
    """The newest (version, name) of ``<path>.current``, or None when nothing was completed."""
    try:
        pointers = spark.read.schema(POINTER_SCHEMA).parquet(f"{path}.current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.agg(F.max(F.struct("version", "name")).alias("p")).first().p


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot of ``path``, or None."""
    newest = _newest_pointer(spark, path)
    return f"{path}.snapshots/{newest.name}" if newest else None


class ParquetTable:
    """A Parquet folder, optionally layered over read-only snapshot paths."""

    def __init__(self, path: str, schema: T.StructType | None = None,
                 base: Sequence[str] = (), partition_by: Sequence[str] = ()):
        self.path = path
        self.schema = schema
        self.base = list(base)
        self.partition_by = list(partition_by)

    def _read_one(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def _appended(self, spark: SparkSession) -> list[DataFrame]:
        """Appended rows, if any: a folder that does not exist yet is an empty target."""
        try:
            return [self._read_one(spark, self.path)]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def read(self, spark: SparkSession) -> DataFrame:
        """Base rows plus appended rows; an empty typed frame when there are none.

        Once the table was replaced, only its newest snapshot and what was
        appended to that count.

        A snapshot that cannot be read is an error.  Taken for empty, it would
        reset cursors and skip lists, and everything would be loaded again.
        """
        replaced = current_folder(spark, self.path)
        frames = ([self._read_one(spark, replaced)] if replaced else
                  [*[self._read_one(spark, p) for p in self.base], *self._appended(spark)])
        if not frames:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], self.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        if self.schema is not None:
            out = out.select(*[out[f.name].cast(f.dataType).alias(f.name)
                               for f in self.schema.fields])
        return out

    def _writer(self, df: DataFrame, mode: str):
        if self.schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                             for f in self.schema.fields])
        if self.partition_by:
            # Few files per folder; adaptive execution splits a hot folder.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def append(self, df: DataFrame) -> None:
        """Add rows; creates the folder on first use."""
        folder = current_folder(df.sparkSession, self.path) or self.path
        self._writer(df, "append").parquet(folder)

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the table's only rows, in one step for its readers.

        ``df`` may read the table itself.  The base and all earlier rows stay
        on disk, out of sight.
        """
        spark, name = df.sparkSession, uuid.uuid4().hex
        self._writer(df, "errorifexists").parquet(f"{self.path}.snapshots/{name}")
        newest = _newest_pointer(spark, self.path)
        pointer = spark.range(0, 1, 1, 1).select(
            F.lit(newest.version + 1 if newest else 1).cast("long").alias("version"), F.lit(name).alias("name"))
        pointer.write.mode("append").parquet(f"{self.path}.current")


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back.

    Freezes a result before the tables it was computed from change (a load
    that then appends to its own target), cuts the lineage, and lets several
    writes share one evaluation.  ``path`` must be a new folder in a shared
    location; an existing path is an error, never overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Like :func:`stage`, but reuse what an earlier attempt wrote to the end.

    Streaming jobs keep their start state (cursors, lookups) this way: a
    restarted query reads the state it started with instead of recomputing
    it from tables that its own batches have changed since.  A write that was
    interrupted is not seen, and a new one takes its place.
    """
    if current_folder(spark, path) is None:
        ParquetTable(path).replace(df)
    return spark.read.parquet(current_folder(spark, path))
