"""A Parquet table whose rows are replaced by key.

Rows lie in buckets by a hash of their key.  A merge reads and writes only the
buckets that hold changed keys, and one commit then puts the new files of all of them
in place of the old.  Readers see the table before or after a merge, never
between, and a merge that fails leaves nothing behind that counts.  Two merges at once
do not undo each other: the later one starts again from what the first left.

Files of replaced buckets stay on disk for readers that still use them;
``unused_folders`` lists those that no bucket refers to any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.latest import join_null_safe
from feedloom.sinks.commits import ATTEMPTS, CommitConflict, CommitLog

BUCKETS = 64


class KeyedTable:
    """Rows of ``schema`` under ``path``, replaced by ``keys``; a key may have several rows, and null is a key like others.

    ``buckets`` counts when the table is first written.  Choose it so that a
    bucket fits a few tasks: 64 for gigabytes, thousands for many terabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        self.log = CommitLog(spark, f"{path}/commits")
        self.buckets = buckets

    def _state(self) -> tuple[int, int, dict[int, str]]:
        """Commit number, number of buckets, and the folder of each bucket that holds rows."""
        number, content = self.log.newest()
        if content is None:
            return 0, self.buckets, {}
        return number, content["buckets"], {int(b): f for b, f in content["folders"].items()}

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}/bucket={b}" for b, f in sorted(folders.items())])

    def _write(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        """Write rows to a new folder; returns the folder of each bucket that got some."""
        name = uuid.uuid4().hex
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (rows.select(*columns, self._bucket(buckets).alias("bucket")).hint("rebalance", "bucket")
         .sortWithinPartitions("bucket", *self.keys).write.partitionBy("bucket").parquet(f"{self.path}/data/{name}"))
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(
            f"{self.path}/data/{name}")
        return {r.bucket: name for r in written.select("bucket").distinct().collect()}

    def read(self) -> DataFrame:
        """All rows as they stand."""
        return self._rows(self._state()[2])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's only rows; they may be read from the table itself."""
        for _ in range(ATTEMPTS):
            number, buckets, _ = self._state()
            if self.log.commit(number + 1, {"buckets": buckets, "folders": self._write(rows, buckets)}):
                return
        raise CommitConflict(self.path)

    def merge(self, rows: DataFrame) -> int:
        """Put ``rows`` in place of all stored rows of their keys; returns how many buckets were written.

        Rows of other keys stay as they are, repeats included.  Keys whose stored
        rows are the same already do not count, so merging the same rows again
        writes nothing.  ``rows`` is read more than once: stage it if it is costly.
        """
        for _ in range(ATTEMPTS):
            number, buckets, folders = self._state()
            met = [r[0] for r in rows.select(self._bucket(buckets)).distinct().collect()]
            stored = self._rows({b: folders[b] for b in met if b in folders})
            changed = self._changed(rows, stored)
            touched = {r[0] for r in changed.select(self._bucket(buckets)).distinct().collect()}
            if not touched:
                return 0
            others = join_null_safe(self._rows({b: folders[b] for b in touched if b in folders}), changed, self.keys, "left_anti")
            new = join_null_safe(rows, changed, self.keys, "left_semi")
            written = self._write(others.unionByName(new.select(*self.schema.names)), buckets)
            if self.log.commit(number + 1, {"buckets": buckets, "folders": folders | written}):
                return len(touched)
        raise CommitConflict(self.path)

    def _changed(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Keys of ``rows`` whose rows differ from the stored ones, order aside."""
        def digest(df, name):
            values = F.xxhash64(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            again = F.xxhash64(F.lit(1), *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            return df.groupBy(*self.keys).agg(F.struct(
                F.count("*"), F.sum(values.cast("decimal(20)")), F.sum(again.cast("decimal(20)"))).alias(name))

        both = join_null_safe(digest(rows, "new"), digest(stored, "old"), self.keys)
        return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*self.keys)

    def near(self, rows: DataFrame) -> DataFrame:
        """Stored rows of the keys in ``rows``, read from their buckets only."""
        _, buckets, folders = self._state()
        met = [r[0] for r in rows.select(self._bucket(buckets)).distinct().collect()]
        stored = self._rows({b: folders[b] for b in met if b in folders})
        return join_null_safe(stored, rows.select(*self.keys).distinct(), self.keys, "left_semi")

    def unused_folders(self) -> list[str]:
        """Data folders without a current bucket.  Remove them when no reader or merge can still use them."""
        used = set(self._state()[2].values())
        found = self.log._files.listStatus(self.log._hadoop.Path(f"{self.path}/data"))
        return [f.getPath().toString() for f in found if f.getPath().getName() not in used]
