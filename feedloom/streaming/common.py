"""Shared pieces of the streaming jobs: reading landed folders as streams and running them.

Each job reads landed pages (or manifest paths) as a file stream with a
declared schema and applies every micro-batch to its tables in
``foreachBatch``.  Everything a job keeps lies in its run folder: progress in
``checkpoint``, state that must stay fixed for a whole run (cursors, ids loaded
before) in ``state``, and its tables.  Making a job again with the same run
folder and starting it resumes the run.

Copies of a response arrive in any order.  Spark's state store holds the newest
copy of each, so a batch reads and writes the state of its own responses only,
however many came before.  What changed is appended to the job's tables with its version
(fetched_at, fetch_id, position) and batch, and the newest counts.  A batch that is run
again after a failure finds its own rows there and adds nothing.  On large feeds, keep the
state on disk: sessions made by ``feedloom.session`` do.

With ``available_now`` a job processes what has landed and stops, which is how a
scheduled run uses it; a long-running deployment passes ``available_now=False``
and keeps the returned query running.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.latest import copy_order
from feedloom.sinks.tables import ParquetTable

VERSION = T.StructField("_version", T.StructType([
    T.StructField("a", T.TimestampType()), T.StructField("b", T.LongType()), T.StructField("c", T.IntegerType())]))
BATCH = T.StructField("_batch", T.LongType())
# Input of one micro-batch.  Every batch touches all partitions of the state, whatever it brings, and landed
# folders hold many small files: a limit on their number would make a batch of a few pages each.
BATCH_BYTES = 256 << 20


def newest_copies(copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest copy of each key that a batch brings, among all copies so far, with its ``_version``."""
    values = [c for c in copies.columns if c not in keys]
    newest = copies.groupBy(*keys).agg(F.max_by(F.struct(*values, copy_order().alias("_version")), copy_order()).alias("_copy"))
    return newest.select(*keys, "_copy.*")


class StreamJob:
    """A stream of Parquet files handled batch by batch, resumable from its run folder."""

    schema: T.StructType

    def __init__(self, spark: SparkSession, run: str):
        self.spark = spark
        self.run = run

    def changes(self, rows: DataFrame) -> DataFrame:
        """What a stream of rows changes: one row for each key that it brings."""
        raise NotImplementedError

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the job's tables."""
        raise NotImplementedError

    def append_once(self, table: ParquetTable, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless an earlier attempt at the batch did; only files of that batch are read."""
        if table.read(self.spark).where(F.col("_batch") == batch_id).isEmpty():
            table.append(rows.withColumn("_batch", F.lit(batch_id)))

    def start(self, folder: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Run over files landing in ``folder``; with ``available_now``, return once all are read.

        A batch takes ``files_per_batch`` files or, without that, about ``BATCH_BYTES`` of them.
        """
        limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
        reader = self.spark.readStream.schema(self.schema).option(*limit)
        writer = (self.changes(reader.parquet(folder)).writeStream.outputMode("update").foreachBatch(self.handle)
                  .option("checkpointLocation", f"{self.run}/checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def batch_path(self, batch_id: int, what: str) -> str:
        """A new staging folder for one attempt at one batch."""
        return f"{self.run}/staging/{what}-{batch_id}-{uuid.uuid4().hex[:8]}"
