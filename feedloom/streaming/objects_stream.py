"""File fetch as a stream: store each manifest path's file once as paths arrive.

The link and download logs are complete lookups; their latest responses are
chosen once, when the run begins, without touching the bytes.  A path listed
twice is handled once: Spark's state store remembers the paths that came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.plans import objects as OB
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage, stage_once
from feedloom.sources.tables import Landed
from feedloom.streaming.common import BATCH, StreamJob


class ObjectStream(StreamJob):
    """Per micro-batch: new distinct paths -> latest link -> latest download -> objects or failures."""

    schema = T.StructType([
        T.StructField("path_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ])

    def __init__(self, spark: SparkSession, links: DataFrame, downloads: DataFrame, run: str):
        super().__init__(spark, run)
        self.downloads = downloads
        self.objects = ParquetTable(f"{run}/objects", T.StructType([*OB.OBJECT_SCHEMA.fields, BATCH]))
        self.failures = ParquetTable(f"{run}/object_failures", T.StructType([*OB.FAILURE_SCHEMA.fields, BATCH]))
        self.links = stage_once(spark, OB.latest_links(links), f"{run}/state/links")
        self.addresses = stage_once(spark, OB.download_addresses(downloads), f"{run}/state/addresses")

    def changes(self, paths: DataFrame) -> DataFrame:
        return paths.select("path").dropDuplicates()

    def handle(self, paths: DataFrame, batch_id: int) -> None:
        outcomes = stage(self.spark, OB.object_outcomes(paths.join(self.links, "path", "left"), self.addresses),
                         self.batch_path(batch_id, "outcomes"))
        # The log is in request order: the range lets the scan pass over row groups of other batches.
        low, high = outcomes.where("download_status = 200").agg(F.min("request_id"), F.max("request_id")).first()
        near = F.col("request_id").between(F.lit(low), F.lit(high)) | F.col("request_id").isNull()
        self.append_once(self.objects, OB.stored_objects(outcomes, self.downloads.where(near)), batch_id)
        self.append_once(self.failures, OB.failed_objects(outcomes), batch_id)


def object_fetch_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 8,
                        paths_per_file: int = 100_000) -> DataFrame:
    """Land the manifest of ``folder`` as files, stream it through the fetch; returns stored objects."""
    run = new_run_dir(spark, "object_fetch_stream")
    landed = Landed(spark, folder)
    landed.disk_paths.write.option("maxRecordsPerFile", paths_per_file).parquet(f"{run}/manifest")
    job = ObjectStream(spark, landed.disk_links, landed.disk_downloads, run)
    job.start(f"{run}/manifest", files_per_batch)
    return job.objects.read(spark).drop("_batch")
