"""File store: exchange manifest paths for download links and store the bytes behind them.

The store answers a link request for a path with a JSON body holding
``href``; downloading that link returns the file's bytes.  Both request logs
are landed (``disk_links``, ``disk_downloads``), so storing files is a join:

    manifest path -> latest link response -> latest download of its href

A path is stored when its latest link response is 200 with a string
``href`` and that href's latest download is 200; the bytes are kept
unchanged (a missing body counts as an empty file) with their length and
SHA-256.  Every other path becomes a failure row naming the stage that failed
and its HTTP status.  "Latest" is the greatest ``requested_at``, then the
greatest request id.

The bytes stay where they were landed until the winning downloads are known:
a download is handled by its address (Parquet file and row in it), and only
stored files are read.  So ``downloads`` must be a table read from Parquet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.latest import latest_copy
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources.tables import Landed

OBJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

FAILURE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
])


ADDRESSES = 500_000  # addresses of files broadcast at once, some 100 bytes each


def _latest_request() -> Column:
    return F.struct(F.col("requested_at").alias("a"), F.col("request_id").alias("b"))


def latest_links(links: DataFrame) -> DataFrame:
    """Per path, its latest link response: status, string ``href`` when 200, ``error`` text."""
    one = latest_copy(links.select("path", "requested_at", "request_id", "http_status", "body"),
                      ["path"], order=_latest_request())
    return one.select(
        "path", F.col("http_status").alias("status_code"),
        F.when(F.col("http_status") == 200, link_field(F.col("body"), "href")).alias("href"),
        link_field(F.col("body"), "error").alias("error"))


def link_field(body: Column, field: str) -> Column:
    """String ``field`` of a JSON body; null when absent, not a string, or unparseable."""
    parsed = F.try_parse_json(body)
    value = F.try_variant_get(parsed, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.try_variant_get(parsed, f"$.{field}", "string"))


def latest_downloads(downloads: DataFrame, *carried: Column) -> DataFrame:
    """Per href: status of its latest download, its ``carried`` columns and the number of attempts."""
    rows = downloads.select("href", "requested_at", "request_id", "http_status", *carried)
    return latest_copy(rows, ["href"], order=_latest_request(),
                       extra=[F.count(F.lit(1)).alias("attempts")])


def _address() -> list[Column]:
    """Where a row of a Parquet table lies."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def download_addresses(downloads: DataFrame) -> DataFrame:
    """Per href: status and address of its latest download, without the bytes."""
    return latest_downloads(downloads, *_address()).select(
        "href", F.col("http_status").alias("download_status"), "request_id", "file", "row")


def fetch_objects(downloads: DataFrame) -> DataFrame:
    """Per href: status, attempts, byte length and SHA-256 of its latest download.

    Length and hash are taken per download before the aggregation, so the
    bytes themselves never leave the task that read them.
    """
    digest = F.struct(F.octet_length("content").cast("bigint").alias("length"),
                      F.sha2(F.col("content"), 256).alias("sha256"))
    d = latest_downloads(downloads, digest.alias("content"))
    return d.select("href", F.col("http_status").alias("status_code"), "attempts",
                    "content.length", "content.sha256")


def resolve_links(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Per distinct manifest path, its latest link response (nulls when it has none)."""
    distinct = paths.select("path").distinct()
    return distinct.join(latest_links(links), "path", "left")


def object_outcomes(resolved: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per resolved path: the link and download outcome, and the address of the bytes.

    Paths without a link skip the join; they would all meet in one task.
    """
    resolved = resolved.select("path", F.col("status_code").alias("link_status"), "href")
    linked = resolved.where("href is not null").join(addresses, "href", "left")
    return linked.unionByName(resolved.where("href is null"), allowMissingColumns=True)


def stored_objects(outcomes: DataFrame, downloads: DataFrame, at_once: int = ADDRESSES) -> DataFrame:
    """The files of successful outcomes; every stored byte is read here, and only here.

    The bytes stay where they are read: the addresses come to them, by broadcast and in
    lots of whole files of the log with at most ``at_once`` addresses each, so
    that a lot's size is bounded however much there is to store.  A lot reads its own files only.
    """
    ok = outcomes.where("link_status = 200 and href is not null and download_status = 200").select("path", "file", "row")
    # A file with very many wanted rows is dealt with in ranges of rows.
    part = F.floor(F.col("row") / at_once).alias("part")
    sizes = ok.groupBy("file", part).agg(F.count("*").alias("n")).orderBy("file", "part")
    lots: list[list] = []
    size = at_once
    for r in sizes.collect():  # a row for each file of the log, as in Spark's own list of them
        if size + r.n > at_once:
            lots.append([])
            size = 0
        lots[-1].append((r.file, r.part))
        size += r.n
    content = F.coalesce(F.col("content"), F.lit(bytearray()).cast("binary"))
    found = []
    for lot in lots or [[]]:
        files = sorted({file for file, _ in lot})
        ranges = ok.sparkSession.createDataFrame(lot, "file string, part long")
        wanted = ok.withColumn("part", part).join(F.broadcast(ranges), ["file", "part"], "left_semi").select("path", "file", "row")
        bodies = downloads.where(F.col("_metadata.file_path").isin(files) & (F.col("http_status") == 200)).select("content", *_address())
        found.append(bodies.join(F.broadcast(wanted), ["file", "row"]).select(
            "path", content.alias("content"), F.octet_length(content).cast("bigint").alias("length"), F.sha2(content, 256).alias("sha256")))
    return reduce(DataFrame.unionByName, found)


def failed_objects(outcomes: DataFrame) -> DataFrame:
    link_ok = (F.col("link_status") == 200) & F.col("href").isNotNull()
    link_failed = ~F.coalesce(link_ok, F.lit(False))
    download_failed = ~F.coalesce(F.col("download_status") == 200, F.lit(False))
    return outcomes.where(link_failed | download_failed).select(
        "path",
        F.when(link_failed, F.lit("link")).otherwise(F.lit("download")).alias("stage"),
        F.when(link_failed, F.col("link_status"))
         .otherwise(F.col("download_status")).cast("int").alias("status_code"))


class ObjectFetch:
    """Store the files of a manifest in place of the previous snapshot, and record failures."""

    def __init__(self, spark: SparkSession, objects: ParquetTable, failures: ParquetTable,
                 staging: str):
        self.spark = spark
        self.objects = objects
        self.failures = failures
        self.staging = staging
        self._runs = 0

    def run(self, paths: DataFrame, links: DataFrame, downloads: DataFrame) -> DataFrame:
        self._runs += 1
        outcomes = stage(self.spark, object_outcomes(resolve_links(paths, links), download_addresses(downloads)),
                         f"{self.staging}/outcomes-{self._runs}")
        self.objects.replace(stored_objects(outcomes, downloads))
        self.failures.replace(failed_objects(outcomes))
        return self.objects.read(self.spark)


def _job(spark: SparkSession, folder: str, name: str):
    run = new_run_dir(spark, name)
    job = ObjectFetch(spark, ParquetTable(f"{run}/objects", OBJECT_SCHEMA),
                      ParquetTable(f"{run}/object_failures", FAILURE_SCHEMA), f"{run}/staging")
    landed = Landed(spark, folder)
    return landed, job


def object_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Store every manifest path's file; returns the stored objects."""
    landed, job = _job(spark, folder, "object_fetch")
    return job.run(landed.disk_paths, landed.disk_links, landed.disk_downloads)


def object_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fetch and return the paths that could not be stored."""
    landed, job = _job(spark, folder, "object_failures")
    job.run(landed.disk_paths, landed.disk_links, landed.disk_downloads)
    return job.failures.read(spark)


def resolve_object_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest path with its download link or the reason there is none."""
    landed = Landed(spark, folder)
    return resolve_links(landed.disk_paths, landed.disk_links).select(
        "path", "status_code", "href", "error")


def fetch_objects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the latest download of every link."""
    return fetch_objects(Landed(spark, folder).disk_downloads)
