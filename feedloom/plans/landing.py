"""Land fetched feed pages once, so that every later job reads the landed copy.

Remote reads are not repeatable -- every retry fetches again and may see new
arrivals -- so pages are written once, unchanged, to folders by feed,
survey and fetch date (UTC), and batch and streaming jobs read those folders.
Failed fetches are landed too, so quarantine can report them.  Only the page
rows are landed: request options and credentials never reach them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.times import utc_date
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA, parse_pages
from feedloom.sources.offset_feed import RAW_DETAIL_SCHEMA, page_schema
from feedloom.sources.tables import Landed

NUMBERED = "numbered"
OFFSET = "offset"
PARTITIONS = ["survey_id", "fetch_date"]


def landed_schema(raw: T.StructType) -> T.StructType:
    """Schema of a landed feed folder: the page row plus its fetch date."""
    return T.StructType(raw.fields + [T.StructField("fetch_date", T.DateType())])


def land(pages: DataFrame, root: str, feed: str) -> None:
    """Append page rows unchanged under ``root/feed``, partitioned by survey and fetch date.

    Input splits hold pages of many surveys and days; written as they are,
    every task would leave a small file in every folder it touches.  The
    rebalance hint shuffles pages by folder first, so a folder gets few
    files, and lets adaptive execution split a hot survey's folders across
    tasks and merge small ones.
    """
    (pages.withColumn("fetch_date", utc_date(F.col("fetched_at")))
     .hint("rebalance", *PARTITIONS)
     .write.mode("append").partitionBy(*PARTITIONS).parquet(f"{root}/{feed}"))


def in_scope(pages: DataFrame, surveys: Sequence[int] = (), start: str | None = None, end: str | None = None) -> DataFrame:
    """Pages of ``surveys`` (all if none are named) fetched from ``start`` until before ``end``.

    On landed pages, survey and fetch date are folders, and those outside are not even listed as input.
    """
    fetched, landed = F.col("fetched_at"), "fetch_date" in pages.columns
    if surveys:
        pages = pages.where(F.col("survey_id").isin(*surveys))
    if start is not None:
        first = F.to_timestamp(F.lit(start))
        pages = pages.where((fetched >= first) & (F.col("fetch_date") >= utc_date(first) if landed else F.lit(True)))
    if end is not None:
        last = F.to_timestamp(F.lit(end))
        pages = pages.where((fetched < last) & (F.col("fetch_date") <= utc_date(last) if landed else F.lit(True)))
    return pages


def landed_pages(spark: SparkSession, root: str, feed: str, schema: T.StructType | None = None) -> DataFrame:
    """All pages of a feed landed below ``root``, or the part of their fields that ``schema`` names.

    Narrow them with :func:`in_scope`.
    """
    whole = {NUMBERED: RAW_PAGE_SCHEMA, OFFSET: RAW_DETAIL_SCHEMA}[feed]
    return spark.read.schema(landed_schema(schema or whole)).parquet(f"{root}/{feed}")


def landing_summary(numbered: DataFrame, offset: DataFrame) -> DataFrame:
    """One row per landed page: feed, fetch, survey, UTC fetch date, records and body bytes."""
    n = parse_pages(numbered).select(
        F.lit(NUMBERED).alias("feed"), "fetch_id", "survey_id",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.when(F.col("usable"), F.size("env.data")).cast("bigint").alias("records"),
        F.octet_length("body").cast("bigint").alias("body_bytes"))
    o = offset.select(
        F.lit(OFFSET).alias("feed"), "fetch_id", "survey_id",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.when(F.col("answers").isNotNull(), F.size("answers")).cast("bigint").alias("records"),
        F.lit(None).cast("bigint").alias("body_bytes"))
    return n.unionByName(o)


def land_feeds(spark: SparkSession, numbered: DataFrame, offset: DataFrame, root: str) -> DataFrame:
    """Land both feeds under ``root`` and return the summary of what was landed."""
    land(numbered, root, NUMBERED)
    land(offset, root, OFFSET)
    return landing_summary(landed_pages(spark, root, NUMBERED), landed_pages(spark, root, OFFSET, page_schema("id")))


def land_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the page tables of ``folder`` into a new landing folder; returns the summary."""
    landed = Landed(spark, folder)
    root = f"{new_run_dir(spark, 'land_pages')}/landing"
    return land_feeds(spark, landed.rating_pages, landed.detail_pages, root)
