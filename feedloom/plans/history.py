"""The history of numbered-feed responses: every version that was ever fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import to_bigint
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable
from feedloom.sources.numbered_feed import records, with_answers
from feedloom.sources.tables import Landed

RESPONSE = ["survey_id", "id"]
VALUES = ["status", "date_submitted", "country", "city", "ticket", "survey"]


def response_versions(pages: DataFrame) -> DataFrame:
    """One row per version of a response: its values, and from when to when it held.

    A version is an unbroken run of equal copies in the order of fetching, so
    fetching an unchanged response again only raises ``copies``, and values that
    return after a change are a new version.  The current version has no
    ``valid_to``.  Ids are compared as integers; records with another id are left out.

    Copies are exchanged once, by response.  Versions are numbered while a
    response's copies stream by in order, so one fetched very often needs no more memory.
    """
    copies = with_answers(records(pages)).withColumn("id", to_bigint(F.col("id"))).where("id is not null")
    copies = copies.withColumn("survey", F.col("q22")).select(
        *RESPONSE, "fetched_at", "fetch_id", "pos", F.struct(*VALUES).alias("value"))
    fetched = Window.partitionBy(*RESPONSE).orderBy("fetched_at", "fetch_id", "pos")
    changed = ~F.lag("value").over(fetched).eqNullSafe(F.col("value"))
    numbered = copies.withColumn("changed", changed.cast("long")).withColumn(
        "version", F.sum("changed").over(fetched.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = numbered.groupBy(*RESPONSE, "version").agg(
        F.any_value("value").alias("value"), F.count("*").alias("copies"), F.min("fetched_at").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*RESPONSE).orderBy("version"))
    return versions.select(*RESPONSE, "version", "value.*", "copies", "valid_from", following.alias("valid_to"))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every response on the landed pages; returns the table."""
    table = ParquetTable(f"{new_run_dir(spark, 'rating_history')}/rating_history")
    table.replace(response_versions(Landed(spark, folder).rating_pages))
    return table.read(spark)
