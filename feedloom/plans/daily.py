"""The day's whole work: ratings, negative reports, answer facts and files in one job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans import facts, objects, rating, report
from feedloom.session import new_run_dir
from feedloom.sinks.logged import LoggedTable
from feedloom.sinks.tables import ParquetTable
from feedloom.sources.tables import Landed


def counts(target: str, rows: DataFrame) -> DataFrame:
    """Rows added and rejected per survey; rejected rows have a ``reason``."""
    return rows.groupBy(F.lit(target).alias("target"), "survey_id").agg(
        F.count_if(F.col("reason").isNull()).alias("added"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))


@dataclass
class DailyLoad:
    """Four loads, each against its own target; none reads what another writes.

    Each one skips what its target already holds, so a day that failed halfway
    is simply run again.
    """

    ratings: rating.RatingLoad
    reports: report.ReportAppend
    answers: facts.FactLoad
    files: objects.ObjectFetch

    def run(self, landed: Landed) -> DataFrame:
        """Load everything landed; returns what each target and survey gained and refused."""
        spark = landed.spark
        rated = self.ratings.load(landed.rating_pages)
        surveys = self.reports.sheets.read(spark).groupBy("report_id").agg(F.max("survey_id").alias("survey_id"))
        reported = self.reports.run(landed.rating_pages).join(surveys, "report_id")
        answered = self.answers.load(landed.detail_pages)
        stored = self.files.run(landed.disk_paths, landed.disk_links, landed.disk_downloads)
        failed = self.files.failures.read(spark)
        files = stored.select(F.lit(None).cast("string").alias("reason")).unionByName(failed.select(F.col("stage").alias("reason")))
        parts = [counts("ratings", rated), counts("reports", reported.withColumn("reason", F.lit(None).cast("string"))),
                 counts("facts", answered), counts("files", files.withColumn("survey_id", F.lit(None).cast("long")))]
        return reduce(DataFrame.unionByName, parts)


def daily_job(spark: SparkSession, folder: str, run: str) -> DailyLoad:
    """The day's loads on top of the targets in ``folder``; everything new is written below ``run``."""
    landed = Landed(spark, folder)
    return DailyLoad(
        rating.RatingLoad(spark, ParquetTable(f"{run}/rating_target", rating.TARGET_SCHEMA, base=[landed.path("rating_loaded")]),
                          ParquetTable(f"{run}/rating_rejects", rating.REJECT_SCHEMA),
                          ParquetTable(f"{run}/page_quarantine", rating.QUARANTINE_SCHEMA), f"{run}/staging/ratings"),
        report.ReportAppend(spark, LoggedTable(spark, f"{run}/report_sheets", report.SHEET_SCHEMA, base=[landed.path("report_rows")]),
                            f"{run}/staging/reports"),
        facts.FactLoad(spark, ParquetTable(f"{run}/fact_target", facts.FACT_SCHEMA, base=[landed.path("fact_loaded")]),
                       ParquetTable(f"{run}/fact_rejects", facts.REJECT_SCHEMA), f"{run}/staging/facts"),
        objects.ObjectFetch(spark, ParquetTable(f"{run}/objects", objects.OBJECT_SCHEMA),
                            ParquetTable(f"{run}/object_failures", objects.FAILURE_SCHEMA), f"{run}/staging/objects"))


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Do the day's loads over the landed tables of ``folder``; returns the counts per target and survey."""
    return daily_job(spark, folder, new_run_dir(spark, "daily_load")).run(Landed(spark, folder))
