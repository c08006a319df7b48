"""Negative report as a stream: append new negative ratings to each sheet as pages land.

Each sheet's cursor and its ids are read once, when the run begins.  Row
numbers continue from the sheet's last row without gaps, in the order of the
batches that brought the ids.  A newer copy of a row already on the sheet takes over its number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.cursors import since
from feedloom.operators.latest import join_null_safe, newest_version
from feedloom.operators.numbering import number_rows
from feedloom.plans import report as RE
from feedloom.plans.landing import NUMBERED, land, landed_schema
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage_once
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA
from feedloom.sources.tables import Landed
from feedloom.streaming.common import BATCH, VERSION, StreamJob, newest_copies

KEYS = ["report_id", "id"]
STORE_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("next_row", T.LongType()),
     T.StructField("record_time", T.TimestampNTZType()), T.StructField("id_num", T.LongType())]
    + [T.StructField(c, T.DateType() if c == "load_date" else T.StringType())
       for c in RE.ROW_COLUMNS] + [VERSION, BATCH])


class ReportStream(StreamJob):
    """Negative records after each sheet's cursor, in their newest copy."""

    schema = landed_schema(RAW_PAGE_SCHEMA)

    def __init__(self, spark: SparkSession, sheets: DataFrame, run: str, load_date: dt.date = RE.DEFAULT_LOAD_DATE):
        super().__init__(spark, run)
        self.load_date = load_date
        self.store = ParquetTable(f"{run}/report_store", STORE_SCHEMA)
        self.cursors = stage_once(spark, RE.sheet_cursors(sheets).select(
            "report_id", "survey_id", "cursor", "next_row"), f"{run}/state/cursors")
        self.start_ids = stage_once(spark, sheets.where(F.col("col_a").isNotNull())
                                    .select("report_id", F.col("col_a").alias("id")).distinct(),
                                    f"{run}/state/ids")

    def changes(self, pages: DataFrame) -> DataFrame:
        recs = RE.negative_records(pages, self.load_date).select(
            "survey_id", "fetched_at", "fetch_id", "pos", "record_time", "id_num", *RE.ROW_COLUMNS)
        fresh = recs.join(self.cursors, "survey_id").where(since(F.col("record_time"), F.col("cursor")))
        return newest_copies(fresh.drop("cursor", "survey_id"), KEYS)

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        self.append_once(self.store, changes, batch_id)

    def rows(self) -> DataFrame:
        """Rows that the run adds to the sheets, numbered."""
        stored = self.store.read(self.spark).join(self.start_ids, KEYS, "left_anti")
        place = F.struct("_batch", *[o.alias(f"o{i}") for i, o in enumerate(RE.report_order())])
        first = stored.groupBy(*KEYS).agg(F.min(place).alias("_place"))  # where the id first came
        rows = join_null_safe(newest_version(stored, KEYS), first, KEYS)
        numbered = number_rows(self.spark, rows, "report_id", [F.col("_place")], F.col("next_row"), self.batch_path(0, "numbering"))
        return numbered.select("report_id", "row_no", *RE.ROW_COLUMNS)


def negative_report_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                           load_date: dt.date = RE.DEFAULT_LOAD_DATE) -> DataFrame:
    """Land the numbered-feed pages of ``folder``, stream them onto the sheets; returns new rows."""
    run = new_run_dir(spark, "negative_report_stream")
    landed = Landed(spark, folder)
    land(landed.rating_pages, f"{run}/landing", NUMBERED)
    job = ReportStream(spark, landed.report_rows, run, load_date)
    job.start(f"{run}/landing/{NUMBERED}", files_per_batch)
    return job.rows()
