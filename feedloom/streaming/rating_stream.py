"""Rating load as a stream: each new completed response once, in its newest copy, as pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.cursors import rating_cursors
from feedloom.operators.latest import newest_version
from feedloom.plans import rating as RA
from feedloom.plans.landing import NUMBERED, land, landed_schema
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage, stage_once
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA, outcome_quarantine
from feedloom.sources.tables import Landed
from feedloom.streaming.common import BATCH, VERSION, StreamJob, newest_copies

KEYS = ["survey_id", "id_key"]

# Candidates as a load shapes them, rejected ones included, with their copy's version.
STORE_SCHEMA = T.StructType([
    T.StructField("id_key", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("id_num", T.LongType()), *[f for f in RA.TARGET_SCHEMA.fields if f.name != "id"],
    T.StructField("reason", T.StringType()), VERSION, BATCH])


class RatingStream(StreamJob):
    """Completed records after the cursor, in their newest copy, and unusable pages.

    The cursors come from the target as it stood when the run began, and so do the
    loaded ids, which are left out when the result is read.  A response first seen as
    ``Partial`` is stored when its ``Complete`` copy arrives.
    """

    schema = landed_schema(RAW_PAGE_SCHEMA)

    def __init__(self, spark: SparkSession, loaded: DataFrame, run: str):
        super().__init__(spark, run)
        self.store = ParquetTable(f"{run}/rating_store", STORE_SCHEMA)
        self.quarantine = ParquetTable(f"{run}/page_quarantine", T.StructType([*RA.QUARANTINE_SCHEMA.fields, BATCH]))
        self.cursors = stage_once(spark, rating_cursors(loaded), f"{run}/state/cursors")
        self.loaded = stage_once(spark, loaded.select("survey_id", F.col("id").alias("id_num")).distinct(), f"{run}/state/loaded")

    def changes(self, pages: DataFrame) -> DataFrame:
        """Newest copies by survey and id; unusable pages have their fetch as key instead of an id."""
        outcomes = RA.after_cursor(RA.load_outcomes(pages), self.cursors)
        unusable = F.when(F.col("reason").isNotNull(), F.col("fetch_id"))
        return newest_copies(outcomes.withColumn("id_key", RA.id_key()).withColumn("bad_fetch", unusable), [*KEYS, "bad_fetch"])

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        changes = stage(self.spark, changes, self.batch_path(batch_id, "changes"))
        self.append_once(self.quarantine, outcome_quarantine(changes), batch_id)
        shaped = RA.rating_shape(RA.outcome_completed(changes)).withColumn("reason", RA.reject_reason())
        self.append_once(self.store, shaped, batch_id)

    def candidates(self) -> DataFrame:
        return newest_version(self.store.read(self.spark), KEYS).join(self.loaded, ["survey_id", "id_num"], "left_anti")

    def appended(self) -> DataFrame:
        """Rows that the run adds to the target."""
        return RA.accepted(self.candidates())

    def rejects(self) -> DataFrame:
        """Responses the target cannot take, with the first rule each breaks."""
        return RA.rejected(self.candidates())

    def quarantined(self) -> DataFrame:
        """Unusable pages, each once."""
        return self.quarantine.read(self.spark).drop("_batch").distinct()


def rating_load_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the numbered-feed pages of ``folder``, stream them into the target; returns appended rows."""
    run = new_run_dir(spark, "rating_load_stream")
    landed = Landed(spark, folder)
    land(landed.rating_pages, f"{run}/landing", NUMBERED)
    job = RatingStream(spark, landed.rating_loaded, run)
    job.start(f"{run}/landing/{NUMBERED}", files_per_batch)
    return job.appended()
