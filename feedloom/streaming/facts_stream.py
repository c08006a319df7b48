"""Answer-fact load as a stream: a response's rows are replaced when a newer copy lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.cursors import fact_cursors, since
from feedloom.operators.latest import newest_version
from feedloom.plans import facts as FA
from feedloom.plans.landing import OFFSET, land, landed_schema
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage_once
from feedloom.sources.offset_feed import RAW_DETAIL_SCHEMA, responses
from feedloom.sources.tables import Landed
from feedloom.streaming.common import BATCH, VERSION, StreamJob, newest_copies

# Candidates as a load makes them, rejected ones included, with their copy's version.
STORE_SCHEMA = T.StructType([
    *[f for f in FA.FACT_SCHEMA.fields if f.name != "ownerid_value"], T.StructField("ownerid_text", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("in_time", T.BooleanType()), VERSION, BATCH])


class FactStream(StreamJob):
    """The newest copy of each response, and its facts.

    The cursors come from the target as it stood when the run began, and so do the
    loaded ids, which are left out when the result is read.  A copy that starts before the
    cursor leaves one row without answers, ``in_time`` false: it hides older copies
    that a later batch may bring.
    """

    schema = landed_schema(RAW_DETAIL_SCHEMA)

    def __init__(self, spark: SparkSession, loaded: DataFrame, run: str):
        super().__init__(spark, run)
        self.store = ParquetTable(f"{run}/fact_store", STORE_SCHEMA)
        self.cursors = stage_once(spark, fact_cursors(loaded), f"{run}/state/cursors")
        self.loaded = stage_once(spark, loaded.select("id").where("id is not null").distinct(), f"{run}/state/loaded")

    def changes(self, pages: DataFrame) -> DataFrame:
        copies = (responses(pages)
                  .join(self.cursors, "survey_id", "left")
                  .withColumn("in_time", since(F.col("start_date"), F.col("cursor")))
                  .withColumn("answer", F.when(F.col("in_time"), F.col("answer"))))
        return newest_copies(copies.drop("cursor"), ["id"])

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        self.append_once(self.store, FA.fact_candidates(changes, carry=("in_time", "_version")), batch_id)

    def candidates(self) -> DataFrame:
        return newest_version(self.store.read(self.spark), ["id"]).where("in_time").join(self.loaded, "id", "left_anti")

    def current(self) -> DataFrame:
        """Rows that the run adds to the target, as they stand."""
        return FA.accepted(self.candidates())

    def rejects(self) -> DataFrame:
        """Rows the target cannot take, with the first rule each breaks."""
        return FA.rejected(self.candidates())


def answer_facts_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the offset-feed pages of ``folder``, merge them as a stream; returns the current rows."""
    run = new_run_dir(spark, "answer_facts_stream")
    landed = Landed(spark, folder)
    land(landed.detail_pages, f"{run}/landing", OFFSET)
    job = FactStream(spark, landed.fact_loaded, run)
    job.start(f"{run}/landing/{OFFSET}", files_per_batch)
    return job.current()
