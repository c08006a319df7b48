"""Replay a loader's history run by run, without running the runs one after another.

A run loads its own pages against the target as the earlier runs left it: its
per-survey cursor is the greatest time in the target, and ids already there
are skipped.  Running the runs as a loop of jobs would take as many jobs as
there are runs.  The replay instead uses two facts about the loads:

* a response is appended only once: by the first run, in run order, where it
  passes that run's cursor and is valid;
* a run's cursor for a survey is the greater of the original target's cursor
  and the greatest time that earlier runs appended for that survey.

Each needs the other, so cursors are guessed first (as if every valid row were
appended) and then taken from the rows that they let in, until they stay the
same.  The first runs' cursors are right after the first pass, and each pass
settles at least one more run; the first guess is mostly right already, as only a
response fetched again with a later time can mislead it.  A pass works on keys
and times alone, with plain aggregates and joins over all runs at once.  Runs are
ordered by their first fetch time, then run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import to_bigint
from feedloom.functions.times import MOSCOW_SHIFT_HOURS
from feedloom.operators.cursors import fact_cursors, rating_cursors, since
from feedloom.operators.latest import copy_order, join_null_safe, latest_copy
from feedloom.plans import facts as FA
from feedloom.plans import rating as RA
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.offset_feed import responses
from feedloom.sources.tables import Landed


def run_order(pages: DataFrame) -> DataFrame:
    """Per run, its ordering key: (first fetched_at, run_id)."""
    return (pages.groupBy("run_id").agg(F.min("fetched_at").alias("_first"))
            .select("run_id", F.struct(F.col("_first").alias("a"),
                                       F.col("run_id").alias("b")).alias("run_key")))


def _cursors(runs: DataFrame, appended: DataFrame, base: DataFrame) -> DataFrame:
    """Per survey and run: the greatest time in the target when the run begins."""
    most = appended.groupBy("survey_id", "run_key").agg(F.max("time").alias("_most"))
    earlier = (Window.partitionBy("survey_id").orderBy("run_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (join_null_safe(runs, most, ["survey_id", "run_key"])
            .withColumn("_prior", F.max("_most").over(earlier))
            .join(base.select("survey_id", "cursor"), "survey_id", "left")
            .select("survey_id", "run_key", F.greatest("cursor", "_prior").alias("cursor")))


def appended_copies(copies: DataFrame, keys: list[str], base: DataFrame, staging: str) -> DataFrame:
    """Per ``keys``, the copy that is appended: its ``run_key`` and ``version``.

    ``copies`` holds what every run fetched: ``survey_id``, ``run_key``, ``keys``,
    ``time``, ``version`` and whether the target can take it (``valid``).  A run
    looks at the greatest version among its copies after the cursor.  ``base``
    holds the target's cursors before the first run.
    """
    spark = copies.sparkSession
    runs = copies.select("survey_id", "run_key").distinct()
    cursors, passes = stage(spark, _cursors(runs, copies.where("valid"), base), f"{staging}/cursors-0"), 0
    while True:
        passing = (join_null_safe(copies, cursors, ["survey_id", "run_key"])
                   .where(since(F.col("time"), F.col("cursor"))).drop("cursor"))
        tried = latest_copy(passing, [*keys, "run_key"], order=F.col("version")).where("valid")
        rest = [c for c in tried.columns if c not in keys]
        appended = (tried.groupBy(*keys).agg(F.min_by(F.struct(*rest), "run_key").alias("first"))
                    .select(*keys, "first.*"))
        passes += 1
        settled = stage(spark, _cursors(runs, appended, base), f"{staging}/cursors-{passes}")
        if settled.exceptAll(cursors).isEmpty():
            return appended.select(*keys, "run_key", "version")
        cursors = settled


def rating_replay(pages: DataFrame, loaded: DataFrame, staging: str,
                  hours: int = MOSCOW_SHIFT_HOURS) -> DataFrame:
    """Every row each run appends to the rating target, with the appending ``run_id``."""
    recs = (RA.completed_records(pages).withColumn("id_key", RA.id_key())
            .select("run_id", "survey_id", "id_key", "id", "fetched_at", "fetch_id", "pos",
                    "status", "country", "city", "q22", "ticket", "record_time"))
    # A run's newest copy may lie before the cursor and an older one after it: keep one for each time.
    one = latest_copy(recs, ["run_id", "survey_id", "id_key", "record_time"])
    present = loaded.select("survey_id", F.col("id").alias("id_num"))
    shaped = (RA.rating_shape(one, hours)
              .withColumn("valid", RA.reject_reason().isNull()).withColumn("version", copy_order())
              .join(present, ["survey_id", "id_num"], "left_anti").join(run_order(pages), "run_id"))
    shaped = stage(pages.sparkSession, shaped, f"{staging}/copies")
    keys = ["survey_id", "id_key"]
    copies = shaped.select(*keys, "run_key", F.col("record_time").alias("time"), "version", "valid")
    appended = appended_copies(copies, keys, rating_cursors(loaded, hours), staging)
    return join_null_safe(shaped, appended, [*keys, "run_key", "version"], "inner").select(
        "run_id", "survey_id", F.col("id_num").alias("id"), *RA.LOAD_COLUMNS[2:])


def fact_replay(pages: DataFrame, loaded: DataFrame, staging: str) -> DataFrame:
    """Every fact row each run appends to the answer-fact target, with the appending ``run_id``."""
    occ = responses(pages).drop("page_survey_id", "request_offset")
    present = loaded.select("id").where(F.col("id").isNotNull()).distinct()
    fresh = latest_copy(occ, ["run_id", "id"]).join(present, "id", "left_anti").withColumn("version", copy_order())
    rows = FA.fact_candidates(fresh, carry=("run_id", "version")).where("reason is null")
    rows = stage(pages.sparkSession, rows.join(run_order(pages), "run_id"), f"{staging}/rows")
    copies = rows.select("survey_id", "run_key", "id", F.col("start_date").alias("time"), "version",
                         F.lit(True).alias("valid")).distinct()
    appended = appended_copies(copies, ["id"], fact_cursors(loaded), staging)
    return (join_null_safe(rows, appended, ["id", "run_key", "version"], "inner")
            .withColumn("ownerid_value", to_bigint(F.col("ownerid_text")))
            .select("run_id", *FA.FACT_COLUMNS))


def rating_replay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed numbered-feed run in order against the rating target."""
    landed = Landed(spark, folder)
    return rating_replay(landed.rating_pages, landed.rating_loaded, new_run_dir(spark, "rating_replay_runs"))


def answer_facts_replay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed offset-feed run in order against the answer-fact target."""
    landed = Landed(spark, folder)
    return fact_replay(landed.detail_pages, landed.fact_loaded, new_run_dir(spark, "answer_facts_replay_runs"))
