"""Check an offset feed's paging: follow the offsets a run's loader would follow.

The loader reads offset 0, learns the total from that page, and moves on by
the number of records each page holds until the offset reaches the total.
A run's landed pages show where that walk ends: at the total (complete), at
an empty page before the total (stalled -- the loader would ask for the same
offset forever), or at an offset no page was landed for (missing).

The walk is a chain through each run's pages.  Following it one page per
job would take as many jobs as the longest run has pages; instead each page
gets a jump to where the walk stands after 1, 2, 4, ... pages (pointer
doubling), with pages and records summed along the jump, so the whole walk
takes a number of join rounds logarithmic in the run's length, each over
the page table, with no run gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.latest import latest_copy
from feedloom.sinks.tables import stage

DONE, STALLED, MISSING = "done", "stalled", "missing"


def offset_pages(pages: DataFrame) -> DataFrame:
    """One page per (run, offset): latest fetched_at, then greatest fetch_id."""
    n = F.when(F.col("answers").isNotNull(), F.size("answers")).otherwise(F.lit(0))
    p = pages.select("run_id", "survey_id", "request_offset", "answer_count", "fetched_at",
                     "fetch_id", n.alias("n"))
    order = F.struct(F.col("fetched_at").alias("a"), F.col("fetch_id").alias("b"))
    return latest_copy(p, ["run_id", "request_offset"], order=order)


def first_steps(pages: DataFrame) -> DataFrame:
    """Each page's single step: the page counts, then done, stalled, missing or the next page."""
    totals = (pages.where(F.col("request_offset") == 0)
              .select("run_id", F.coalesce(F.col("answer_count"), F.lit(0)).alias("total")))
    nodes = pages.join(totals, "run_id")
    nxt = F.col("request_offset") + F.col("n")
    landed = pages.select("run_id", F.col("request_offset").alias("_next"),
                          F.col("request_offset").alias("_at"))
    steps = nodes.withColumn("_next", nxt).join(landed, ["run_id", "_next"], "left")
    end = (F.when(F.col("_next") >= F.col("total"), F.lit(DONE))
           .when(F.col("n") == 0, F.lit(STALLED))
           .when(F.col("_at").isNull(), F.lit(MISSING)))
    return steps.select(
        "run_id", F.col("request_offset").alias("at"),
        F.lit(1).cast("bigint").alias("pages"), F.col("n").cast("bigint").alias("records"),
        end.alias("end"),
        F.when(end.isNull(), F.col("_next")).alias("dest"),
        F.when(end == MISSING, F.col("_next")).alias("missing_at"))


def double(steps: DataFrame) -> DataFrame:
    """Jumps twice as long: a jump that has not ended continues with its destination's jump."""
    nxt = steps.select("run_id", F.col("at").alias("dest"), F.col("pages").alias("p2"),
                       F.col("records").alias("r2"), F.col("end").alias("e2"),
                       F.col("dest").alias("d2"), F.col("missing_at").alias("m2"))
    j = steps.join(nxt, ["run_id", "dest"], "left")
    going = F.col("end").isNull() & F.col("p2").isNotNull()
    return j.select(
        "run_id", "at",
        F.when(going, F.col("pages") + F.col("p2")).otherwise(F.col("pages")).alias("pages"),
        F.when(going, F.col("records") + F.col("r2")).otherwise(F.col("records")).alias("records"),
        F.when(going, F.col("e2")).otherwise(F.col("end")).alias("end"),
        F.when(going, F.col("d2")).otherwise(F.col("dest")).alias("dest"),
        F.when(going, F.col("m2")).otherwise(F.col("missing_at")).alias("missing_at"))


def walk_runs(spark: SparkSession, pages: DataFrame, staging: str, max_rounds: int = 64) -> DataFrame:
    """Per run: total, pages and records walked, and whether the walk completed, stalled or missed."""
    landed = stage(spark, offset_pages(pages), f"{staging}/pages")
    steps = stage(spark, first_steps(landed), f"{staging}/steps-0")
    rounds = 0
    while steps.where(F.col("end").isNull() & F.col("dest").isNotNull()).limit(1).count() > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("offset walk did not finish; offsets must increase along a run")
        steps = stage(spark, double(steps), f"{staging}/steps-{rounds}")
    runs = landed.groupBy("run_id").agg(F.max("survey_id").alias("survey_id"))
    totals = landed.where(F.col("request_offset") == 0).select(
        "run_id", F.coalesce(F.col("answer_count"), F.lit(0)).alias("total"))
    start = steps.where(F.col("at") == 0)
    out = runs.join(totals, "run_id", "left").join(start, "run_id", "left")
    no_start = F.col("at").isNull()
    return out.select(
        "run_id", "survey_id", F.col("total").cast("bigint").alias("total"),
        F.when(no_start, F.lit(0)).otherwise(F.col("pages")).cast("bigint").alias("pages_read"),
        F.when(no_start, F.lit(0)).otherwise(F.col("records")).cast("bigint").alias("records_read"),
        (F.coalesce(F.col("end"), F.lit("")) == DONE).alias("complete"),
        (F.coalesce(F.col("end"), F.lit("")) == STALLED).alias("stalled"),
        F.when(no_start, F.lit(0)).otherwise(F.col("missing_at")).cast("bigint")
        .alias("missing_offset"))
