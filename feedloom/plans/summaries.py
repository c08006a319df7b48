"""What the loaded targets are for: how agents are rated, and how surveys were answered.

Both count people, not rows, and a target may hold a response several times.  So
rows are first reduced to one per response and group, which combines inside
each task, and then counted; a busy agent or question never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import epoch_to_wall
from feedloom.operators.latest import join_null_safe
from feedloom.plans.report import NEGATIVE_ANSWER
from feedloom.sources.offset_feed import QUESTION_IDS, latest_responses, page_schema
from feedloom.sources.tables import Landed


def agent_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings, negative ratings and their share, per survey, month and agent.

    An agent's name ends at its first underscore, so that ``op1_night`` counts
    for ``op1``.  A missing time, a missing name and an empty name are groups of their own.
    """
    groups = ["survey_id", "month", "agent"]
    once = ratings.groupBy(
        "survey_id", F.trunc(F.to_date("mscw_dttm"), "month").alias("month"),
        F.substring_index("agent_name", "_", 1).alias("agent"), "id").agg(
        F.bool_or(F.col("survey").isNotNull()).alias("rated"),
        F.bool_or(F.coalesce(F.col("survey") == NEGATIVE_ANSWER, F.lit(False))).alias("bad"))
    return (once.groupBy(*groups).agg(F.count_if("rated").alias("ratings"), F.count_if("bad").alias("negative"))
            .withColumn("negative_share", F.try_divide("negative", "ratings")))


def option_shares(facts: DataFrame) -> DataFrame:
    """Per survey, question and option: how many respondents chose it, of how many who chose any.

    Respondents may choose several options, so a question's shares can exceed 1 in sum.
    """
    question = ["survey_id", "question_id"]
    asked = facts.where("question_id is not null")
    people = asked.groupBy(*question, "id").agg(
        F.bool_or(F.col("option_name").isNotNull()).alias("chose"), F.max("question_name").alias("question_name"))
    totals = people.groupBy(*question).agg(F.count_if("chose").alias("answered"), F.max("question_name").alias("question_name"))
    options = (asked.where("option_name is not null").select(*question, "option_name", "id").distinct()
               .groupBy(*question, "option_name").agg(F.count("*").alias("responses")))
    return join_null_safe(options, totals, question, "inner").select(
        *question, "option_name", "question_name", "responses", "answered", (F.col("responses") / F.col("answered")).alias("share"))


def completion_by_day(resps: DataFrame) -> DataFrame:
    """Per survey and UTC day of the start: responses started, answered and finished, and the median duration.

    ``resps`` has one row per response.  Equal durations are counted before they are exchanged.
    """
    seconds = F.col("finish_date") - F.col("start_date")
    return (resps.withColumn("day", epoch_to_wall(F.col("start_date")).cast("date")).groupBy("survey_id", "day").agg(
                F.count("*").alias("started"), F.count_if(F.size("answer") > 0).alias("answered"),
                F.count("finish_date").alias("finished"), F.median(seconds).alias("median_seconds"))
            .select("survey_id", "day", "started", "answered", "finished",
                    (F.col("finished") / F.col("started")).alias("finished_share"), "median_seconds"))


def agent_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each agent is rated, by survey and month, from the rating target."""
    return agent_ratings(Landed(spark, folder).rating_loaded)


def survey_option_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How every survey question was answered, from the answer-fact target."""
    return option_shares(Landed(spark, folder).fact_loaded)


def survey_completion_report(spark: SparkSession, folder: str) -> DataFrame:
    """How every offset-feed survey runs day by day; of the answers, only question ids are read."""
    schema = page_schema("id", "survey_id", "start_date", "finish_date", QUESTION_IDS)
    pages = spark.read.schema(schema).parquet(Landed(spark, folder).path("detail_pages"))
    return completion_by_day(latest_responses(pages, ["survey_id", "start_date", "finish_date", "answer"]).where("id is not null"))
