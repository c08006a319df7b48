"""What respondents said, across both feeds: per ticket, per answer and per word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.flags import is_chosen
from feedloom.functions.text import to_bigint
from feedloom.functions.times import epoch_to_wall, shift_hours
from feedloom.operators.latest import latest_copy
from feedloom.operators.params import param_value
from feedloom.plans.rating import MOSCOW_SHIFT_HOURS, completed_records, id_key
from feedloom.plans.report import NEGATIVE_ANSWER
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources.offset_feed import latest_responses, page_schema
from feedloom.sources.tables import Landed

MOSCOW_FROM_UTC_HOURS = 3
RATING_QUESTION, COMMENT_QUESTION = 22, 28
WORD = r"\p{L}[\p{L}\p{M}]*"
ANSWER_COLUMNS = ["feed", "survey_id", "id", "question_id", "answer", "ticket", "mscw_dttm"]


def filled(text: Column) -> Column:
    """``text``, or null when it is empty."""
    return F.when(text != "", text)


def feedback_by_ticket(ratings: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per ticket of either target: its ratings and responses, with agents and owners.

    A ticket ends at its first underscore.  Rows are reduced to one per response
    before they meet by ticket, so stored repeats change nothing and a busy ticket stays small.
    """
    rated = ratings.withColumns({"ticket": filled(F.substring_index("ticket_id", "_", 1)),
                                 "agent": filled(F.substring_index("agent_name", "_", 1))})
    rated = rated.where("ticket is not null").groupBy("ticket", "survey_id", "id", "agent").agg(
        F.bool_or(F.col("survey").isNotNull()).alias("rated"), F.max("mscw_dttm").alias("last_rated"),
        F.bool_or(F.coalesce(F.col("survey") == NEGATIVE_ANSWER, F.lit(False))).alias("bad"))
    agents = rated.groupBy("ticket").agg(F.array_sort(F.collect_set("agent")).alias("agents"))
    counts = (rated.groupBy("ticket", "survey_id", "id").agg(
                  F.bool_or("rated").alias("rated"), F.bool_or("bad").alias("bad"), F.max("last_rated").alias("last_rated"))
              .groupBy("ticket").agg(F.count_if("rated").alias("ratings"), F.count_if("bad").alias("negative"),
                                     F.max("last_rated").alias("last_rated")))
    answered = facts.withColumn("ticket", filled(F.substring_index("ticket_value", "_", 1))).where("ticket is not null")
    answered = answered.groupBy("ticket", "id").agg(
        F.collect_set("ownerid_value").alias("owners"), F.max("start_date").alias("last_started"))
    responses = answered.groupBy("ticket").agg(
        F.count("*").alias("responses"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("owners"),
        F.max("last_started").alias("last_started"))
    both = counts.join(agents, "ticket").join(responses, "ticket", "full")
    none = F.lit(0).cast("long")
    return both.select(
        "ticket", F.coalesce("ratings", none).alias("ratings"), F.coalesce("negative", none).alias("negative"),
        F.coalesce("agents", F.array().cast("array<string>")).alias("agents"), "last_rated",
        F.coalesce("responses", none).alias("responses"),
        F.coalesce("owners", F.array().cast("array<bigint>")).alias("owners"), "last_started")


def completed_responses(pages: DataFrame) -> DataFrame:
    """The newest copy of every completed numbered-feed response with an integer id."""
    recs = completed_records(pages).withColumn("id_key", id_key()).withColumn("id", to_bigint(F.col("id")))
    recs = recs.select("survey_id", "id_key", "id", "fetched_at", "fetch_id", "pos", "survey_data", "ticket", "record_time")
    return latest_copy(recs.where("id is not null"), ["survey_id", "id_key"])


def answers_of(survey_data: Column) -> Column:
    """Question id text to the question as JSON text; null unless ``survey_data`` is an object."""
    return F.from_json(survey_data, "map<string, string>")


def numbered_answers(pages: DataFrame) -> DataFrame:
    """One row per answered question of every completed numbered-feed response."""
    asked = completed_responses(pages).select("*", F.explode(answers_of(F.col("survey_data"))).alias("question", "member"))
    return asked.select(
        F.lit("numbered").alias("feed"), "survey_id", "id", to_bigint(F.col("question")).alias("question_id"),
        F.get_json_object("member", "$.answer").alias("answer"), "ticket",
        shift_hours(F.col("record_time"), MOSCOW_SHIFT_HOURS).alias("mscw_dttm")).where("answer is not null")


def offset_answers(pages: DataFrame) -> DataFrame:
    """One row per chosen option and per text answer of every offset-feed response."""
    latest = latest_responses(pages, ["survey_id", "start_date", "additional_params", "answer"]).where("id is not null")
    asked = latest.select("survey_id", "id", param_value(F.col("additional_params"), "ticket").alias("ticket"),
                          shift_hours(epoch_to_wall(F.col("start_date")), MOSCOW_FROM_UTC_HOURS).alias("mscw_dttm"),
                          F.explode("answer").alias("q"))
    given = F.col("q.question_answer.answer")
    chosen = F.transform(F.filter(given["options"], lambda o: is_chosen(o["answer_value"])), lambda o: o["option_name"])
    answers = F.concat(F.coalesce(chosen, F.array().cast("array<string>")), F.array(given["answer_text"]))
    return asked.select(F.lit("offset").alias("feed"), "survey_id", "id", F.col("q.question_id").alias("question_id"),
                        F.explode(answers).alias("answer"), "ticket", "mscw_dttm").where("answer is not null")


def words_of_complaints(spark: SparkSession, pages: DataFrame, staging: str, question: int = COMMENT_QUESTION) -> DataFrame:
    """Words in the comments of negative ratings, and how common they are there and in other comments.

    A response's comment is its answer to ``question``.  Only responses with a rating and
    a comment of at least one word count, each once per word.
    """
    answers = F.col("answers")
    said = completed_responses(pages).withColumn("answers", answers_of(F.col("survey_data"))).select(
        "survey_id", (F.get_json_object(answers[str(RATING_QUESTION)], "$.answer") == NEGATIVE_ANSWER).alias("bad"),
        F.array_distinct(F.regexp_extract_all(F.lower(F.get_json_object(answers[str(question)], "$.answer")),
                                              F.lit(WORD), F.lit(0))).alias("words"))
    # The pages are parsed once, for the words and for the totals.
    said = stage(spark, said.where("bad is not null and size(words) > 0"), staging)
    negative, other = F.count_if("bad"), F.count_if(~F.col("bad"))
    totals = said.groupBy("survey_id").agg(negative.alias("all_negative"), other.alias("all_other"))
    words = said.select("survey_id", "bad", F.explode("words").alias("word")).groupBy("survey_id", "word").agg(
        negative.alias("negative"), other.alias("other")).where("negative > 0")
    return words.join(totals, "survey_id").select(
        "survey_id", "word", "negative", "other", F.try_divide("negative", "all_negative").alias("negative_share"),
        F.try_divide("other", "all_other").alias("other_share"))


def ticket_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """All feedback on each ticket, from the rating and the answer-fact target."""
    landed = Landed(spark, folder)
    return feedback_by_ticket(landed.rating_loaded, landed.fact_loaded)


def answers_both_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write the answers of both feeds into one table; returns it."""
    landed = Landed(spark, folder)
    fields = ("id", "survey_id", "start_date", "additional_params", "answer")
    pages = spark.read.schema(page_schema(*fields)).parquet(landed.path("detail_pages"))
    table = ParquetTable(f"{new_run_dir(spark, 'answers_both_feeds')}/answers")
    table.replace(numbered_answers(landed.rating_pages).unionByName(offset_answers(pages)).select(*ANSWER_COLUMNS))
    return table.read(spark)


def complaint_words(spark: SparkSession, folder: str, question: int = COMMENT_QUESTION) -> DataFrame:
    """What unhappy respondents write about, per survey and word."""
    staging = f"{new_run_dir(spark, 'complaint_words')}/comments"
    return words_of_complaints(spark, Landed(spark, folder).rating_pages, staging, question)
