"""Offset-feed views: scans, explodes, latest copies, parameters, times and ranks.

Each ``*_job(spark, folder)`` function reads the landed ``detail_pages`` of a
folder and returns one view; the DataFrame-level functions they call live in
:mod:`feedloom.sources.offset_feed` and :mod:`feedloom.operators.params`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.flags import is_chosen
from feedloom.functions.times import epoch_to_wall, time_of_day
from feedloom.operators import params as P
from feedloom.operators.cursors import epoch_cursor_report
from feedloom.operators.numbering import number_rows
from feedloom.operators.paging import walk_runs
from feedloom.session import new_run_dir
from feedloom.sources import offset_feed as O
from feedloom.sources.tables import Landed


def _pages(spark: SparkSession, folder: str, *fields: str | T.StructField) -> DataFrame:
    """Landed offset-feed pages; with ``fields``, only these of each response are read."""
    landed = Landed(spark, folder)
    if not fields:
        return landed.detail_pages
    return spark.read.schema(O.page_schema(*fields)).parquet(landed.path("detail_pages"))


def scan_offset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response on every landed page, with offsets and array sizes."""
    return O.scan_offset_pages(_pages(spark, folder, *O.HEADER_FIELDS, O.PARAM_NAMES, O.QUESTION_IDS))


def explode_questions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per question of every response occurrence."""
    return O.explode_questions(_pages(spark, folder, "id", "answer"))


def explode_options(spark: SparkSession, folder: str) -> DataFrame:
    """One row per option of every question with an options list."""
    return O.explode_options(_pages(spark, folder, "id", "answer"))


def explode_params(spark: SparkSession, folder: str) -> DataFrame:
    """One row per additional parameter of every response occurrence."""
    return O.explode_params(_pages(spark, folder, "id", "additional_params"))


def detail_latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current copy of every response id, with how many copies were fetched."""
    return O.detail_latest_responses(_pages(spark, folder, *O.HEADER_FIELDS, O.QUESTION_IDS))


def selected_options(resps: DataFrame) -> DataFrame:
    """Options respondents chose, per response and question, in the latest copies."""
    qs = resps.select(F.col("id").alias("answer_id"), F.explode("answer").alias("q"))
    picks = F.filter(F.col("q.question_answer.answer.options"),
                     lambda o: is_chosen(o["answer_value"]))
    return (qs.select("answer_id", F.col("q.question_id").alias("question_id"),
                      F.explode(picks).alias("o"))
            .select("answer_id", "question_id", F.col("o.option_name").alias("option_name")))


def selected_options_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen options of the latest copy of every response."""
    return selected_options(O.latest_responses(_pages(spark, folder, "id", "answer"), ["answer"]))


def params_first_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per response and lower-cased parameter name, the first non-null value."""
    return P.params_first_value(O.latest_responses(_pages(spark, folder, "id", "additional_params"), ["additional_params"]))


def params_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Owner id, ticket and utm_source parameters as columns, one row per response."""
    return P.params_pivot(O.latest_responses(_pages(spark, folder, "id", "additional_params"), ["additional_params"]))


def params_pivot_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Every parameter name found in the data as a ``<name>_value`` column."""
    return P.params_pivot_discovered(O.latest_responses(_pages(spark, folder, "id", "additional_params"), ["additional_params"]))


def response_times(resps: DataFrame) -> DataFrame:
    """Start and finish of each response as UTC wall times, start date and time of day."""
    start = epoch_to_wall(F.col("start_date"))
    return resps.select("id", "start_date", start.alias("start_ts"),
                        epoch_to_wall(F.col("finish_date")).alias("finish_ts"),
                        start.cast("date").alias("start_day"),
                        time_of_day(start).alias("start_time"))


def response_times_utc(spark: SparkSession, folder: str) -> DataFrame:
    """UTC wall times of the latest copy of every response."""
    return response_times(O.latest_responses(_pages(spark, folder, "id", "start_date", "finish_date"),
                                              ["start_date", "finish_date"]))


def responses_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each response within its survey, newest start first, as the feed lists them."""
    resps = O.latest_responses(_pages(spark, folder, "id", "survey_id", "start_date"),
                               ["survey_id", "start_date"]).select("id", "survey_id", "start_date")
    newest_first = [F.col("start_date").isNull(), -F.col("start_date"), -F.col("id")]
    staging = f"{new_run_dir(spark, 'responses_newest_first')}/numbering"
    ranked = number_rows(spark, resps, "survey_id", newest_first, F.lit(1), staging, out="rank")
    return ranked.select("id", "survey_id", "start_date", "rank")


def cursor_from_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey of the answer-fact target, the next fetch's start filter."""
    return epoch_cursor_report(Landed(spark, folder).fact_loaded)



def offset_page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per offset-feed run: where following its offsets from zero ends, and why."""
    staging = f"{new_run_dir(spark, 'offset_page_plan')}/walk"
    return walk_runs(spark, _pages(spark, folder, "id"), staging)
