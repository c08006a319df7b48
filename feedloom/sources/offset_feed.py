"""Pages of the offset feed, landed as typed nested rows.

A page fetch is a row ``(fetch_id, run_id, survey_id, request_offset,
date_from, fetched_at, answer_count, answers)``; ``answers`` is the page's
array of responses, newest first.  Each response carries its header fields,
an array of ``additional_params`` (name/value pairs) and an ``answer`` array
of questions, each with an optional text answer and an optional options list
whose ``answer_value`` is the option's JSON flag token as text.

Everything here is a generator over arrays (``posexplode``) or a
higher-order function on them; nothing shuffles except choosing the latest
copy of a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.latest import latest_copy

HEADER_FIELDS = ["id", "survey_id", "start_date", "finish_date", "status"]

# Page rows as landed; streaming readers need the schema declared.
_OPTION = T.StructType([T.StructField("option_name", T.StringType()),
                        T.StructField("answer_value", T.StringType())])
_QUESTION = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question_name", T.StringType()),
    T.StructField("question_answer", T.StructType([
        T.StructField("answer", T.StructType([
            T.StructField("answer_text", T.StringType()),
            T.StructField("options", T.ArrayType(_OPTION)),
        ])),
    ])),
])
_RESPONSE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("finish_date", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("additional_params", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("answer", T.ArrayType(_QUESTION)),
])
RAW_DETAIL_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("answer_count", T.LongType()),
    T.StructField("answers", T.ArrayType(_RESPONSE)),
])

# Lists of which only the length or the names matter, read without the rest.
PARAM_NAMES = T.StructField("additional_params", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))
QUESTION_IDS = T.StructField("answer", T.ArrayType(T.StructType([T.StructField("question_id", T.LongType())])))


def page_schema(*fields: str | T.StructField) -> T.StructType:
    """Page schema whose responses have only ``fields``.

    Exploding whole responses would make the scan read every nested field; a
    scan with this schema reads only these.
    """
    response = T.StructType([_RESPONSE[f] if isinstance(f, str) else f for f in fields])
    return T.StructType([T.StructField("answers", T.ArrayType(response)) if f.name == "answers" else f
                         for f in RAW_DETAIL_SCHEMA.fields])


def _size_or_null(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def responses(pages: DataFrame) -> DataFrame:
    """One row per response occurrence: page keys, ``pos`` and the response's fields."""
    return (pages.select("fetch_id", "run_id", F.col("survey_id").alias("page_survey_id"),
                         "request_offset", "fetched_at",
                         F.posexplode("answers").alias("pos", "r"))
            .select("fetch_id", "run_id", "page_survey_id", "request_offset", "fetched_at",
                    F.col("pos").cast("int").alias("pos"), "r.*"))


def scan_offset_pages(pages: DataFrame) -> DataFrame:
    """One row per response with its page offset, position, header fields and array sizes."""
    return responses(pages).select(
        "fetch_id", "pos", "run_id", "request_offset", *HEADER_FIELDS,
        _size_or_null(F.col("additional_params")).alias("n_params"),
        _size_or_null(F.col("answer")).alias("n_questions"))


def latest_responses(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One copy per response id: latest fetched_at, then greatest fetch_id, then first position.

    ``columns`` limits the carried fields to those a caller needs, so the
    shuffle moves only them.
    """
    occ = responses(pages)
    if columns is not None:
        occ = occ.select("id", "fetched_at", "fetch_id", "pos",
                         *[c for c in columns if c not in ("id", "fetched_at", "fetch_id", "pos")])
    return latest_copy(occ, ["id"])


def detail_latest_responses(pages: DataFrame) -> DataFrame:
    """The kept copy of every response id, with the number of copies fetched."""
    occ = responses(pages).select("fetched_at", "fetch_id", "pos", *HEADER_FIELDS,
                                  _size_or_null(F.col("answer")).alias("n_questions"))
    return latest_copy(occ, ["id"], extra=[F.count(F.lit(1)).alias("copies")]).select(
        *HEADER_FIELDS, "fetch_id", "n_questions", "copies")


def explode_questions(pages: DataFrame) -> DataFrame:
    """One row per question of every response occurrence."""
    qs = responses(pages).select("fetch_id", "pos", F.col("id").alias("answer_id"),
                                 F.posexplode("answer").alias("q_pos", "q"))
    ans = F.col("q.question_answer.answer")
    return qs.select("fetch_id", "pos", F.col("q_pos").cast("int").alias("q_pos"), "answer_id",
                     F.col("q.question_id").alias("question_id"),
                     F.col("q.question_name").alias("question_name"),
                     ans.getField("answer_text").alias("answer_text"),
                     ans.getField("options").isNotNull().alias("has_options"))


def explode_options(pages: DataFrame) -> DataFrame:
    """One row per option of every question that has an options list."""
    qs = responses(pages).select("fetch_id", "pos", F.col("id").alias("answer_id"),
                                 F.posexplode("answer").alias("q_pos", "q"))
    os_ = qs.select("fetch_id", "pos", "q_pos", "answer_id",
                    F.col("q.question_id").alias("question_id"),
                    F.posexplode("q.question_answer.answer.options").alias("o_pos", "o"))
    return os_.select("fetch_id", "pos", F.col("q_pos").cast("int").alias("q_pos"),
                      F.col("o_pos").cast("int").alias("o_pos"), "answer_id", "question_id",
                      F.col("o.option_name").alias("option_name"),
                      F.col("o.answer_value").alias("answer_value"))


def explode_params(pages: DataFrame) -> DataFrame:
    """One row per additional parameter of every response occurrence."""
    ps = responses(pages).select("fetch_id", "pos", F.col("id").alias("answer_id"),
                                 F.posexplode("additional_params").alias("p_pos", "p"))
    return ps.select("fetch_id", "pos", F.col("p_pos").cast("int").alias("p_pos"), "answer_id",
                     F.col("p.name").alias("name"), F.col("p.value").alias("value"))
