"""Pages of the numbered feed, landed with their JSON bodies as text.

A page fetch is a row ``(fetch_id, run_id, survey_id, page, fetched_at,
http_status, body)``.  A usable page has status 200 and a body that parses as
a JSON object holding a ``data`` array of response records.  Bodies are
parsed once, with a declared schema, by ``from_json``:

* envelope numbers are read as text and checked, so a stray string cannot null
  the whole envelope;
* ``url_variables`` and ``survey_data`` are kept as raw JSON text, because the
  service sends an empty list ``[]`` in place of an empty object, and are read
  by key afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import to_bigint

RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_submitted", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("url_variables", T.StringType()),
    T.StructField("survey_data", T.StringType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("total_count", T.StringType()),
    T.StructField("total_pages", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
])

# The same with records as JSON text, where only their number matters.
ENVELOPE_SCHEMA = T.StructType([*PAGE_SCHEMA.fields[:3], T.StructField("data", T.ArrayType(T.StringType()))])

# Raw page rows as landed; used by streaming readers, which need a schema.
RAW_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("results_per_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Answers to these questions are carried by the rating load and the report.
QUESTIONS = ("22", "28", "30", "31")

# Each answer stays JSON text, so one that is no object cannot null the others.
_ANSWERS = "MAP<STRING, STRING>"

# Bodies parsed only as far as the record list; each record kept as its JSON text.
RAW_RECORDS_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])


def parse_body(body: Column, schema: T.StructType) -> Column:
    """The body as ``schema``, or null unless it is exactly one JSON object.

    It is read as the only element of an array: on its own, text after the
    closing brace would go unnoticed.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema))
    return F.get(F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0))


def page_records(body: Column) -> Column:
    """The records of a page, or null if it has no ``data`` array.

    An element that is no object gives a record of nulls.  It also fails the
    parse of the whole array, which is then read again record by record.
    """
    singly = F.transform(parse_body(body, RAW_RECORDS_SCHEMA).getField("data"),
                         lambda r: F.from_json(r, RECORD_SCHEMA))
    return F.coalesce(parse_body(body, PAGE_SCHEMA).getField("data"), singly)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``env`` (the parsed envelope) and ``usable`` to page rows.

    Bodies of failed fetches are not parsed at all.
    """
    env = F.when(F.col("http_status") == 200, parse_body(F.col("body"), ENVELOPE_SCHEMA))
    return (pages.withColumn("env", env)
            .withColumn("usable", F.coalesce(F.col("env.data").isNotNull(), F.lit(False))))


def page_envelopes(pages: DataFrame, *keys: str) -> DataFrame:
    """One row per page fetch with its envelope numbers and record count, and further page ``keys``."""
    p = parse_pages(pages)
    used = F.col("usable")
    return p.select(
        "fetch_id", *keys,
        used.alias("parsed"),
        F.when(used, to_bigint(F.col("env.total_count"))).alias("total_count"),
        F.when(used, to_bigint(F.col("env.total_pages"))).alias("total_pages"),
        F.when(used, to_bigint(F.col("env.page"))).alias("page_reported"),
        F.when(used, F.size("env.data").cast("bigint")).alias("records"),
    )


def quarantine_reason(http_status: Column, body: Column, usable: Column) -> Column:
    """Why a page fetch cannot be used (``http``, ``empty``, ``malformed``), or null."""
    return (F.when(http_status != 200, F.lit("http"))
            .when(body.isNull() | (body == ""), F.lit("empty"))
            .when(~usable, F.lit("malformed")))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Page fetches that cannot be used, each with the first reason that applies."""
    p = parse_pages(pages)
    reason = quarantine_reason(F.col("http_status"), F.col("body"), F.col("usable"))
    return (p.select("fetch_id", "run_id", "survey_id", "page", "http_status",
                     reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Every page fetch parsed once: its records, or why it cannot be used.

    A usable page gives one row per record (page keys, ``pos`` and the record
    fields, ``reason`` null).  A page that cannot be used gives one row with
    ``pos`` null and its quarantine ``reason``; a usable page without records
    gives one row with both null.  Jobs that need both the records and the
    quarantine stage this table instead of parsing the bodies twice.
    """
    parsed = pages.select(
        "fetch_id", "run_id", "survey_id", "page", "fetched_at", "http_status",
        (F.col("body").isNull() | (F.col("body") == "")).alias("_empty"),
        F.when(F.col("http_status") == 200,
               page_records(F.col("body"))).alias("_data"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(F.col("_data").isNull(), F.lit("malformed")))
    return parsed.select(
        "fetch_id", "run_id", "survey_id", "page", "fetched_at", "http_status",
        reason.alias("reason"), F.posexplode_outer("_data").alias("pos", "rec"))


def outcome_records(outcomes: DataFrame) -> DataFrame:
    """The record rows of :func:`page_outcomes`, with the record fields as columns."""
    return (outcomes.where(F.col("pos").isNotNull())
            .select("fetch_id", "run_id", "survey_id", "page", "fetched_at", "pos", "rec.*"))


def outcome_quarantine(outcomes: DataFrame) -> DataFrame:
    """The unusable pages of :func:`page_outcomes`, as :func:`page_quarantine` reports them."""
    return (outcomes.where(F.col("reason").isNotNull())
            .select("fetch_id", "run_id", "survey_id", "page", "http_status", "reason"))


def records(pages: DataFrame) -> DataFrame:
    """One row per record of every usable page: page keys, ``pos`` and record fields.

    Repeats across pages are kept.  ``url_variables`` and ``survey_data`` stay
    raw JSON text; see :func:`with_answers`.
    """
    # The outer form keeps the optimizer from copying the parse into an
    # inferred "non-empty array" filter, which would parse every body twice.
    # Pages that are not usable have a null array and leave one null row,
    # dropped right after.
    data = F.when(F.col("http_status") == 200,
                  page_records(F.col("body")))
    return (pages.select("fetch_id", "run_id", "survey_id", "page", "fetched_at",
                         F.posexplode_outer(data).alias("pos", "rec"))
            .where(F.col("pos").isNotNull())
            .select("fetch_id", "run_id", "survey_id", "page", "fetched_at", "pos",
                    "rec.*"))


def with_answers(recs: DataFrame) -> DataFrame:
    """Add ``ticket`` and answers ``q22``, ``q28``, ``q30``, ``q31``.

    ``ticket`` is ``url_variables.ticket.value`` and is null unless
    ``url_variables`` is an object; answers are null when absent.
    """
    answers = F.from_json("survey_data", _ANSWERS)
    out = recs.withColumn("ticket", F.get_json_object("url_variables", "$.ticket.value"))
    out = out.withColumn("_answers", answers)
    for q in QUESTIONS:
        out = out.withColumn(
            f"q{q}", F.get_json_object(F.col("_answers").getItem(q), "$.answer"))
    return out.drop("_answers")


def scan_numbered_pages(pages: DataFrame) -> DataFrame:
    """One row per record with its page, position and top-level text fields."""
    return records(pages).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "survey_id", "page",
        "id", "status", "date_submitted", "country", "city")


def record_texts(pages: DataFrame) -> DataFrame:
    """JSON text of every record of every usable page (repeats kept)."""
    data = F.when(F.col("http_status") == 200,
                  parse_body(F.col("body"), RAW_RECORDS_SCHEMA)).getField("data")
    return pages.select(F.explode(data).alias("value")).where(F.col("value").isNotNull())
