"""Flatten landed records of either feed into dot-named columns, inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.flatten import flatten, infer_json, promote_objects
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import record_texts
from feedloom.sources.offset_feed import responses
from feedloom.sources.tables import Landed


def flatten_numbered(spark: SparkSession, pages: DataFrame, staging: str) -> DataFrame:
    """Numbered-feed records: schema inferred from every record's JSON, then flattened."""
    parsed = infer_json(spark, record_texts(pages), f"{staging}/records")
    return flatten(promote_objects(spark, parsed, f"{staging}/objects"))


def flatten_offset(pages: DataFrame) -> DataFrame:
    """Offset-feed responses (typed on landing) flattened; parameter and answer lists stay whole."""
    return flatten(responses(pages).drop("fetch_id", "run_id", "page_survey_id",
                                         "request_offset", "fetched_at", "pos"))


def flatten_inferred(spark: SparkSession, folder: str, feed: str = "numbered") -> DataFrame:
    """Flatten the landed records of ``feed`` (``numbered`` or ``offset``) in ``folder``."""
    landed = Landed(spark, folder)
    if feed == "offset":
        return flatten_offset(landed.detail_pages)
    staging = new_run_dir(spark, "flatten_inferred")
    return flatten_numbered(spark, landed.rating_pages, staging)


def flatten_offset_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed offset-feed response, a column for each field; page and position tell occurrences apart."""
    return flatten(responses(Landed(spark, folder).detail_pages).drop(
        "run_id", "page_survey_id", "request_offset", "fetched_at"))
