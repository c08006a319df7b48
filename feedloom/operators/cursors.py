"""Cursors: where each survey's next incremental load starts.

A load resumes from its own target, not from separate state: the latest time
already loaded for a survey is the lower bound of the next fetch.  Cursors
are small aggregates (one row per survey); joining them back to the records
is left to the optimizer, which broadcasts them when their measured size is
under the broadcast threshold and otherwise uses a shuffled join with skew
splitting for a hot survey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import MOSCOW_SHIFT_HOURS, cursor_text, epoch_to_wall, shift_hours


def rating_cursors(loaded: DataFrame, shift_hours_: int = MOSCOW_SHIFT_HOURS) -> DataFrame:
    """Per survey of the rating target: ``max_mscw`` and ``cursor`` in the feed's clock."""
    return (loaded.groupBy("survey_id")
            .agg(F.max("mscw_dttm").alias("max_mscw"))
            .withColumn("cursor", shift_hours(F.col("max_mscw"), -shift_hours_)))


def rating_cursor_report(loaded: DataFrame) -> DataFrame:
    """Per survey: latest loaded time, cursor, and the cursor as the feed's filter text."""
    return (rating_cursors(loaded)
            .select("survey_id", "max_mscw", "cursor",
                    cursor_text(F.col("cursor"), "+").alias("cursor_text")))


def fact_cursors(facts: DataFrame) -> DataFrame:
    """Per survey of the answer-fact target: greatest ``start_date`` (epoch seconds)."""
    return facts.groupBy("survey_id").agg(F.max("start_date").alias("cursor"))


def epoch_cursor_report(facts: DataFrame) -> DataFrame:
    """Per survey: latest start, as UTC wall time and as the feed's date filter."""
    c = fact_cursors(facts).withColumnRenamed("cursor", "max_start")
    wall = epoch_to_wall(F.col("max_start"))
    return c.select("survey_id", "max_start", wall.alias("cursor"),
                    cursor_text(wall, " ").alias("cursor_text"))


def since(ts: Column, cursor: Column, strict: bool = False) -> Column:
    """Keep-test of a record time against a cursor; null cursor keeps everything."""
    passed = (ts > cursor) if strict else (ts >= cursor)
    return cursor.isNull() | F.coalesce(passed, F.lit(False))
