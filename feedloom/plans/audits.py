"""Numbered-feed checks: envelopes, quarantine, paging, repeats, late rows and parsing.

These jobs answer the questions a team asks when a load looks wrong: which
fetches were unusable and why, which pages a run reported but never landed,
which responses several runs fetched, which records arrived behind their
run's cursor and are lost to it, which target rows are stored twice, and how
every ticket and submit time was read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import split_first, split_token, to_bigint
from feedloom.functions.times import MOSCOW_SHIFT_HOURS, parse_cursor_text, shift_hours, wall_time
from feedloom.operators.cursors import rating_cursor_report, rating_cursors, since
from feedloom.operators.latest import latest_copy
from feedloom.operators.conflicts import key_conflicts
from feedloom.plans.rating import QUARANTINE_SCHEMA, TARGET_SCHEMA, completed_records
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources import numbered_feed as N
from feedloom.sources.tables import Landed

# Page size the numbered feed serves at most, and the size its count probe asks for.
FETCH_PAGE_SIZE = 500
PROBE_PAGE_SIZE = 1000


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).rating_pages


def scan_numbered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every usable page, with its page and position."""
    return N.scan_numbered_pages(_pages(spark, folder))


def page_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope numbers and record count of every page fetch."""
    return N.page_envelopes(_pages(spark, folder))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable page fetches with the first reason that applies, from the table they are set aside in."""
    table = ParquetTable(f"{new_run_dir(spark, 'page_quarantine')}/page_quarantine", QUARANTINE_SCHEMA)
    table.append(N.page_quarantine(_pages(spark, folder)))
    return table.read(spark)


def latest_occurrences(pages: DataFrame) -> DataFrame:
    """One row per (survey_id, id) of any status: the kept copy, its copies and runs."""
    occ = N.records(pages).select("survey_id", "id", "run_id", "fetched_at", "fetch_id", "pos",
                                  "status", "date_submitted")
    return latest_copy(occ, ["survey_id", "id"],
                       extra=[F.count(F.lit(1)).alias("copies"),
                              F.count_distinct("run_id").alias("runs")])


def rating_latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current copy of every numbered-feed response, with fetch and run counts."""
    return latest_occurrences(_pages(spark, folder)).select(
        "survey_id", "id", "status", "date_submitted", "fetch_id", "copies", "runs")


def cursor_boundary_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that two or more runs fetched."""
    occ = N.records(_pages(spark, folder)).select("survey_id", "id", "run_id")
    return (occ.groupBy("survey_id", "id")
            .agg(F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("runs") >= 2))


def run_cursors(probes: DataFrame) -> DataFrame:
    """Per run, the cursor its probes sent (the greatest when they disagree)."""
    return (probes.groupBy("run_id")
            .agg(F.max(parse_cursor_text(F.col("date_from"))).alias("run_cursor"))
            .where(F.col("run_cursor").isNotNull()))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record occurrences whose submit time lies before the cursor their run sent."""
    landed = Landed(spark, folder)
    occ = (N.records(landed.rating_pages)
           .select("fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "survey_id", "id",
                   wall_time(F.col("date_submitted")).alias("record_time")))
    late = occ.join(run_cursors(landed.feed_probes), "run_id").where(
        F.col("record_time") < F.col("run_cursor"))
    seconds = F.timestamp_diff("SECOND", F.col("record_time"), F.col("run_cursor"))
    return late.select("fetch_id", "pos", "run_id", "survey_id", "id", "record_time",
                       "run_cursor", seconds.cast("bigint").alias("late_by_seconds"))


def rows_behind_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Completed responses never loaded whose time is below their survey's current cursor."""
    landed = Landed(spark, folder)
    loaded = landed.rating_loaded
    recs = completed_records(landed.rating_pages).select(
        "survey_id", "id", to_bigint(F.col("id")).alias("id_num"), "record_time")
    present = loaded.select("survey_id", F.col("id").alias("id_num"))
    fresh = recs.join(present, ["survey_id", "id_num"], "left_anti")
    earliest = fresh.groupBy("survey_id", "id").agg(F.min("record_time").alias("record_time"))
    cursors = rating_cursors(loaded).select("survey_id", "cursor").where(F.col("cursor").isNotNull())
    return (earliest.join(cursors, "survey_id")
            .where(F.col("record_time") < F.col("cursor"))
            .select("survey_id", "id", "record_time", "cursor"))


def target_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the rating target stored more than once, with their copy count."""
    cols = [f.name for f in TARGET_SCHEMA.fields]
    return (Landed(spark, folder).rating_loaded.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def target_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of the rating target stored with more than one version of their row."""
    values = [f.name for f in TARGET_SCHEMA.fields if f.name not in ("survey_id", "id")]
    return key_conflicts(Landed(spark, folder).rating_loaded, ["survey_id", "id"], values)


def ticket_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ticket split both ways: once at the first underscore, and into tokens."""
    tickets = (N.with_answers(N.records(_pages(spark, folder)))
               .select("ticket").where(F.col("ticket").isNotNull()).distinct())
    ticket_id, agent_name = split_first(F.col("ticket"))
    return tickets.select("ticket", ticket_id.alias("ticket_id"), agent_name.alias("agent_name"),
                          split_token(F.col("ticket"), 0).alias("ticket_number"),
                          split_token(F.col("ticket"), 1).alias("agent"))


def submitted_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct submit-time text split into pieces and read as a zone-less time."""
    texts = (N.records(_pages(spark, folder)).select("date_submitted")
             .where(F.col("date_submitted").isNotNull()).distinct())
    pieces = F.split(F.col("date_submitted"), " ", 3)
    local = wall_time(F.col("date_submitted"))
    return texts.select(
        "date_submitted",
        F.get(pieces, 0).alias("date_part"), F.get(pieces, 1).alias("time_part"),
        F.get(pieces, 2).alias("zone"),
        local.alias("local_time"),
        shift_hours(local, MOSCOW_SHIFT_HOURS).alias("mscw_dttm"),
        F.substring("date_submitted", 1, 10).alias("cursor_date"),
        F.substring("date_submitted", 12, 8).alias("cursor_time"))


def records_since_cursor(pages: DataFrame, cursor: dt.datetime, strict: bool = False) -> DataFrame:
    """Completed records at or after ``cursor`` (after it when ``strict``), repeats kept."""
    recs = N.records(pages).where(F.col("status") == "Complete").withColumn(
        "record_time", wall_time(F.col("date_submitted")))
    bound = F.lit(cursor.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    keep = (F.col("record_time") > bound) if strict else (F.col("record_time") >= bound)
    return recs.where(keep).select("fetch_id", F.col("pos").cast("int").alias("pos"), "survey_id",
                                   "id", "status", "date_submitted", "record_time")


def records_since_cursor_job(spark: SparkSession, folder: str,
                             cursor: dt.datetime = dt.datetime(2025, 7, 1),
                             strict: bool = False) -> DataFrame:
    """Completed records of ``folder`` at or after ``cursor``, as the feed's filter returns them."""
    return records_since_cursor(_pages(spark, folder), cursor, strict)


def records_since_cursor_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Completed records strictly after 2025-07-01 00:00:00: the count probe's form of the filter.

    A record stamped exactly at the cursor is returned by the fetch's filter
    but not by this one; the difference between the two is the boundary set
    a run re-fetches from its previous run.
    """
    return records_since_cursor_job(spark, folder, strict=True)


def cursor_from_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey of the rating target, the next fetch's time filter."""
    return rating_cursor_report(Landed(spark, folder).rating_loaded)


def run_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the probe's count against the completed records the run landed after its cursor."""
    landed = Landed(spark, folder)
    probes = landed.feed_probes.where(F.col("http_status") == 200)
    probe = latest_copy(probes.select("run_id", "survey_id", "probed_at", "probe_id", "date_from",
                                      "total_count"),
                        ["run_id"],
                        order=F.struct(F.col("probed_at").alias("a"), F.col("probe_id").alias("b")))
    probe = probe.withColumn("cursor", parse_cursor_text(F.col("date_from")))
    recs = completed_records(landed.rating_pages).select("run_id", "id", "record_time")
    joined = recs.join(probe.select("run_id", "cursor"), "run_id")
    counted = (joined.where(since(F.col("record_time"), F.col("cursor"), strict=True))
               .groupBy("run_id").agg(F.count_distinct("id").alias("received")))
    out = probe.join(counted, "run_id", "left").withColumn(
        "received", F.coalesce(F.col("received"), F.lit(0).cast("bigint")))
    return out.select("run_id", "survey_id", "total_count", "received",
                      (F.col("received") - F.col("total_count")).alias("diff"))


def page_manifest(probes: DataFrame, page_size: int = FETCH_PAGE_SIZE) -> DataFrame:
    """Pages to fetch per successful probe with records, at ``page_size`` per page."""
    ok = probes.where((F.col("http_status") == 200) & (F.col("total_count") > 0))
    last = F.ceil(F.col("total_count") / F.lit(page_size)).cast("int")
    return ok.select("probe_id", "run_id", "survey_id",
                     F.explode(F.sequence(F.lit(1), last)).alias("page"))


def page_manifest_job(spark: SparkSession, folder: str, page_size: int = FETCH_PAGE_SIZE) -> DataFrame:
    """The fetch list for every probe of ``folder``."""
    return page_manifest(Landed(spark, folder).feed_probes, page_size)


def probe_page_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Probes whose page count, taken at 1000 per page, misses pages at 500 per page."""
    probes = Landed(spark, folder).feed_probes.where(
        (F.col("http_status") == 200) & F.col("total_count").isNotNull())
    needed = F.ceil(F.col("total_count") / F.lit(FETCH_PAGE_SIZE)).cast("bigint")
    reported = F.coalesce(F.col("total_pages"), F.lit(0).cast("bigint"))
    return (probes.select("probe_id", "run_id", "survey_id", "total_count", "total_pages",
                          needed.alias("pages_needed"),
                          (needed - reported).alias("pages_missed"))
            .where(F.col("pages_missed") > 0))


def pages_not_landed(usable: DataFrame) -> DataFrame:
    """Per run of ``usable`` page fetches: pages up to the greatest reported total that none of them is."""
    runs = usable.groupBy("run_id").agg(F.max("survey_id").alias("survey_id"),
                                        F.max("total_pages").alias("last_page"))
    expected = runs.where(F.col("last_page") >= 1).select(
        "run_id", "survey_id",
        F.explode(F.sequence(F.lit(1), F.col("last_page").cast("int"))).alias("page"))
    landed = usable.select("run_id", "page").distinct()
    return expected.join(landed, ["run_id", "page"], "left_anti").select("run_id", "survey_id", "page")


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages a run reported (by its usable pages' totals) but never landed in usable form."""
    pages = N.page_envelopes(_pages(spark, folder), "run_id", "survey_id", "page").where("parsed")
    usable = pages.select("run_id", "survey_id", "page", "total_pages")
    return pages_not_landed(stage(spark, usable, f"{new_run_dir(spark, 'missing_pages')}/usable"))
