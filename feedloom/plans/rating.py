"""Rating load: one row per new completed numbered-feed response.

The rating target holds, per response, its status, country, city, the answer
to the rating question (22), the ticket number and agent taken from the
ticket URL variable, and the submit time moved to Moscow time.  A load:

1. parses the landed page bodies with a declared schema and quarantines
   failed and unparseable fetches;
2. keeps records with status exactly ``Complete`` whose submit time is at or
   after the survey's cursor (latest loaded time moved back to the feed's
   clock; a survey without rows has none);
3. skips responses already in the target, keeps one copy of each remaining
   response (latest fetch, then greatest fetch id, then first position);
4. sets aside rows the target cannot take (non-integer id, text over 100
   characters) with the first rule they break, and appends the rest.

The inclusive cursor re-reads same-second ties instead of losing them; the
skip on loaded ids makes those re-reads harmless, so running a load twice
appends nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import first_breach, is_integer_text, longer_than, split_first, to_bigint
from feedloom.functions.times import MOSCOW_SHIFT_HOURS, shift_hours, wall_time
from feedloom.operators.cursors import rating_cursors, since
from feedloom.operators.latest import join_null_safe, latest_copy
from feedloom.plans.landing import NUMBERED, in_scope, landed_pages
from feedloom.session import new_run_dir
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.logged import LoggedTable
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources.numbered_feed import outcome_quarantine, page_outcomes, records, with_answers
from feedloom.sources.tables import Landed

# Layout of the rating target, in its column order.
TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("survey", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("mscw_dttm", T.TimestampNTZType()),
    T.StructField("survey_id", T.LongType()),
])

# Rows a load returns: the target's columns keyed by survey first.
LOAD_COLUMNS = ["survey_id", "id", "status", "country", "city", "survey",
                "ticket_id", "agent_name", "mscw_dttm"]

# Text columns of the target and their declared width.
TEXT_COLUMNS = ["status", "country", "city", "survey", "ticket_id", "agent_name"]
TEXT_WIDTH = 100
WIDTHS = {c: TEXT_WIDTH for c in TEXT_COLUMNS}

REJECT_SCHEMA = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("id_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

COMPLETE = "Complete"


def completed_records(pages: DataFrame) -> DataFrame:
    """Records with status exactly ``Complete``, with answers and ``record_time``."""
    recs = records(pages).where(F.col("status") == COMPLETE)
    return with_answers(recs).withColumn("record_time", wall_time(F.col("date_submitted")))


# Columns of a load's parsed pages: page keys, quarantine reason, and the
# record fields the candidates use.
OUTCOME_COLUMNS = ["fetch_id", "run_id", "survey_id", "page", "fetched_at", "http_status",
                   "reason", "pos", "id", "status", "country", "city", "ticket", "q22",
                   "record_time"]


def load_outcomes(pages: DataFrame) -> DataFrame:
    """Pages parsed once for a load: completed records, and one row per unusable page.

    Record rows have ``pos`` set; unusable pages have ``reason`` set (see
    :func:`~feedloom.sources.numbered_feed.page_outcomes`).  Records of other
    statuses are dropped here, before anything is staged.
    """
    out = page_outcomes(pages).select(
        "fetch_id", "run_id", "survey_id", "page", "fetched_at", "http_status", "reason",
        "pos", "rec.*")
    out = out.where(F.col("reason").isNotNull() | (F.col("status") == COMPLETE))
    out = with_answers(out).withColumn("record_time", wall_time(F.col("date_submitted")))
    return out.select(*OUTCOME_COLUMNS)


def outcome_completed(outcomes: DataFrame) -> DataFrame:
    """The completed-record rows of :func:`load_outcomes`."""
    return outcomes.where(F.col("pos").isNotNull())


def id_key():
    """What tells a survey's responses apart: the integer an id reads as, else its text."""
    return F.coalesce(to_bigint(F.col("id")).cast("string"), F.col("id"))


def rating_shape(recs: DataFrame, hours: int = MOSCOW_SHIFT_HOURS) -> DataFrame:
    """Add the target's derived columns to records carrying ``ticket`` and ``q22``."""
    ticket_id, agent_name = split_first(F.col("ticket"))
    return (recs
            .withColumn("id_num", to_bigint(F.col("id")))
            .withColumn("survey", F.col("q22"))
            .withColumn("ticket_id", ticket_id)
            .withColumn("agent_name", agent_name)
            .withColumn("mscw_dttm", shift_hours(F.col("record_time"), hours)))


def reject_reason(width: int = TEXT_WIDTH):
    """First rule a shaped row breaks: ``id`` when not integer, else the first over-wide column."""
    checks = [("id", ~is_integer_text(F.col("id")))]
    checks += [(c, longer_than(F.col(c), width)) for c in TEXT_COLUMNS]
    return first_breach(checks)


def rating_candidates(pages: DataFrame, loaded: DataFrame | None,
                      hours: int = MOSCOW_SHIFT_HOURS, dedupe: bool = True) -> DataFrame:
    """Responses a load considers, one per survey and id, with ``reason``.

    With ``loaded`` set, records before the survey's cursor and responses
    already in the target drop out; without it (a backfill) neither applies.
    ``dedupe=False`` gives the blind append instead: every completed record
    at or after the cursor, repeats and already-loaded responses included.
    """
    recs = completed_records(pages)
    if loaded is not None:
        recs = after_cursor(recs, rating_cursors(loaded, hours))
    return candidates_from(recs, loaded, hours, dedupe)


def after_cursor(recs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records at or after their survey's cursor; rows of unusable pages (``reason`` set) stay."""
    passed = since(F.col("record_time"), F.col("cursor"))
    if "reason" in recs.columns:
        passed = F.col("reason").isNotNull() | passed
    return recs.join(cursors.select("survey_id", "cursor"), "survey_id", "left").where(passed).drop("cursor")


def candidates_from(recs: DataFrame, loaded: DataFrame | None,
                    hours: int = MOSCOW_SHIFT_HOURS, dedupe: bool = True) -> DataFrame:
    """Completed records (cursor already applied) minus responses in ``loaded``, one copy each.

    Ids are compared as integers (``007`` is 7), and as text where they are none.
    With ``dedupe=False`` neither step applies: every record is a candidate.
    """
    recs = recs.withColumn("id_num", to_bigint(F.col("id"))).select(
        "survey_id", "id_num", "id", "fetched_at", "fetch_id", "pos", "status",
        "country", "city", "q22", "ticket", "record_time")
    if dedupe:
        if loaded is not None:
            present = loaded.select("survey_id", F.col("id").alias("id_num"))
            recs = recs.join(present, ["survey_id", "id_num"], "left_anti")
        recs = latest_copy(recs.withColumn("id_key", id_key()), ["survey_id", "id_key"])
    return rating_shape(recs, hours).withColumn("reason", reject_reason())


def accepted(candidates: DataFrame) -> DataFrame:
    """Candidates the target takes, in the load's column layout."""
    return (candidates.where(F.col("reason").isNull())
            .select("survey_id", F.col("id_num").alias("id"), *LOAD_COLUMNS[2:]))


def rejected(candidates: DataFrame) -> DataFrame:
    """Candidates set aside, with the first rule each breaks."""
    return (candidates.where(F.col("reason").isNotNull())
            .select("survey_id", F.col("id").alias("id_text"), "reason"))


def rating_reshape(pages: DataFrame, hours: int = MOSCOW_SHIFT_HOURS) -> DataFrame:
    """Every completed record reshaped into a target row; no cursor, no de-duplication."""
    shaped = rating_shape(completed_records(pages), hours)
    return shaped.select("fetch_id", F.col("pos").cast("int").alias("pos"),
                         F.col("id_num").alias("id"), *LOAD_COLUMNS[2:])


class RatingLoad:
    """One rating load against a target table, with its reject and quarantine tables.

    A ``LoggedTable`` target keeps the latest time of each survey, so the cursors cost no scan of it.
    """

    def __init__(self, spark: SparkSession, target: LoggedTable | ParquetTable, rejects: ParquetTable,
                 quarantine: ParquetTable, staging: str, hours: int = MOSCOW_SHIFT_HOURS,
                 dedupe: bool = True):
        self.spark = spark
        self.target = target
        self.rejects = rejects
        self.quarantine = quarantine
        self.staging = staging
        self.hours = hours
        self.dedupe = dedupe
        self._runs = 0

    def run(self, pages: DataFrame, incremental: bool = True, cursor: bool = True) -> DataFrame:
        """Load ``pages``; returns the appended rows (frozen, read from staging)."""
        return accepted(self.load(pages, incremental, cursor))

    def load(self, pages: DataFrame, incremental: bool = True, cursor: bool = True) -> DataFrame:
        """Load ``pages``; returns all candidates (frozen), those set aside with their ``reason``.

        Without ``cursor`` old records load too, and only ids in the target are
        skipped.

        The bodies are parsed once; the quarantine rows and the records after
        the cursor are staged, and everything else reads that copy.  The candidates are computed once
        against the target as it stands and staged before anything is
        appended, so the cursor and the skip list cannot see this load's own
        rows.
        """
        self._runs += 1
        loaded = self.target.read(self.spark) if incremental else None
        outcomes = load_outcomes(pages)
        if incremental and cursor:
            latest = self.target.latest_values() if isinstance(self.target, LoggedTable) else loaded
            outcomes = after_cursor(outcomes, rating_cursors(latest, self.hours))
        outcomes = stage(self.spark, outcomes, f"{self.staging}/pages-{self._runs}")
        self.quarantine.append(outcome_quarantine(outcomes))
        cands = stage(self.spark, candidates_from(outcome_completed(outcomes), loaded, self.hours, self.dedupe),
                      f"{self.staging}/candidates-{self._runs}")
        self.rejects.append(rejected(cands))
        rows = accepted(cands)
        if incremental:
            self.target.append(rows)
        else:
            self.target.replace(rows)
        return cands


def repair_ratings(pages: DataFrame, target: KeyedTable, rejects: ParquetTable, quarantine: ParquetTable,
                   staging: str) -> None:
    """Store every response of ``target`` once, as its newest landed copy says.

    Responses on ``pages`` that the target never got are added, also those whose time
    lies before their survey's cursor.  Responses on no usable page, or rejected
    there, keep their rows; equal ones become one, different ones all stay.
    ``target`` is keyed by survey and id.  A second repair writes nothing.
    """
    spark = target.spark
    outcomes = stage(spark, load_outcomes(pages), f"{staging}/pages")
    quarantine.append(outcome_quarantine(outcomes))
    cands = stage(spark, candidates_from(outcome_completed(outcomes), None), f"{staging}/candidates")
    rejects.append(rejected(cands))
    newest = accepted(cands)
    others = join_null_safe(target.read().distinct(), newest.select(*target.keys), target.keys, "left_anti")
    target.merge(stage(spark, newest.unionByName(others), f"{staging}/repaired"))


def _run_tables(spark: SparkSession, folder: str, name: str, with_base: bool = True):
    run = new_run_dir(spark, name)
    landed = Landed(spark, folder)
    base = [landed.path("rating_loaded")] if with_base else []
    target = ParquetTable(f"{run}/rating_target", TARGET_SCHEMA, base=base)
    load = RatingLoad(spark, target, ParquetTable(f"{run}/rating_rejects", REJECT_SCHEMA),
                      ParquetTable(f"{run}/page_quarantine", QUARANTINE_SCHEMA), f"{run}/staging")
    return landed, load


def rating_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed numbered-feed pages of ``folder`` into a copy-on-append rating target."""
    landed, load = _run_tables(spark, folder, "rating_load")
    return load.run(landed.rating_pages)


def rating_load_by_run_window(spark: SparkSession, folder: str, start: str = "2025-12-01T00:00:00Z",
                              end: str = "2026-01-01T00:00:00Z", surveys: tuple[int, ...] = (),
                              landing: str | None = None) -> DataFrame:
    """Re-apply a failed run: load pages fetched from ``start`` until before ``end``, of ``surveys`` or all.

    The cursor is left out, as later runs may have moved it past the failed one.
    With ``landing``, the folder that ``land_pages`` wrote, only the folders of those days and surveys are read.
    """
    landed, load = _run_tables(spark, folder, "rating_load_by_run_window")
    pages = landed_pages(spark, landing, NUMBERED) if landing else landed.rating_pages
    return load.run(in_scope(pages, surveys, start, end), cursor=False)


def rating_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the rating target from all landed pages, ignoring the existing target."""
    landed, load = _run_tables(spark, folder, "rating_backfill", with_base=False)
    return load.run(landed.rating_pages, incremental=False)


def rating_target_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the rating target from all landed pages; returns the whole target."""
    run, landed = new_run_dir(spark, "rating_target_repair"), Landed(spark, folder)
    target = KeyedTable(spark, f"{run}/rating_target", TARGET_SCHEMA, ["survey_id", "id"])
    target.replace(landed.rating_loaded)
    repair_ratings(landed.rating_pages, target, ParquetTable(f"{run}/rating_rejects", REJECT_SCHEMA),
                   ParquetTable(f"{run}/page_quarantine", QUARANTINE_SCHEMA), f"{run}/staging")
    return target.read()


def rating_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same pages twice; returns what the second run appends (always nothing)."""
    landed, load = _run_tables(spark, folder, "rating_load_rerun")
    load.target = LoggedTable(spark, load.target.path, TARGET_SCHEMA, load.target.base, latest=("survey_id", "mscw_dttm"))
    load.run(landed.rating_pages)
    return load.run(landed.rating_pages)


def rating_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load and return the reject table it wrote."""
    landed, load = _run_tables(spark, folder, "rating_rejects")
    load.run(landed.rating_pages)
    return load.rejects.read(spark)


def rating_target_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load and return the whole target afterwards: old rows plus appended rows."""
    landed, load = _run_tables(spark, folder, "rating_target_after_load")
    load.run(landed.rating_pages)
    return load.target.read(spark)


def rating_reshape_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every completed record of the landed pages in the target's row shape."""
    return rating_reshape(Landed(spark, folder).rating_pages)
