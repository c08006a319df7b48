"""Negative-rating report: completed responses rated exactly «Плохо», appended to sheets.

Each report sheet belongs to one survey.  Row 1 is a title, row 2 blank, row
3 the headers, and data rows follow from row 4 with cells A-J: response id,
submit time, country, ticket number, agent, answers 22, 28, 31 and 30 (in
that order), and the load date.  An append:

1. reads each sheet's cursor from the submit time in its last row (the row
   with the greatest number and a non-empty cell B -- not necessarily the
   newest) and the next free row;
2. keeps completed records of the sheet's survey rated exactly «Плохо», at or
   after the cursor, whose id is not on the sheet yet, one copy per id;
3. numbers them below the existing rows in order of submit time, then id,
   and appends them without a header.

Ticket number and agent are tokens 0 and 1 of the ticket split at every
underscore (unlike the rating load, which splits once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import first_breach, is_integer_text, split_token, to_bigint
from feedloom.functions.times import WALL_TIME_TEXT, wall_time
from feedloom.operators.cursors import since
from feedloom.operators.latest import latest_copy
from feedloom.operators.numbering import number_rows
from feedloom.session import new_run_dir
from feedloom.sinks.commits import ATTEMPTS, CommitConflict
from feedloom.sinks.logged import LoggedTable
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources.numbered_feed import records, with_answers
from feedloom.sources.tables import Landed

# The rating that puts a response on the report, matched exactly.
NEGATIVE_ANSWER = "Плохо"

DEFAULT_LOAD_DATE = dt.date(2026, 1, 15)

# First data row of a sheet, below title, blank row and headers.
FIRST_DATA_ROW = 4

CELLS = [f"col_{c}" for c in "abcdefghij"]

# Report row values, in cell order A-J.
ROW_COLUMNS = ["id", "date_submitted", "country", "ticket_number", "agent",
               "q22", "q28", "q31", "q30", "load_date"]

SHEET_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("survey_id", T.LongType()),
     T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CELLS])


def negative_records(pages: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Completed records rated exactly «Плохо», with the report's values; repeats kept."""
    recs = with_answers(records(pages))
    recs = recs.where((F.col("status") == "Complete") & (F.col("q22") == NEGATIVE_ANSWER))
    return (recs
            .withColumn("ticket_number", split_token(F.col("ticket"), 0))
            .withColumn("agent", split_token(F.col("ticket"), 1))
            .withColumn("load_date", F.lit(load_date))
            .withColumn("record_time", wall_time(F.col("date_submitted")))
            .withColumn("id_num", to_bigint(F.col("id"))))


def negative_reshape(pages: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every negative completed record as a report row; no cursor, repeats kept."""
    return negative_records(pages, load_date).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), *ROW_COLUMNS)


def _sheet_time(value: Column) -> Column:
    """Cursor time of a cell: characters 1-10 as date and 12-19 as time."""
    text = F.concat(F.substring(value, 1, 10), F.lit(" "), F.substring(value, 12, 8))
    return F.when(text.rlike(WALL_TIME_TEXT), text.try_cast("timestamp_ntz"))


def sheet_cursors(sheets: DataFrame) -> DataFrame:
    """Per sheet: last row, its cell B, cursor time and text, next row, and whether it is newest."""
    filled = F.col("col_b").isNotNull() & (F.col("col_b") != "")
    per = sheets.groupBy("report_id").agg(
        F.first("survey_id", ignorenulls=True).alias("survey_id"),
        F.max(F.when(filled, F.col("row_no"))).alias("last_row"),
        F.max_by(F.col("col_b"), F.when(filled, F.col("row_no"))).alias("last_value"),
        F.max(wall_time(F.col("col_b"))).alias("_newest"))
    cursor = _sheet_time(F.col("last_value"))
    text = F.concat(F.substring("last_value", 1, 10), F.lit("+"),
                    F.substring("last_value", 12, 8))
    return per.select(
        "report_id", "survey_id", "last_row", "last_value",
        cursor.alias("cursor"),
        F.when(cursor.isNotNull(), text).alias("cursor_text"),
        F.coalesce(F.col("last_row") + 1, F.lit(1).cast("bigint")).alias("next_row"),
        F.when(cursor.isNotNull(),
               F.coalesce(~(F.col("_newest") > cursor), F.lit(True))).alias("last_is_newest"))


def cursor_from_report(sheets: DataFrame) -> DataFrame:
    """The cursor table a report append reads, one row per sheet."""
    return sheet_cursors(sheets).select(
        "report_id", "last_row", "last_value", "cursor_text", "next_row", "last_is_newest")


def report_order() -> list[Column]:
    # Submit time, then id as a number; unknown values last.
    return [F.col("record_time").isNull(), F.col("record_time"),
            F.col("id_num").isNull(), F.col("id_num"), F.col("id")]


def report_candidates(pages: DataFrame, sheets: DataFrame,
                      load_date: dt.date = DEFAULT_LOAD_DATE, dedupe: bool = True) -> DataFrame:
    """New report rows, one per sheet and id, with ``next_row`` of the sheet (not yet numbered).

    ``dedupe=False`` gives the blind append: every negative record at or
    after the cursor, ids already on the sheet and repeats included.
    """
    cursors = sheet_cursors(sheets).select("report_id", "survey_id", "cursor", "next_row")
    recs = negative_records(pages, load_date).select(
        "survey_id", "fetched_at", "fetch_id", "pos", "record_time", "id_num", *ROW_COLUMNS)
    joined = (recs.join(cursors, "survey_id")
              .where(since(F.col("record_time"), F.col("cursor"))))
    if not dedupe:
        return joined.drop("cursor", "survey_id")
    on_sheet = (sheets.where(F.col("col_a").isNotNull())
                .select("report_id", F.col("col_a").alias("id")))
    fresh = joined.join(on_sheet, ["report_id", "id"], "left_anti")
    return latest_copy(fresh.drop("cursor", "survey_id"), ["report_id", "id"])


def report_rows(spark: SparkSession, pages: DataFrame, sheets: DataFrame, staging: str,
                load_date: dt.date = DEFAULT_LOAD_DATE, dedupe: bool = True) -> DataFrame:
    """New report rows numbered below each sheet's last row (``report_id, row_no`` first)."""
    cands = report_candidates(pages, sheets, load_date, dedupe)
    # Repeats of one id tie on the report order; fetch and position break the tie.
    order = report_order() if dedupe else [*report_order(), F.col("fetch_id"), F.col("pos")]
    numbered = number_rows(spark, cands, "report_id", order, F.col("next_row"), staging)
    return numbered.select("report_id", "row_no", *ROW_COLUMNS)


def report_backfill_rows(spark: SparkSession, pages: DataFrame, staging: str,
                         load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """One sheet per survey rebuilt from all pages: data rows from row 4."""
    recs = negative_records(pages, load_date).select(
        "survey_id", "fetched_at", "fetch_id", "pos", "record_time", "id_num", *ROW_COLUMNS)
    one = latest_copy(recs, ["survey_id", "id"])
    numbered = number_rows(spark, one, "survey_id", report_order(),
                           F.lit(FIRST_DATA_ROW).cast("bigint"), staging)
    return numbered.select("survey_id", "row_no", *ROW_COLUMNS)


def as_sheet_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Report rows as sheet cells A-J (the load date as ``yyyy-MM-dd``)."""
    survey = sheets.groupBy("report_id").agg(F.first("survey_id", ignorenulls=True).alias("survey_id"))
    cells = [F.col(c).cast("string").alias(cell) for c, cell in zip(ROW_COLUMNS, CELLS)]
    return rows.join(survey, "report_id").select("report_id", "survey_id", "row_no", *cells)


def header_rows(surveys: DataFrame) -> DataFrame:
    """Title, blank row and header row of a sheet per ``survey_id``."""
    blank = [F.lit(None).cast("string").alias(c) for c in CELLS]
    title = [F.concat(F.lit("Negative ratings, survey "), F.col("survey_id").cast("string"))
             .alias(CELLS[0]), *blank[1:]]
    heads = [F.lit(h).alias(c) for h, c in zip(ROW_COLUMNS, CELLS)]
    rows = F.array(F.struct(F.lit(1).cast("bigint").alias("row_no"), *title),
                   F.struct(F.lit(2).cast("bigint").alias("row_no"), *blank),
                   F.struct(F.lit(3).cast("bigint").alias("row_no"), *heads))
    return surveys.select("survey_id", F.inline(rows))


class ReportAppend:
    """One append of new negative ratings to report sheets stored as a table.

    On a ``LoggedTable``, appends at the same time give each row its own number: one
    that was overtaken is worked out again.  Other tables take one append at a time.
    """

    def __init__(self, spark: SparkSession, sheets: LoggedTable | ParquetTable, staging: str,
                 load_date: dt.date = DEFAULT_LOAD_DATE, dedupe: bool = True):
        self.spark = spark
        self.sheets = sheets
        self.staging = staging
        self.load_date = load_date
        self.dedupe = dedupe
        self._runs = 0

    def new_rows(self, pages: DataFrame, current: DataFrame) -> DataFrame:
        """New rows below those of the sheets as they stand (frozen)."""
        self._runs += 1
        rows = report_rows(self.spark, pages, current,
                           f"{self.staging}/numbering-{self._runs}", self.load_date,
                           self.dedupe)
        return stage(self.spark, rows, f"{self.staging}/rows-{self._runs}")

    def run(self, pages: DataFrame) -> DataFrame:
        """Append new rows below each sheet's rows; returns them (frozen)."""
        if not isinstance(self.sheets, LoggedTable):
            current = self.sheets.read(self.spark)
            rows = self.new_rows(pages, current)
            self.sheets.append(as_sheet_rows(rows, current))
            return rows
        for _ in range(ATTEMPTS):
            version, current = self.sheets.snapshot()
            rows = self.new_rows(pages, current)
            if self.sheets.append_after(version, as_sheet_rows(rows, current)):
                return rows
        raise CommitConflict(self.sheets.path)


def _append_job(spark: SparkSession, folder: str, name: str, load_date: dt.date):
    run = new_run_dir(spark, name)
    landed = Landed(spark, folder)
    sheets = LoggedTable(spark, f"{run}/report_sheets", SHEET_SCHEMA, base=[landed.path("report_rows")])
    return landed, ReportAppend(spark, sheets, f"{run}/staging", load_date)


def negative_report(spark: SparkSession, folder: str,
                    load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Append new negative ratings to every sheet of ``folder``; returns the appended rows."""
    landed, job = _append_job(spark, folder, "negative_report", load_date)
    return job.run(landed.rating_pages)


def report_after_append(spark: SparkSession, folder: str,
                        load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every sheet after one append: existing rows unchanged, new rows below."""
    landed, job = _append_job(spark, folder, "report_after_append", load_date)
    job.run(landed.rating_pages)
    return job.sheets.read(spark)


def negative_report_backfill(spark: SparkSession, folder: str,
                             load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """One sheet per survey rebuilt from every landed page, written with its header rows."""
    run = new_run_dir(spark, "negative_report_backfill")
    pages = Landed(spark, folder).rating_pages
    rows = stage(spark, report_backfill_rows(spark, pages, f"{run}/numbering", load_date),
                 f"{run}/rows")
    cells = [F.col(c).cast("string").alias(cell) for c, cell in zip(ROW_COLUMNS, CELLS)]
    data = rows.select("survey_id", "row_no", *cells)
    heads = header_rows(rows.select("survey_id").distinct())
    sheets = ParquetTable(f"{run}/report_sheets", partition_by=["survey_id"])
    sheets.replace(heads.unionByName(data))
    return rows


def negative_reshape_job(spark: SparkSession, folder: str,
                         load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every negative completed record of ``folder`` as a report row."""
    return negative_reshape(Landed(spark, folder).rating_pages, load_date)


def cursor_from_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet of ``folder``: the cursor an append would read."""
    return cursor_from_report(Landed(spark, folder).report_rows)


def report_repeated_ids(sheets: DataFrame) -> DataFrame:
    """Ids written on two or more data rows of the same sheet."""
    data = sheets.where((F.col("row_no") >= FIRST_DATA_ROW) & F.col("col_a").isNotNull()
                        & (F.col("col_a") != ""))
    return (data.groupBy("report_id", F.col("col_a").alias("id"))
            .agg(F.count_distinct("row_no").alias("rows"),
                 F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
            .where(F.col("rows") >= 2))


def report_repeated_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids of every sheet in ``folder``."""
    return report_repeated_ids(Landed(spark, folder).report_rows)


# Shape of a load-date cell.
LOAD_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sheet_problems(sheets: DataFrame) -> DataFrame:
    """Data rows an append cannot read, each with the first problem in cell order.

    An append reads the id in A (to skip written responses), the submit time
    in B (its cursor) and a load date in J.  Blank cells and cells that do
    not parse are reported with the row number, so a team can fix the sheet
    before the next append silently skips or repeats responses.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    load_date = F.when(F.col("col_j").rlike(LOAD_DATE_TEXT), F.col("col_j").try_cast("date"))
    reason = first_breach([
        ("id_missing", blank("col_a")),
        ("id_not_integer", ~is_integer_text(F.col("col_a"))),
        ("submitted_missing", blank("col_b")),
        ("submitted_unreadable", _sheet_time(F.col("col_b")).isNull()),
        ("load_date_missing", blank("col_j")),
        ("load_date_unreadable", load_date.isNull()),
    ])
    return (sheets.where(F.col("row_no") >= FIRST_DATA_ROW)
            .select("report_id", "survey_id", "row_no", reason.alias("reason"),
                    "col_a", "col_b", "col_j")
            .where(F.col("reason").isNotNull()))


def report_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable data rows of every report sheet in ``folder``."""
    return sheet_problems(Landed(spark, folder).report_rows)
