"""Streaming loads end where the batch loads end, in any order of arrival, and survive a restart."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from feedloom.plans import facts, objects, rating, report
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA
from feedloom.sources.offset_feed import RAW_DETAIL_SCHEMA
from feedloom.streaming import common, facts_stream, objects_stream, rating_stream, report_stream

NOON, ONE = dt.datetime(2025, 5, 1, 12), dt.datetime(2025, 5, 1, 13)


def same_rows(got, want, columns=None):
    columns = columns or want.columns
    rows = Counter(rows_of(want.select(*columns)))
    assert Counter(rows_of(got.select(*columns))) == rows
    return sum(rows.values())


# --- whole tables -----------------------------------------------------------

def test_rating_stream_equals_batch_load(spark, odd):
    assert same_rows(rating_stream.rating_load_stream(spark, odd, 16), rating.rating_load(spark, odd))


def test_fact_stream_equals_batch_load(spark, odd):
    assert same_rows(facts_stream.answer_facts_stream(spark, odd, 16), facts.answer_facts(spark, odd))


def test_report_stream_has_batch_rows_and_gapless_numbers(spark, odd):
    got, want = report_stream.negative_report_stream(spark, odd, 16), report.negative_report(spark, odd)
    assert same_rows(got, want, [c for c in want.columns if c != "row_no"])
    numbers = ["report_id", "row_no"]
    assert same_rows(got, want, numbers)


def test_object_stream_equals_batch_fetch_and_resumes(spark, odd):
    assert same_rows(objects_stream.object_fetch_stream(spark, odd, 1, 5), objects.object_fetch(spark, odd))
    paths, links, downloads = (spark.read.parquet(f"{odd}/disk_{t}.parquet") for t in ("paths", "links", "downloads"))
    run = new_run_dir(spark, "object-restart")
    half = F.pmod(F.hash("path"), F.lit(2))
    for part in (0, 1):
        paths.where(half == part).write.mode("append").parquet(f"{run}/manifest")
        job = objects_stream.ObjectStream(spark, links, downloads, run)
        job.start(f"{run}/manifest")
    job.handle(job.changes(paths), 0)  # a batch that is run again
    assert same_rows(job.objects.read(spark), objects.object_fetch(spark, odd))
    assert same_rows(job.failures.read(spark), objects.object_failures(spark, odd))


@pytest.mark.parametrize("query, pages, target", [
    (rating_stream.rating_load_stream, "rating_pages", "rating_loaded"),
    (report_stream.negative_report_stream, "rating_pages", "report_rows"),
    (facts_stream.answer_facts_stream, "detail_pages", "fact_loaded")])
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, query, pages, target):
    days = [(d, NOON + dt.timedelta(days=d)) for d in range(40)]
    fetched = ([(d, d, 7, 1, 500, at, 200, json.dumps({"data": [record(str(d))]})) for d, at in days]
               if pages == "rating_pages" else [(d, d, 7, 0, None, at, 1, [response(d)]) for d, at in days])
    raw = RAW_PAGE_SCHEMA if pages == "rating_pages" else RAW_DETAIL_SCHEMA
    spark.createDataFrame(fetched, raw).write.parquet(f"{tmp_path}/{pages}.parquet")
    schema = {"rating_loaded": rating.TARGET_SCHEMA, "report_rows": report.SHEET_SCHEMA, "fact_loaded": facts.FACT_SCHEMA}[target]
    sheet = [(3, 7, 9, "4", "2025-04-01 00:00:00", *[None] * 8)] if target == "report_rows" else []
    spark.createDataFrame(sheet, schema).write.parquet(f"{tmp_path}/{target}.parquet")
    runs, start = [], common.StreamJob.start
    monkeypatch.setattr(common.StreamJob, "start", lambda *args: runs.append(start(*args)))
    assert query(spark, str(tmp_path)).count() == (39 if target == "report_rows" else 40)
    assert [p.batchId for p in runs[0].recentProgress if p.numInputRows] == [0]  # one file a day landed


def test_batches_are_limited_by_size(spark, odd, monkeypatch):
    monkeypatch.setattr(common, "BATCH_BYTES", 60_000)
    runs, start = [], common.StreamJob.start
    monkeypatch.setattr(common.StreamJob, "start", lambda *args: runs.append(start(*args)))
    assert same_rows(facts_stream.answer_facts_stream(spark, odd), facts.answer_facts(spark, odd))
    assert runs[0].recentProgress[-1].batchId > 0


# --- responses fetched again with changed values, made up for the tests -----

def record(rid, **changed):
    base = {"id": rid, "status": "Complete", "date_submitted": "2025-04-30 10:00:00 EDT", "city": "Oslo",
            "url_variables": {"ticket": {"value": "T1_op1"}}, "survey_data": {"22": {"answer": "Плохо"}}}
    return base | changed


def numbered(spark, fetch, at, records):
    row = (fetch, fetch, 7, 1, 500, at, 200, json.dumps({"data": records}))
    return spark.createDataFrame([row], RAW_PAGE_SCHEMA)


def response(rid, text="fine", start=2_000, owner="5"):
    return {"id": rid, "survey_id": 7, "start_date": start, "finish_date": start + 9, "status": "done",
            "additional_params": [{"name": "ownerid", "value": owner}],
            "answer": [{"question_id": 1, "question_name": "Note", "question_answer": {"answer": {"answer_text": text}}}]}


def offset(spark, fetch, at, answers):
    return spark.createDataFrame([(fetch, fetch, 7, 0, None, at, len(answers), answers)], RAW_DETAIL_SCHEMA)


def run_in_parts(make, parts, run):
    """Each part arrives on its own, and the job is made anew for it from the same folder."""
    for part in parts:
        part.withColumn("fetch_date", F.to_date("fetched_at")).write.mode("append").parquet(f"{run}/landing")
        job = make(run)
        job.start(f"{run}/landing")
    job.handle(job.changes(parts[0]), 0)  # a batch that is run again
    return job


@pytest.fixture(scope="module")
def number_pages(spark):
    old = numbered(spark, 1, NOON, [record("1"), record("2"), record("007"), record("4"), record("x1")])
    new = numbered(spark, 2, ONE, [record("1", city="Bergen"), record("2", city="w" * 101), record("7", city="Bodo"),
                                   record("5"), record("6", status="Partial")])
    return [old, new]


@pytest.mark.parametrize("newest_first", [False, True])
def test_rating_stream_keeps_the_newest_copy(spark, number_pages, newest_first):
    none = spark.createDataFrame([], rating.TARGET_SCHEMA)
    parts = number_pages[::-1] if newest_first else number_pages
    job = run_in_parts(lambda run: rating_stream.RatingStream(spark, none, run), parts, new_run_dir(spark, "rating-order"))
    want = rating.rating_candidates(number_pages[0].union(number_pages[1]), none)
    assert same_rows(job.appended(), rating.accepted(want)) == 4
    assert same_rows(job.rejects(), rating.rejected(want)) == 2


@pytest.mark.parametrize("newest_first", [False, True])
def test_report_stream_keeps_the_newest_copy(spark, number_pages, newest_first):
    sheets = spark.createDataFrame([(3, 7, 9, "4", "2025-04-01 00:00:00", *[None] * 8)], report.SHEET_SCHEMA)
    parts = number_pages[::-1] if newest_first else number_pages
    job = run_in_parts(lambda run: report_stream.ReportStream(spark, sheets, run), parts, new_run_dir(spark, "report-order"))
    want = report.report_candidates(number_pages[0].union(number_pages[1]), sheets)
    count = same_rows(job.rows(), want, ["report_id", *report.ROW_COLUMNS])
    assert sorted(r.row_no for r in job.rows().collect()) == list(range(10, 10 + count))


@pytest.mark.parametrize("newest_first", [False, True])
def test_fact_stream_keeps_the_newest_copy(spark, newest_first):
    # In the newer copies: 1 has another text, 2 no valid owner, 3 a start before the cursor.
    old = offset(spark, 1, NOON, [response(1), response(2), response(3), response(4)])
    new = offset(spark, 2, ONE, [response(1, "changed"), response(2, owner="none"), response(3, start=500), response(9)])
    loaded = spark.createDataFrame([{"id": 9, "survey_id": 7, "start_date": 1_000}], facts.FACT_SCHEMA)
    parts = [new, old] if newest_first else [old, new]
    job = run_in_parts(lambda run: facts_stream.FactStream(spark, loaded, run), parts, new_run_dir(spark, "fact-order"))
    want = facts.fact_candidates(facts.new_responses(old.union(new), loaded))
    assert same_rows(job.current(), facts.accepted(want)) == 2
    assert same_rows(job.rejects(), facts.rejected(want)) == 1
