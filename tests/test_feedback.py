"""Histories, summaries and joined feedback, against SQL over the landed tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same
from feedloom.plans import daily, daily_sql, feedback, feedback_sql, history, history_sql, summaries, summaries_sql
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA
from feedloom.sources.tables import Landed


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (daily.daily_load, daily_sql.DAILY_LOAD_SQL),
    (history.rating_history, history_sql.RATING_HISTORY_SQL),
    (feedback.ticket_feedback, feedback_sql.TICKET_FEEDBACK_SQL),
    (feedback.answers_both_feeds, feedback_sql.ANSWERS_BOTH_FEEDS_SQL),
    (feedback.complaint_words, feedback_sql.COMPLAINT_WORDS_SQL),
    (summaries.survey_completion_report, summaries_sql.SURVEY_COMPLETION_REPORT_SQL)])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_values_that_return_are_a_new_version(spark):
    # Made-up fetches of one response: its city changes and changes back, and its id is written in two ways.
    def page(n: int, city: str | None, number: str):
        body = json.dumps({"data": [{"id": number, "status": "Complete", "city": city}]})
        return n, 1, 5, 1, dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc), 200, body

    fetched = [("A", "7"), ("A", "007"), (None, "7"), (None, "7"), ("A", "7")]
    pages = spark.createDataFrame([dict(zip(
        ("fetch_id", "run_id", "survey_id", "page", "fetched_at", "http_status", "body"), page(i + 1, *f)))
        for i, f in enumerate(fetched)], RAW_PAGE_SCHEMA)
    got = history.response_versions(pages).orderBy("version").collect()
    assert [(r.id, r.version, r.city, r.copies) for r in got] == [(7, 1, "A", 2), (7, 2, None, 2), (7, 3, "A", 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_a_day_run_again_adds_nothing_but_files(spark, odd):
    job, landed = daily.daily_job(spark, odd, new_run_dir(spark, "daily-test")), Landed(spark, odd)
    first, second = [job.run(landed).groupBy("target").sum("added").collect() for _ in range(2)]
    assert all(n > 0 for _, n in first) and len(first) == 4
    # Files are a snapshot, stored anew each time.
    assert {t: n for t, n in second if n} == {t: n for t, n in first if t == "files"}
