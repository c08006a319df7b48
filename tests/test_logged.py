"""Appends that depend on the rows before them: overtaken ones start again, and cursors stay right."""

from __future__ import annotations

import datetime as dt

import pytest

from feedloom.operators.cursors import rating_cursors
from feedloom.plans import rating, report
from feedloom.session import new_run_dir
from feedloom.sinks.logged import LoggedTable
from feedloom.sources.tables import Landed


def test_overlapping_report_appends_number_every_row_once(spark, odd, monkeypatch):
    """A second append, with half of the pages, runs while the first is at work."""
    landed, run = Landed(spark, odd), new_run_dir(spark, "overlap-test")
    sheets = LoggedTable(spark, f"{run}/sheets", report.SHEET_SCHEMA, base=[landed.path("report_rows")])
    first, second = (report.ReportAppend(spark, sheets, f"{run}/{name}") for name in ("first", "second"))
    work, met = first.new_rows, []

    def interrupted(pages, current):
        rows = work(pages, current)
        if not met:
            met.append(second.run(landed.rating_pages.where("fetch_id % 2 = 0")).count())
        return rows

    monkeypatch.setattr(first, "new_rows", interrupted)
    added = first.run(landed.rating_pages).count()
    assert met[0] > 0 and added > 0 and sheets.snapshot()[0] == 2
    before = {r.report_id: r.next_row for r in report.sheet_cursors(landed.report_rows).collect()}
    numbers: dict[int, list[int]] = {}
    for r in sheets.read().join(landed.report_rows, ["report_id", "row_no"], "left_anti").collect():
        numbers.setdefault(r.report_id, []).append(r.row_no)
    assert sum(map(len, numbers.values())) == met[0] + added
    for sheet, rows in numbers.items():
        assert sorted(rows) == list(range(before[sheet], before[sheet] + len(rows)))


def test_latest_times_follow_the_rows(spark, odd):
    landed = Landed(spark, odd)
    table = LoggedTable(spark, new_run_dir(spark, "latest-test"), rating.TARGET_SCHEMA, [landed.path("rating_loaded")], ("survey_id", "mscw_dttm"))

    def same():
        return sorted(map(str, rating_cursors(table.latest_values()).collect())) == sorted(map(str, rating_cursors(table.read()).collect()))

    assert same()
    survey = landed.rating_loaded.first().survey_id
    for day in (dt.datetime(2031, 1, 1), dt.datetime(2001, 1, 1)):
        table.append(spark.createDataFrame([{"id": 1, "survey_id": survey, "mscw_dttm": day}], rating.TARGET_SCHEMA))
        assert same()
    files = table.latest_values().inputFiles()
    assert files and all("/latest/" in f for f in files)  # not the table's own
    with pytest.raises(Exception):  # a failed append
        table.append(spark.range(1))
    assert same() and not table.append_after(0, table.read())
    table.replace(table.read().where("id = 1"))
    assert same() and table.read().count() < 10
