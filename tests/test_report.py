"""Negative-rating report: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import report, report_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_negative_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(report.negative_report(spark, folder), folder, report_sql.NEGATIVE_REPORT_SQL)


def test_report_after_append_matches_sql(spark, odd):
    assert_same(report.report_after_append(spark, odd), odd, report_sql.REPORT_AFTER_APPEND_SQL)


def test_backfill_matches_sql(spark, odd):
    assert_same(report.negative_report_backfill(spark, odd), odd,
                report_sql.NEGATIVE_REPORT_BACKFILL_SQL)


def test_reshape_matches_sql(spark, odd):
    assert_same(report.negative_reshape_job(spark, odd), odd, report_sql.NEGATIVE_RESHAPE_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cursor_from_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(report.cursor_from_report_job(spark, folder), folder,
                report_sql.CURSOR_FROM_REPORT_SQL)


def test_repeated_ids_matches_sql(spark, odd):
    assert_same(report.report_repeated_ids_job(spark, odd), odd,
                report_sql.REPORT_REPEATED_IDS_SQL)


def test_row_numbers_continue_without_gaps(spark, small):
    rows = report.negative_report(spark, small).groupBy("report_id").agg(
        {"row_no": "min", "*": "count"}).collect()
    cursors = {r.report_id: r.next_row
               for r in report.cursor_from_report_job(spark, small).collect()}
    for r in rows:
        assert r["min(row_no)"] == cursors[r.report_id]


def test_sheet_validation_matches_sql(spark, odd):
    n = assert_same(report.report_sheet_validation(spark, odd), odd,
                    report_sql.REPORT_SHEET_VALIDATION_SQL)
    assert n > 0


def test_sheet_validation_reads_each_cell_rule(spark):
    # Made-up sheet rows for the test: one per rule, plus a clean row.
    rows = [
        (1, 7, 4, "11", "2025-03-01 10:00:00 EST", "2026-01-15"),
        (1, 7, 5, "", "2025-03-01 10:00:00 EST", "2026-01-15"),
        (1, 7, 6, "12a", "2025-03-01 10:00:00 EST", "2026-01-15"),
        (1, 7, 7, "13", None, "2026-01-15"),
        (1, 7, 8, "14", "2025-02-30 10:00:00 EST", "2026-01-15"),
        (1, 7, 9, "15", "2025-03-01 10:00:00 EST", None),
        (1, 7, 10, "16", "2025-03-01 10:00:00 EST", "15.01.2026"),
        (1, 7, 2, None, None, None),
    ]
    schema = ("report_id BIGINT, survey_id BIGINT, row_no BIGINT, col_a STRING, col_b STRING, "
              "col_j STRING")
    got = {r.row_no: r.reason for r in
           report.sheet_problems(spark.createDataFrame(rows, schema)).collect()}
    assert got == {5: "id_missing", 6: "id_not_integer", 7: "submitted_missing",
                   8: "submitted_unreadable", 9: "load_date_missing", 10: "load_date_unreadable"}
