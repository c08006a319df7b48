"""Numbered-feed checks: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import audits, audits_sql, rating_sql

CASES = [
    ("scan_numbered_pages", audits.scan_numbered_pages, audits_sql.SCAN_NUMBERED_PAGES_SQL),
    ("page_envelopes", audits.page_envelopes, audits_sql.PAGE_ENVELOPES_SQL),
    ("page_quarantine", audits.page_quarantine, audits_sql.PAGE_QUARANTINE_SQL),
    ("rating_latest_responses", audits.rating_latest_responses,
     audits_sql.RATING_LATEST_RESPONSES_SQL),
    ("cursor_boundary_repeats", audits.cursor_boundary_repeats,
     audits_sql.CURSOR_BOUNDARY_REPEATS_SQL),
    ("late_records", audits.late_records, audits_sql.LATE_RECORDS_SQL),
    ("rows_behind_cursor", audits.rows_behind_cursor, audits_sql.ROWS_BEHIND_CURSOR_SQL),
    ("target_repeated_rows", audits.target_repeated_rows, audits_sql.TARGET_REPEATED_ROWS_SQL),
    ("target_key_conflicts", audits.target_key_conflicts, audits_sql.TARGET_KEY_CONFLICTS_SQL),
    ("ticket_split", audits.ticket_split, audits_sql.TICKET_SPLIT_SQL),
    ("submitted_time_parse", audits.submitted_time_parse, audits_sql.SUBMITTED_TIME_PARSE_SQL),
    ("records_since_cursor", audits.records_since_cursor_job, audits_sql.RECORDS_SINCE_CURSOR_SQL),
    ("records_since_cursor_strict", audits.records_since_cursor_strict,
     audits_sql.RECORDS_SINCE_CURSOR_STRICT_SQL),
    ("cursor_from_target", audits.cursor_from_target, audits_sql.CURSOR_FROM_TARGET_SQL),
    ("run_count_check", audits.run_count_check, audits_sql.RUN_COUNT_CHECK_SQL),
    ("page_manifest", audits.page_manifest_job, audits_sql.PAGE_MANIFEST_SQL),
    ("probe_page_shortfall", audits.probe_page_shortfall, audits_sql.PROBE_PAGE_SHORTFALL_SQL),
    ("missing_pages", audits.missing_pages, audits_sql.MISSING_PAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_matches_sql(spark, data_root, which, name, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_latest_responses_match_both_statements(spark, odd):
    assert_same(audits.rating_latest_responses(spark, odd), odd,
                rating_sql.RATING_LATEST_RESPONSES_SQL)


def test_page_missing_from_a_run_of_several(spark):
    # Made-up fetches: run 1 reports four pages and lands 1, 3 and (twice) 4; run 2 is complete.
    usable = spark.createDataFrame([(1, 7, 1, 4), (1, 7, 3, 3), (1, 7, 4, 4), (1, 7, 4, 4), (2, 7, 1, 2), (2, 7, 2, None)],
                                   "run_id long, survey_id long, page int, total_pages long")
    assert [tuple(r) for r in audits.pages_not_landed(usable).collect()] == [(1, 7, 2)]
