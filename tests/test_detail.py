"""Offset-feed views: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import detail, detail_sql

CASES = [
    ("scan_offset_pages", detail.scan_offset_pages, detail_sql.SCAN_OFFSET_PAGES_SQL),
    ("explode_questions", detail.explode_questions, detail_sql.EXPLODE_QUESTIONS_SQL),
    ("explode_options", detail.explode_options, detail_sql.EXPLODE_OPTIONS_SQL),
    ("explode_params", detail.explode_params, detail_sql.EXPLODE_PARAMS_SQL),
    ("detail_latest_responses", detail.detail_latest_responses,
     detail_sql.DETAIL_LATEST_RESPONSES_SQL),
    ("selected_options", detail.selected_options_job, detail_sql.SELECTED_OPTIONS_SQL),
    ("params_first_value", detail.params_first_value, detail_sql.PARAMS_FIRST_VALUE_SQL),
    ("params_pivot", detail.params_pivot, detail_sql.PARAMS_PIVOT_SQL),
    ("response_times_utc", detail.response_times_utc, detail_sql.RESPONSE_TIMES_UTC_SQL),
    ("responses_newest_first", detail.responses_newest_first,
     detail_sql.RESPONSES_NEWEST_FIRST_SQL),
    ("cursor_from_epoch", detail.cursor_from_epoch, detail_sql.CURSOR_FROM_EPOCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_discovered_pivot_has_a_column_per_name(spark, odd):
    wide = detail.params_pivot_discovered(spark, odd)
    named = detail.params_first_value(spark, odd)
    names = {r.name for r in named.select("name").distinct().collect()}
    assert set(wide.columns) == {"answer_id"} | {f"{n}_value" for n in names}
    assert wide.count() == named.select("answer_id").distinct().count()


@pytest.mark.parametrize("job", [detail.scan_offset_pages, detail.detail_latest_responses, detail.explode_params,
                                 detail.params_first_value, detail.params_pivot, detail.response_times_utc])
def test_scan_reads_no_answer_texts_or_options(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "answers" in plan
    assert "option_name" not in plan and "answer_text" not in plan, plan
