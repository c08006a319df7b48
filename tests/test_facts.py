"""Answer facts: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import facts, facts_sql
from feedloom.sources.offset_feed import latest_responses
from feedloom.sources.tables import Landed


@pytest.mark.parametrize("which", ["small", "odd"])
def test_answer_facts_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    n = assert_same(facts.answer_facts(spark, folder), folder, facts_sql.ANSWER_FACTS_SQL)
    assert n > 0


def test_backfill_matches_sql(spark, odd):
    assert_same(facts.answer_facts_backfill(spark, odd), odd, facts_sql.ANSWER_FACTS_BACKFILL_SQL)


def test_rejects_match_sql(spark, odd):
    assert_same(facts.fact_rejects(spark, odd), odd, facts_sql.FACT_REJECTS_SQL)


def test_joined_form_equals_fused_form(spark, small):
    fused = facts.answer_facts(spark, small)
    joined = facts.answer_facts_joined(spark, small)
    assert fused.exceptAll(joined).count() == 0
    assert joined.exceptAll(fused).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_repeated_rows_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(facts.fact_repeated_rows(spark, folder), folder, facts_sql.FACT_REPEATED_ROWS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_header_conflicts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    n = assert_same(facts.fact_header_conflicts(spark, folder), folder,
                    facts_sql.FACT_HEADER_CONFLICTS_SQL)
    assert n > 0


def test_lookback_rereads_older_responses_but_never_loaded_ones(spark, odd):
    landed = Landed(spark, odd)
    pages, loaded = landed.detail_pages, landed.fact_loaded

    def ids(df):
        return {r.id for r in df.select("id").collect()}

    plain = ids(facts.new_responses(pages, loaded))
    wide = ids(facts.new_responses(pages, loaded, lookback_seconds=10**10))
    held = {r.id for r in loaded.where("id IS NOT NULL").select("id").collect()}
    with_cursor = {r.survey_id for r in loaded.where("survey_id IS NOT NULL")
                   .select("survey_id").distinct().collect()}
    expected = {r.id for r in latest_responses(pages).collect()
                if r.id not in held and (r.start_date is not None or r.survey_id not in with_cursor)}
    assert plain <= wide
    assert wide == expected
