"""Jobs that correct a target's rows: against SQL, and run twice."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import facts, facts_sql, rating, rating_sql, summaries, summaries_sql
from feedloom.session import new_run_dir
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.tables import ParquetTable
from feedloom.sources.tables import Landed


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (facts.answer_facts_refresh, facts_sql.ANSWER_FACTS_REFRESH_SQL),
    (rating.rating_target_repair, rating_sql.RATING_TARGET_REPAIR_SQL),
    (summaries.agent_rating_report, summaries_sql.AGENT_RATING_REPORT_SQL),
    (summaries.survey_option_shares, summaries_sql.SURVEY_OPTION_SHARES_SQL)])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_second_repair_writes_nothing(spark, odd):
    run, landed = new_run_dir(spark, "repairs-test"), Landed(spark, odd)
    ratings = KeyedTable(spark, f"{run}/ratings", rating.TARGET_SCHEMA, ["survey_id", "id"], buckets=4)
    answers = KeyedTable(spark, f"{run}/facts", facts.FACT_SCHEMA, ["id"], buckets=4)
    ratings.replace(landed.rating_loaded)
    answers.replace(landed.fact_loaded)
    commits = []
    for i in range(2):
        rating.repair_ratings(landed.rating_pages, ratings, ParquetTable(f"{run}/r{i}", rating.REJECT_SCHEMA),
                              ParquetTable(f"{run}/q{i}", rating.QUARANTINE_SCHEMA), f"{run}/ratings-{i}")
        facts.refresh_facts(landed.detail_pages, answers, ParquetTable(f"{run}/f{i}", facts.REJECT_SCHEMA), f"{run}/facts-{i}")
        commits.append((ratings.log.newest(), answers.log.newest()))
    assert commits[0] == commits[1] and commits[0][0][0] == commits[0][1][0] == 2
    assert ParquetTable(f"{run}/r1", rating.REJECT_SCHEMA).read(spark).count() > 0
    assert ParquetTable(f"{run}/f1", facts.REJECT_SCHEMA).read(spark).count() > 0
