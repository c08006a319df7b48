"""Inferred flattening and SQL over the targets."""

from __future__ import annotations

from collections import Counter

from compare import assert_same
from feedloom.plans import audits, flattening
from feedloom.plans.rating import completed_records
from feedloom.sources import target_sql
from feedloom.sources.tables import Landed


def test_flattened_records_keep_every_record_and_answer(spark, odd):
    flat = flattening.flatten_inferred(spark, odd)
    assert "survey_data.22.answer" in flat.columns
    assert "url_variables.ticket.value" in flat.columns
    scanned = audits.scan_numbered_pages(spark, odd)
    assert Counter(r.id for r in flat.select("id").collect()) == \
        Counter(r.id for r in scanned.select("id").collect())
    recs = completed_records(Landed(spark, odd).rating_pages)
    want = Counter((r.id, r.q22) for r in recs.select("id", "q22").collect())
    got = Counter((r[0], r[1]) for r in flat.where("status = 'Complete'")
                  .select("id", "`survey_data.22.answer`").collect())
    assert got == want


def test_offset_flatten_has_header_columns(spark, odd):
    flat = flattening.flatten_inferred(spark, odd, feed="offset")
    assert {"id", "survey_id", "start_date", "additional_params", "answer"} <= set(flat.columns)


def test_cursor_sql_runs_in_spark_and_duckdb_alike(spark, odd):
    plain = target_sql.CURSOR_SQL.format(rating_loaded="rating_loaded", fact_loaded="fact_loaded")
    assert_same(target_sql.target_sql_query(spark, odd), odd, plain)
