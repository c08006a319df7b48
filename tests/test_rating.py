"""Rating load: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedloom.plans import rating, rating_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rating_load_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    n = assert_same(rating.rating_load(spark, folder), folder, rating_sql.RATING_LOAD_SQL)
    assert n > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rating_backfill_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(rating.rating_backfill(spark, folder), folder, rating_sql.RATING_BACKFILL_SQL)


def test_rating_reshape_matches_sql(spark, odd):
    assert_same(rating.rating_reshape_job(spark, odd), odd, rating_sql.RATING_RESHAPE_SQL)


def test_rating_rejects_matches_sql(spark, odd):
    assert_same(rating.rating_rejects(spark, odd), odd, rating_sql.RATING_REJECTS_SQL)


def test_target_after_load_matches_sql(spark, small):
    assert_same(rating.rating_target_after_load(spark, small), small,
                rating_sql.RATING_TARGET_AFTER_LOAD_SQL)


def test_second_load_appends_nothing(spark, small):
    assert rating.rating_load_rerun(spark, small).count() == 0
