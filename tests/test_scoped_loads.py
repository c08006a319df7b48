"""Loads limited to one survey or one fetch window."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from feedloom.plans import facts, flattening, landing, rating
from feedloom.session import new_run_dir
from feedloom.sources.tables import Landed


def test_window_load_skips_loaded_ids_and_other_windows(spark, small):
    got = rating.rating_load_by_run_window(spark, small)
    loaded = spark.read.parquet(f"{small}/rating_loaded.parquet")
    assert got.count() == got.select("survey_id", "id").distinct().count() > 0
    assert got.join(loaded, ["survey_id", "id"], "left_semi").isEmpty()
    assert rating.rating_load_by_run_window(spark, small, end="2025-12-01T00:00:00Z").isEmpty()
    survey = got.first().survey_id
    one = rating.rating_load_by_run_window(spark, small, surveys=(survey,))
    assert one.count() == got.where(F.col("survey_id") == survey).count()


def test_loads_from_landed_folders_read_only_those_in_scope(spark, odd):
    root, source = f"{new_run_dir(spark, 'scope-test')}/landing", Landed(spark, odd)
    landing.land_feeds(spark, source.rating_pages, source.detail_pages, root)
    window = {"start": "2025-11-20T12:00:00Z", "end": "2025-12-20T00:00:00Z"}
    want = rating.rating_load_by_run_window(spark, odd, **window)
    assert Counter(rating.rating_load_by_run_window(spark, odd, **window, landing=root).collect()) == Counter(want.collect()) and want.count()
    assert Counter(facts.answer_facts_for_survey(spark, odd, landing=root).collect()) == Counter(facts.answer_facts_for_survey(spark, odd).collect())
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = landing.in_scope(landing.landed_pages(spark, root, landing.NUMBERED), [7], **window)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert re.search(r"survey_id#\d+L? = 7", filters)
    assert re.search(r"fetch_date#\d+ >= 2025-11-20", filters) and re.search(r"fetch_date#\d+ <= 2025-12-20", filters)


def test_surveys_loaded_one_by_one_give_the_whole_load(spark, data_root):
    folder = f"{data_root}/sf0.001"
    surveys = [r[0] for r in spark.read.parquet(f"{folder}/detail_pages.parquet").select("survey_id").distinct().collect()]
    single = Counter(r for s in surveys[:40] for r in facts.answer_facts_for_survey(spark, folder, s).collect())
    whole = facts.answer_facts(spark, folder).where(F.col("survey_id").isin(surveys[:40])).collect()
    assert single == Counter(whole)


def test_flattened_responses_keep_lists_whole(spark, odd):
    pages = spark.read.parquet(f"{odd}/detail_pages.parquet")
    flat = flattening.flatten_offset_records(spark, f"{odd}")
    assert flat.columns[:3] == ["fetch_id", "pos", "id"]
    assert flat.count() == pages.agg(F.sum(F.greatest(F.size("answers"), F.lit(0)))).first()[0]
