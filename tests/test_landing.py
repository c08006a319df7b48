"""Landing pages: summary against SQL, and the landed copy equals the source byte for byte."""

from __future__ import annotations

import os
from collections import Counter

from compare import assert_same, rows_of
from feedloom.plans import landing, landing_sql
from feedloom.plans.landing import NUMBERED, OFFSET, land, landed_schema
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA
from feedloom.sources.offset_feed import RAW_DETAIL_SCHEMA
from feedloom.sources.tables import Landed


def test_land_pages_summary_matches_sql(spark, odd):
    assert_same(landing.land_pages(spark, odd), odd, landing_sql.LAND_PAGES_SQL)


def test_landed_copy_is_unchanged(spark, odd):
    root = f"{new_run_dir(spark, 'landing-test')}/landing"
    src = Landed(spark, odd)
    land(src.rating_pages, root, NUMBERED)
    land(src.detail_pages, root, OFFSET)
    n = spark.read.schema(landed_schema(RAW_PAGE_SCHEMA)).parquet(f"{root}/{NUMBERED}")
    o = spark.read.schema(landed_schema(RAW_DETAIL_SCHEMA)).parquet(f"{root}/{OFFSET}")
    n = n.select(*src.rating_pages.columns)
    o = o.select(*src.detail_pages.columns)
    assert Counter(rows_of(n)) == Counter(rows_of(src.rating_pages))
    assert o.exceptAll(src.detail_pages).count() == 0
    assert src.detail_pages.exceptAll(o).count() == 0


def test_each_landed_folder_gets_one_file_however_the_input_is_split(spark, odd):
    root = f"{new_run_dir(spark, 'landing-files-test')}/landing"
    # Every folder gets at least two pages (a second fetch of each page), spread
    # over many input partitions as file splits would spread them.
    src = Landed(spark, odd).rating_pages
    again = src.withColumn("fetch_id", src["fetch_id"] + 10**9)
    pages = src.unionByName(again).repartition(16)
    land(pages, root, NUMBERED)
    files = [os.path.join(d, f)
             for d, _, names in os.walk(f"{root.removeprefix('file:')}/{NUMBERED}")
             for f in names if f.endswith(".parquet")]
    folders = {os.path.dirname(f) for f in files}
    assert len(folders) > 16
    assert len(files) == len(folders)
