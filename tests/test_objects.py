"""File-store jobs: the Spark jobs against SQL statements of the same rules."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from compare import assert_same, rows_of
from feedloom.plans import objects, objects_sql
from feedloom.sources.tables import Landed

CASES = [
    ("resolve_object_links", objects.resolve_object_links, objects_sql.RESOLVE_OBJECT_LINKS_SQL),
    ("fetch_objects", objects.fetch_objects_job, objects_sql.FETCH_OBJECTS_SQL),
    ("object_fetch", objects.object_fetch, objects_sql.OBJECT_FETCH_SQL),
    ("object_failures", objects.object_failures, objects_sql.OBJECT_FAILURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_matches_sql(spark, data_root, which, name, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_stored_bytes_hash_round_trip(spark, odd):
    for row in objects.object_fetch(spark, odd).collect():
        data = bytes(row.content)
        assert row.length == len(data)
        assert row.sha256 == hashlib.sha256(data).hexdigest()


def test_every_path_is_stored_or_failed(spark, odd):
    stored = {r.path for r in objects.object_fetch(spark, odd).collect()}
    failed = {r.path for r in objects.object_failures(spark, odd).collect()}
    paths = {r.path for r in spark.read.parquet(f"{odd}/disk_paths.parquet").collect()}
    assert not stored & failed
    assert stored | failed == paths


def test_file_bytes_are_never_exchanged(spark, odd, tmp_path):
    """The join happens where the log is read, also when it is done in many lots."""
    landed = Landed(spark, odd)
    half = landed.disk_downloads.orderBy("request_id").repartition(3)
    half.write.parquet(f"{tmp_path}/downloads")
    downloads = spark.read.parquet(f"{tmp_path}/downloads")
    outcomes = objects.object_outcomes(objects.resolve_links(landed.disk_paths, landed.disk_links), objects.download_addresses(downloads))
    whole, lots = objects.stored_objects(outcomes, downloads), objects.stored_objects(outcomes, downloads, at_once=7)
    assert Counter(rows_of(lots)) == Counter(rows_of(whole)) and whole.count() > 20
    plan = lots._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange" in line and "content" in line]
    assert not exchanged and plan.count("BroadcastHashJoin") > 3


def test_nothing_to_store(spark, odd):
    landed = Landed(spark, odd)
    none = objects.object_outcomes(objects.resolve_links(landed.disk_paths.limit(0), landed.disk_links),
                                   objects.download_addresses(landed.disk_downloads))
    assert objects.stored_objects(none, landed.disk_downloads).count() == 0
