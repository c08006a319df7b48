"""Run-by-run replays against a brute-force loop that loads one run at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest

from compare import _norm, rows_of
from feedloom.plans import facts_sql, rating, rating_sql, replay
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA


def _files(folder: str, table: str) -> str:
    path = f"{folder}/{table}.parquet"
    return f"{path}/*.parquet" if os.path.isdir(path) else path


def test_only_appended_rows_raise_the_cursor(spark, tmp_path):
    # Made-up runs: run 2 fetches response 1 again with a later time; run 3 brings one that is earlier than that.
    def page(run, *records):
        rows = [{"id": i, "status": "Complete", "date_submitted": f"2025-05-01 {hour}:00:00"} for i, hour in records]
        return (run, run, 7, 1, 500, dt.datetime(2025, 5, 2, run), 200, json.dumps({"data": rows}))

    pages = [page(1, ("1", 10)), page(2, ("1", 20), ("2", 11)), page(3, ("3", 12)), page(4, ("4", 11), ("05", 13), ("5", 14))]
    spark.createDataFrame(pages, RAW_PAGE_SCHEMA).write.parquet(f"{tmp_path}/rating_pages.parquet")
    spark.createDataFrame([], rating.TARGET_SCHEMA).write.parquet(f"{tmp_path}/rating_loaded.parquet")
    got = replay.rating_replay_runs(spark, str(tmp_path))
    assert sorted((r.run_id, r.id) for r in got.collect()) == [(1, 1), (2, 2), (3, 3), (4, 5)]
    assert Counter(rows_of(got)) == _sequential(str(tmp_path), "rating_pages", "rating_loaded", rating_sql.RATING_LOAD_SQL)


def _sequential(folder: str, pages: str, target: str, load_sql: str) -> Counter:
    """Load each run's pages in run order with ``load_sql``, appending to an in-memory target."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE all_pages AS SELECT * FROM read_parquet('{_files(folder, pages)}')")
    con.execute(f"CREATE TABLE tgt AS SELECT * FROM read_parquet('{_files(folder, target)}')")
    runs = con.execute("SELECT run_id FROM all_pages GROUP BY run_id "
                       "ORDER BY min(fetched_at), run_id").fetchall()
    out = Counter()
    cols = [d[0] for d in con.execute(f"SELECT * FROM tgt LIMIT 0").description]
    for (run_id,) in runs:
        con.execute(f"CREATE OR REPLACE VIEW {pages} AS SELECT * FROM all_pages WHERE run_id = {run_id}")
        con.execute(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM tgt")
        cur = con.execute(load_sql)
        names = [d[0] for d in cur.description]
        rows = cur.fetchall()
        for r in rows:
            out[(run_id, *(_norm(v) for v in r))] += 1
        if rows:
            con.execute("CREATE OR REPLACE TEMP TABLE new_rows AS " + load_sql)
            con.execute(f"INSERT INTO tgt SELECT {', '.join(cols)} FROM new_rows")
    del names
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_rating_replay_equals_run_by_run_loads(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = _sequential(folder, "rating_pages", "rating_loaded", rating_sql.RATING_LOAD_SQL)
    got = Counter(rows_of(replay.rating_replay_runs(spark, folder)))
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_fact_replay_equals_run_by_run_loads(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = _sequential(folder, "detail_pages", "fact_loaded", facts_sql.ANSWER_FACTS_SQL)
    got = Counter(rows_of(replay.answer_facts_replay_runs(spark, folder)))
    assert got == want
