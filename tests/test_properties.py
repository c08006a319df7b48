"""Whole-pipeline properties: paging does not change a load, and a re-run adds nothing.

Records are made up for the test: ids, statuses, submit times, tickets and
ratings drawn at random, with odd rows (a repeated response, an empty-list
variable object, an unparseable time, a non-integer id).
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.plans import facts, rating
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA

FETCHED = dt.datetime(2024, 8, 1, 6, 0, tzinfo=dt.timezone.utc)

_RECORD = st.fixed_dictionaries({
    "id": st.one_of(st.integers(1, 40).map(str), st.sampled_from(["x1", "007"])),
    "status": st.sampled_from(["Complete", "Partial", "complete"]),
    "date_submitted": st.one_of(
        st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31))
        .map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S EST")),
        st.just("not a time")),
    "country": st.sampled_from(["RS", "KZ", None]),
    "city": st.sampled_from(["Nis", "", None]),
    "url_variables": st.one_of(
        st.just([]), st.sampled_from(["T1_a", "T2_b_c", "T3"]).map(lambda v: {"ticket": {"value": v}})),
    "survey_data": st.one_of(st.just({}), st.sampled_from(["Плохо", "Хорошо"])
                             .map(lambda a: {"22": {"answer": a}})),
})


def _paged(spark, records, size):
    rows = []
    for n, start in enumerate(range(0, len(records), size)):
        body = json.dumps({"total_count": len(records), "page": n + 1,
                           "data": records[start:start + size]}, ensure_ascii=False)
        rows.append((n + 1, 1, 7, n + 1, size, FETCHED, 200, body))
    return spark.createDataFrame(rows, RAW_PAGE_SCHEMA)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(records=st.lists(_RECORD, max_size=40, unique_by=lambda r: r["id"]),
       sizes=st.tuples(st.integers(1, 7), st.integers(1, 7)))
def test_page_size_does_not_change_the_load(spark, records, sizes):
    # Responses repeated with the same content, as a page re-read repeats them.
    # Copies that differ are told apart by fetch and position, which paging
    # changes, so only exact repeats are added here.
    records = records + records[:3]
    results = []
    for size in sizes:
        cands = rating.rating_candidates(_paged(spark, records, size), None)
        rows = cands.select("survey_id", "id", "id_num", "status", "country", "city", "survey",
                            "ticket_id", "agent_name", "mscw_dttm", "reason").collect()
        results.append(sorted(map(tuple, rows), key=repr))
    assert results[0] == results[1]


def test_answer_fact_rerun_appends_nothing(spark, odd):
    landed, load = facts._job(spark, odd, "fact-rerun-test")
    first = load.run(landed.detail_pages)
    assert first.count() > 0
    assert load.run(landed.detail_pages).count() == 0
