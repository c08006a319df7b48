"""Golden cases: small hand-made feeds whose expected rows were worked out by hand.

All payloads here are made up for the tests: one numbered-feed page, one
offset-feed page and a four-path file manifest, each with the odd cases a
load must handle (a record at the cursor, an empty-list variable object, a
ticket without agent, loosely typed option flags, a repeated parameter with
a null first, an empty download, a link response without ``href``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedloom.operators.cursors import epoch_cursor_report
from feedloom.plans import facts, objects, rating, report
from feedloom.session import new_run_dir
from feedloom.sources.numbered_feed import RAW_PAGE_SCHEMA
from feedloom.sources.offset_feed import RAW_DETAIL_SCHEMA

SURVEY = 7
FETCHED = dt.datetime(2024, 8, 1, 6, 0, tzinfo=dt.timezone.utc)


def _record(rid, status, submitted, country, city, ticket, answers):
    return {"id": rid, "status": status, "date_submitted": submitted, "country": country,
            "city": city, "url_variables": ticket, "survey_data": answers}


NUMBERED_BODY = json.dumps({"total_pages": 1, "total_count": 6, "data": [
    _record("1", "Complete", "2024-01-15 09:59:59 EST", "RS", "Nis",
            {"ticket": {"value": "T1_a"}}, {"22": {"answer": "Плохо"}}),
    _record("2", "Complete", "2024-01-15 10:00:00 EST", "RS", "Nis",
            {"ticket": {"value": "T2_a"}},
            {"22": {"answer": "Плохо"}, "28": {"answer": "slow"}, "30": {"answer": "no"},
             "31": {"answer": "chat"}}),
    _record("3", "Complete", "2024-01-15 18:30:00 EST", "KZ", None,
            {"ticket": {"value": "T3_b_c"}}, {"22": {"answer": "Плохо"}}),
    _record("4", "Partial", "2024-01-16 08:00:00 EST", "KZ", "Oral",
            {"ticket": {"value": "T4_d"}}, {"22": {"answer": "Плохо"}}),
    _record("5", "Complete", "2024-02-01 00:00:00 EST", "AM", "Goris", [], {}),
    _record("6", "Complete", "2024-07-15 18:30:00 EDT", "GE", "Gori",
            {"ticket": {"value": "T6"}}, {"22": {"answer": "Хорошо"}}),
]}, ensure_ascii=False)


def _numbered_pages(spark):
    return spark.createDataFrame(
        [(1, 1, SURVEY, 1, 500, FETCHED, 200, NUMBERED_BODY)], RAW_PAGE_SCHEMA)


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_rating_load_golden(spark):
    pages = _numbered_pages(spark)
    # A target whose latest row puts the cursor at 2024-01-15 10:00:00 in the feed's clock.
    loaded = spark.createDataFrame(
        [(99, "Complete", "RS", "Nis", "Плохо", "T99", "z", dt.datetime(2024, 1, 15, 18, 0), SURVEY)],
        rating.TARGET_SCHEMA)
    got = rating.accepted(rating.rating_candidates(pages, loaded))
    cols = ["id", "status", "country", "city", "survey", "ticket_id", "agent_name", "mscw_dttm"]
    assert _rows(got, cols) == sorted([
        (2, "Complete", "RS", "Nis", "Плохо", "T2", "a", dt.datetime(2024, 1, 15, 18, 0)),
        (3, "Complete", "KZ", None, "Плохо", "T3", "b_c", dt.datetime(2024, 1, 16, 2, 30)),
        (5, "Complete", "AM", "Goris", None, None, None, dt.datetime(2024, 2, 1, 8, 0)),
        (6, "Complete", "GE", "Gori", "Хорошо", "T6", None, dt.datetime(2024, 7, 16, 2, 30)),
    ], key=repr)


def test_rating_load_skips_a_response_already_in_the_target(spark):
    pages = _numbered_pages(spark)
    loaded = spark.createDataFrame(
        [(2, "Complete", "RS", "Nis", "Плохо", "T2", "a", dt.datetime(2024, 1, 15, 18, 0), SURVEY)],
        rating.TARGET_SCHEMA)
    got = rating.accepted(rating.rating_candidates(pages, loaded))
    assert sorted(r.id for r in got.collect()) == [3, 5, 6]


def test_negative_report_golden(spark):
    pages = _numbered_pages(spark)
    cells = [None] * 8
    sheets = spark.createDataFrame(
        [(1, SURVEY, 1, "Negative ratings", None, *cells),
         (1, SURVEY, 2, None, None, *cells),
         (1, SURVEY, 3, "id", "date_submitted", *cells),
         (1, SURVEY, 4, "99", "2024-01-15 10:00:00 EST", *cells)],
        report.SHEET_SCHEMA)
    staging = f"{new_run_dir(spark, 'golden-report')}/numbering"
    got = report.report_rows(spark, pages, sheets, staging, dt.date(2024, 8, 1))
    cols = ["row_no", *report.ROW_COLUMNS]
    assert _rows(got, cols) == sorted([
        (5, "2", "2024-01-15 10:00:00 EST", "RS", "T2", "a", "Плохо", "slow", "chat", "no",
         dt.date(2024, 8, 1)),
        (6, "3", "2024-01-15 18:30:00 EST", "KZ", "T3", "b", "Плохо", None, None, None,
         dt.date(2024, 8, 1)),
    ], key=repr)


def _question(qid, name, text=None, options=None):
    return {"question_id": qid, "question_name": name,
            "question_answer": {"answer": {"answer_text": text, "options": options}}}


def _option(name, token):
    return {"option_name": name, "answer_value": token}


OFFSET_ANSWERS = [
    {"id": 12, "survey_id": SURVEY, "start_date": 1704067400, "finish_date": None,
     "status": "open", "additional_params": [], "answer": []},
    {"id": 11, "survey_id": SURVEY, "start_date": 1704067300, "finish_date": 1704067360,
     "status": "done",
     "additional_params": [{"name": "ticket", "value": "T11"}, {"name": "utm", "value": "mail"}],
     "answer": [_question(2, "Why", options=[_option("price", "false"),
                                             _option("speed", '"true"')]),
                _question(3, "Else", options=[])]},
    {"id": 10, "survey_id": SURVEY, "start_date": 1704067200, "finish_date": 1704067260,
     "status": "done",
     "additional_params": [{"name": "ownerid", "value": None}, {"name": "ownerid", "value": "42"},
                           {"name": "ownerid", "value": "41"},
                           {"name": "ticket", "value": "T10_a"}],
     "answer": [_question(1, "Note", text="fine"),
                _question(2, "Why", options=[_option("price", "true"), _option("speed", "1"),
                                             _option("tone", "false")])]},
]


def test_answer_facts_golden(spark):
    pages = spark.createDataFrame(
        [(1, 1, SURVEY, 0, None, FETCHED, 3, OFFSET_ANSWERS)], RAW_DETAIL_SCHEMA)
    got = facts.accepted(facts.fact_candidates(facts.new_responses(pages, None)))
    head10 = (10, 7, 1704067200, 1704067260, "done", 42, "T10_a")
    head11 = (11, 7, 1704067300, 1704067360, "done", None, "T11")
    assert _rows(got, facts.FACT_COLUMNS) == sorted([
        (*head10, 1, "Note", "fine", None),
        (*head10, 2, "Why", None, "price"),
        (*head10, 2, "Why", None, "speed"),
        (*head11, 2, "Why", None, None),
        (*head11, 3, "Else", None, None),
        (12, 7, 1704067400, None, "open", None, None, None, None, None, None),
    ], key=repr)
    cursor = epoch_cursor_report(got).collect()
    assert [(r.max_start, r.cursor_text) for r in cursor] == [(1704067400, "2024-01-01 00:03:20")]


def test_object_fetch_golden(spark):
    t = FETCHED
    paths = spark.createDataFrame(
        [(1, "a.xlsx", t), (2, "empty.bin", t), (3, "gone.xlsx", t), (4, "denied.xlsx", t)],
        "path_id BIGINT, path STRING, requested_at TIMESTAMP")
    links = spark.createDataFrame(
        [(1, "a.xlsx", t, 200, '{"href": "https://files.example/a"}'),
         (2, "empty.bin", t, 200, '{"href": "https://files.example/e"}'),
         (3, "gone.xlsx", t, 200, '{"href": "https://files.example/g"}'),
         (4, "denied.xlsx", t, 200, '{"method": "GET"}')],
        "request_id BIGINT, path STRING, requested_at TIMESTAMP, http_status INT, body STRING")
    downloads = spark.createDataFrame(
        [(1, "https://files.example/a", t, 200, "application/octet-stream",
          bytearray(b"\x50\x4b\x03\x04\x00\xff")),
         (2, "https://files.example/e", t, 200, "application/octet-stream", None),
         (3, "https://files.example/g", t, 404, "text/html", bytearray(b"<html>gone</html>"))],
        "request_id BIGINT, href STRING, requested_at TIMESTAMP, http_status INT, "
        "content_type STRING, content BINARY")
    folder = f"{new_run_dir(spark, 'golden-objects')}/downloads"
    downloads.write.parquet(folder)
    downloads = spark.read.parquet(folder)
    outcomes = objects.object_outcomes(objects.resolve_links(paths, links), objects.download_addresses(downloads))
    stored = {r.path: (bytes(r.content), r.length)
              for r in objects.stored_objects(outcomes, downloads).collect()}
    assert stored == {"a.xlsx": (b"\x50\x4b\x03\x04\x00\xff", 6), "empty.bin": (b"", 0)}
    failed = _rows(objects.failed_objects(outcomes), ["path", "stage", "status_code"])
    assert failed == [("denied.xlsx", "link", 200), ("gone.xlsx", "download", 404)]
    digest = objects.stored_objects(outcomes, downloads).where(F.col("path") == "empty.bin").first().sha256
    assert digest == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_blind_append_keeps_loaded_responses_and_repeats(spark):
    # The same made-up page fetched twice, against a target already holding response 2.
    pages = spark.createDataFrame(
        [(1, 1, SURVEY, 1, 500, FETCHED, 200, NUMBERED_BODY),
         (2, 1, SURVEY, 1, 500, FETCHED, 200, NUMBERED_BODY)], RAW_PAGE_SCHEMA)
    loaded = spark.createDataFrame(
        [(2, "Complete", "RS", "Nis", "Плохо", "T2", "a", dt.datetime(2024, 1, 15, 18, 0), SURVEY)],
        rating.TARGET_SCHEMA)
    blind = rating.accepted(rating.rating_candidates(pages, loaded, dedupe=False))
    assert sorted(r.id for r in blind.collect()) == [2, 2, 3, 3, 5, 5, 6, 6]
    kept = rating.accepted(rating.rating_candidates(pages, loaded))
    assert sorted(r.id for r in kept.collect()) == [3, 5, 6]


def test_blind_report_append_numbers_every_copy(spark):
    pages = spark.createDataFrame(
        [(1, 1, SURVEY, 1, 500, FETCHED, 200, NUMBERED_BODY),
         (2, 1, SURVEY, 1, 500, FETCHED, 200, NUMBERED_BODY)], RAW_PAGE_SCHEMA)
    cells = [None] * 8
    sheets = spark.createDataFrame(
        [(1, SURVEY, 4, "2", "2024-01-15 10:00:00 EST", *cells)], report.SHEET_SCHEMA)
    staging = f"{new_run_dir(spark, 'golden-blind-report')}/numbering"
    got = report.report_rows(spark, pages, sheets, staging, dt.date(2024, 8, 1), dedupe=False)
    assert sorted((r.row_no, r.id) for r in got.collect()) == [(5, "2"), (6, "2"), (7, "3"), (8, "3")]


def test_empty_pages_and_empty_targets_give_empty_or_full_loads(spark):
    no_pages = spark.createDataFrame([], RAW_PAGE_SCHEMA)
    empty_target = spark.createDataFrame([], rating.TARGET_SCHEMA)
    none = rating.accepted(rating.rating_candidates(no_pages, empty_target))
    assert none.count() == 0
    assert none.columns == ["survey_id", *[f.name for f in rating.TARGET_SCHEMA.fields
                                           if f.name != "survey_id"]]
    # An empty target has no cursor: everything completed is loaded.
    full = rating.accepted(rating.rating_candidates(_numbered_pages(spark), empty_target))
    assert sorted(r.id for r in full.collect()) == [1, 2, 3, 5, 6]
    no_offset_pages = spark.createDataFrame([], RAW_DETAIL_SCHEMA)
    empty_facts = spark.createDataFrame([], facts.FACT_SCHEMA)
    assert facts.accepted(facts.fact_candidates(
        facts.new_responses(no_offset_pages, empty_facts))).count() == 0
    pages = spark.createDataFrame(
        [(1, 1, SURVEY, 0, None, FETCHED, 3, OFFSET_ANSWERS)], RAW_DETAIL_SCHEMA)
    assert facts.accepted(facts.fact_candidates(
        facts.new_responses(pages, empty_facts))).count() == 6
