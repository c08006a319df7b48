"""Operators against brute-force versions, and plan checks of the loads.

The property tests build small tables with odd rows (null groups and keys,
ties, a group holding a third of the rows, repeated parameter names) and
compare each distributed operator with a plain Python computation of the
same rule.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.flags import JSON_NUMBER, is_chosen
from feedloom.operators.cursors import since
from feedloom.operators.latest import latest_copy
from feedloom.operators.numbering import number_rows
from feedloom.operators.params import param_value
from feedloom.plans import facts, objects, rating, replay, report
from feedloom.session import new_run_dir
from feedloom.sources.offset_feed import responses
from feedloom.sources.tables import Landed

PROPERTY = settings(max_examples=12, deadline=None, derandomize=True)

# --- distributed row numbering -------------------------------------------

_ROW = st.tuples(st.one_of(st.none(), st.integers(1, 4)),      # group
                 st.one_of(st.none(), st.integers(0, 5)))      # order key with ties


@PROPERTY
@given(hot=st.integers(0, 40), rows=st.lists(_ROW, max_size=60), parts=st.integers(1, 6))
def test_number_rows_equals_sorted_numbering(spark, hot, rows, parts):
    # Group 0 takes a third of the rows when ``hot`` is large: one sheet
    # holding much of the data must still be numbered without gaps.
    data = [(0, i % 3) for i in range(hot)] + rows
    data = [(g, t, uid) for uid, (g, t) in enumerate(data)]
    schema = "g INT, t INT, uid INT"
    df = spark.createDataFrame(data, schema)
    start = F.coalesce(F.col("g"), F.lit(0)) * 100 + 1
    order = [F.col("t").isNull(), F.col("t"), F.col("uid")]
    staging = f"{new_run_dir(spark, 'numbering-property')}/numbering"
    got = {r.uid: r.row_no for r in number_rows(spark, df, "g", order, start, staging,
                                                 partitions=parts).collect()}
    expected = {}
    for g in {g for g, _, _ in data}:
        members = sorted((r for r in data if r[0] == g),
                         key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for i, (_, _, uid) in enumerate(members):
            expected[uid] = (g or 0) * 100 + 1 + i
    assert got == expected


# --- latest copy per key -------------------------------------------------

_COPY = st.tuples(st.one_of(st.none(), st.integers(1, 5)),     # key
                  st.integers(0, 3),                           # fetched minute (ties)
                  st.integers(1, 6),                           # fetch id
                  st.integers(0, 4),                           # position on the page
                  st.text(max_size=3))                         # payload


@PROPERTY
@given(rows=st.lists(_COPY, max_size=50, unique_by=lambda r: (r[2], r[3])))
def test_latest_copy_keeps_latest_fetch_then_greatest_fetch_then_first_position(spark, rows):
    base = dt.datetime(2025, 3, 1, 12, 0)
    data = [(k, base + dt.timedelta(minutes=m), f, p, v) for k, m, f, p, v in rows]
    schema = T.StructType([T.StructField("k", T.IntegerType()),
                           T.StructField("fetched_at", T.TimestampNTZType()),
                           T.StructField("fetch_id", T.IntegerType()),
                           T.StructField("pos", T.IntegerType()),
                           T.StructField("v", T.StringType())])
    got = {r.k: (r.fetch_id, r.pos, r.v) for r in
           latest_copy(spark.createDataFrame(data, schema), ["k"]).collect()}
    expected = {}
    for k in {r[0] for r in data}:
        best = max((r for r in data if r[0] == k), key=lambda r: (r[1], r[2], -r[3]))
        expected[k] = (best[2], best[3], best[4])
    assert got == expected


# --- parameters read by name ---------------------------------------------

_PARAM = st.tuples(st.sampled_from(["ownerid", "OwnerId", "OWNERID", "ticket", "Ticket",
                                    "utm_source", None]),
                   st.sampled_from([None, "1", "-1", " 7 ", "abc", ""]))


@PROPERTY
@given(arrays=st.lists(st.one_of(st.none(), st.lists(_PARAM, max_size=6)), max_size=20))
def test_param_value_is_first_non_null_value_of_the_name_in_any_case(spark, arrays):
    schema = "i INT, params ARRAY<STRUCT<name: STRING, value: STRING>>"
    df = spark.createDataFrame(list(enumerate(arrays)), schema)
    got = {r.i: (r.owner, r.ticket) for r in df.select(
        "i", param_value(F.col("params"), "ownerid").alias("owner"),
        param_value(F.col("params"), "ticket").alias("ticket")).collect()}

    def first(params, name):
        for n, v in params or []:
            if n is not None and n.lower() == name and v is not None:
                return v
        return None

    assert got == {i: (first(p, "ownerid"), first(p, "ticket")) for i, p in enumerate(arrays)}


# --- option flags -----------------------------------------------------------

_TOKENS = st.one_of(st.none(), st.sampled_from(
    ["true", "false", "1", "0", "1.0", "2", '"true"', "1e0", "10e-1", "01", "-1", " 1",
     "TRUE", "1.", ""]), st.from_regex(JSON_NUMBER, fullmatch=True), st.text(max_size=4))


@PROPERTY
@given(tokens=st.lists(_TOKENS, max_size=30))
def test_is_chosen_means_true_or_a_json_number_equal_to_one(spark, tokens):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i INT, t STRING")
    got = {r.i: r.c for r in df.select("i", is_chosen(F.col("t")).alias("c")).collect()}

    def chosen(t):
        if t is None:
            return False
        if t == "true":
            return True
        return re.fullmatch(JSON_NUMBER.strip("^$"), t) is not None and float(t) == 1.0

    assert got == {i: chosen(t) for i, t in enumerate(tokens)}


def test_unreadable_time_passes_only_where_there_is_no_cursor(spark):
    rows = spark.createDataFrame([(5, None), (5, 4), (None, None), (None, 4), (4, 5)], "time int, cursor int")
    got = rows.select(since(F.col("time"), F.col("cursor")).alias("kept")).collect()
    assert [r.kept for r in got] == [True, True, True, False, False]


# --- plan checks ------------------------------------------------------------

_PYTHON_NODES = ("PythonUDF", "EvalPython", "InPandas", "InArrow", "PythonMapInArrow")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_loads_run_without_python_udfs(spark, odd):
    landed = Landed(spark, odd)
    plans = [
        rating.rating_candidates(landed.rating_pages, landed.rating_loaded),
        rating.load_outcomes(landed.rating_pages),
        report.report_candidates(landed.rating_pages, landed.report_rows),
        facts.fact_candidates(facts.new_responses(landed.detail_pages, landed.fact_loaded)),
        facts.joined_candidates(facts.new_responses(landed.detail_pages, landed.fact_loaded)),
        objects.object_outcomes(objects.resolve_links(landed.disk_paths, landed.disk_links),
                                objects.download_addresses(landed.disk_downloads)),
        replay.rating_replay(landed.rating_pages, landed.rating_loaded, new_run_dir(spark, "plan-check")),
        replay.fact_replay(landed.detail_pages, landed.fact_loaded, new_run_dir(spark, "plan-check")),
    ]
    for df in plans:
        text = _plan(df)
        assert not any(node in text for node in _PYTHON_NODES), text


def test_fused_fan_out_does_not_shuffle(spark, odd):
    resps = responses(Landed(spark, odd).detail_pages)
    text = _plan(facts.fact_candidates(resps))
    assert "Exchange" not in text, text


def test_rating_load_parses_each_body_once(spark, odd):
    text = _plan(rating.load_outcomes(Landed(spark, odd).rating_pages))
    # One parse into records; the one into texts is evaluated only where that gives null.
    assert text.count("from_json(ArrayType(StructType(StructField(total_count") == 1, text
    assert text.count("from_json(ArrayType(StructType(StructField(data") == 1, text
    assert text.count("from_json(ArrayType(") == 2 and "coalesce(transform(array(from_json(" in text, text
