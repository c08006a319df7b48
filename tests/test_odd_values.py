"""One odd value must not take its neighbours with it; all pages and tables are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import to_bigint
from feedloom.operators.flatten import infer_json, promote_objects
from feedloom.session import new_run_dir
from feedloom.sinks.tables import ParquetTable
from feedloom.sources import numbered_feed as nf

IDS = T.StructType([T.StructField("id", T.LongType())])


def page(spark, body):
    return spark.createDataFrame([(1, 1, 1, 1, 500, None, 200, body)], nf.RAW_PAGE_SCHEMA)


def test_unreadable_snapshot_is_an_error_but_a_new_target_is_empty(spark):
    run = new_run_dir(spark, "odd-values")
    assert ParquetTable(f"{run}/none", IDS).read(spark).count() == 0
    with pytest.raises(AnalysisException):
        ParquetTable(f"{run}/none", IDS, base=[f"{run}/mistyped"]).read(spark)


def test_odd_answer_keeps_the_others(spark):
    body = '{"data": [{"id": "5", "survey_data": {"22": {"answer": "bad"}, "30": [], "28": {"answer": "x"}}}]}'
    row = nf.with_answers(nf.records(page(spark, body))).first()
    assert (row.q22, row.q28, row.q30, row.q31) == ("bad", "x", None, None)


def test_odd_record_keeps_the_others(spark):
    pages = page(spark, '{"total_count": 4, "data": [{"id": "1"}, "odd", 7, {"id": "2"}]}')
    assert [r.id for r in nf.records(pages).orderBy("pos").collect()] == ["1", None, None, "2"]
    assert nf.page_envelopes(pages).first().records == 4
    assert nf.page_quarantine(pages).count() == 0


@pytest.mark.parametrize("body", ['{"data": []} trailing', '{"data": []}{"data": []}', '[{"data": []}', '{"data": [', "7"])
def test_body_must_be_one_object(spark, body):
    assert nf.page_quarantine(page(spark, body)).first().reason == "malformed"
    assert [r.reason for r in nf.page_outcomes(page(spark, body)).collect()] == ["malformed"]


def test_flattening_keeps_text_beside_an_object(spark):
    run = new_run_dir(spark, "odd-flatten")
    texts = spark.createDataFrame(
        [('{"city": "Oslo", "vars": {"a": 1}}',), ('{"city": {"x": 1}, "vars": []}',)], "value string")
    out = promote_objects(spark, infer_json(spark, texts, f"{run}/in"), f"{run}/objects")
    assert {r.city.replace(" ", "") for r in out.collect()} == {"Oslo", '{"x":1}'}
    assert isinstance(out.schema["vars"].dataType, T.StructType)


def test_integer_text_ends_at_the_end(spark):
    got = spark.createDataFrame([("42",), ("42\n",), ("-7",)], "v string").select(to_bigint(F.col("v")).alias("n"))
    assert [r.n for r in got.collect()] == [42, None, -7]
