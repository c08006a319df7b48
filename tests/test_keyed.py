"""Replacing rows by key: results, untouched buckets, repeated and simultaneous merges."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import types as T

from feedloom.session import new_run_dir
from feedloom.sinks.commits import CommitLog
from feedloom.sinks.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("survey", T.LongType()), T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark):
    made = KeyedTable(spark, new_run_dir(spark, "keyed-test"), SCHEMA, ["survey", "id"], buckets=8)
    first = [(1, i, "old") for i in range(40)] + [(1, 5, "old"), (None, 1, "a"), (None, 1, "a"), (2, None, None)]
    made.replace(spark.createDataFrame(first, SCHEMA))
    return made


def test_merge_replaces_rows_of_its_keys_only(spark, table):
    want = rows_of(table.read())
    changes = [(1, 5, "new"), (1, 5, "newer"), (None, 1, None), (3, 1, "added")]
    frame = spark.createDataFrame(changes, SCHEMA)
    before = table._state()[2]
    assert table.merge(frame) <= 3
    for gone in [(1, 5, "old"), (None, 1, "a")]:
        del want[gone]
    assert rows_of(table.read()) == want + Counter(changes)
    after = table._state()[2]
    assert sum(before.get(b) != after[b] for b in after) <= 3 and table.unused_folders() == []
    assert table.merge(frame) == 0 and table._state()[0] == 2  # the same rows again write nothing
    assert rows_of(table.near(frame.limit(1))) == Counter(changes[:2])


def test_no_rows(spark, table):
    none = spark.createDataFrame([], SCHEMA)
    assert table.merge(none) == 0 and table.near(none).count() == 0
    table.replace(none)
    assert table.read().count() == 0 and len(table.unused_folders()) == 2
    assert table.merge(spark.createDataFrame([(1, 1, "x")], SCHEMA)) == 1 and table.read().count() == 1


def test_two_merges_at_once_keep_both(spark, table, monkeypatch):
    """Another merge commits while this one is being written."""
    other = KeyedTable(spark, table.path, SCHEMA, ["survey", "id"])
    write, met = table._write, []

    def slow_write(rows, buckets):
        if not met:
            met.append(other.merge(spark.createDataFrame([(1, 7, "other")], SCHEMA)))
        return write(rows, buckets)

    monkeypatch.setattr(table, "_write", slow_write)
    table.merge(spark.createDataFrame([(1, 7, "mine"), (1, 8, "mine")], SCHEMA))
    texts = {r.id: r.text for r in table.read().where("survey = 1 and id in (7, 8, 9)").collect()}
    assert met == [1] and texts == {7: "mine", 8: "mine", 9: "old"} and table._state()[0] == 3


def test_a_commit_number_is_given_once(spark):
    log = CommitLog(spark, new_run_dir(spark, "commits-test"))
    assert log.newest() == (0, None)
    assert log.commit(1, {"a": 1}) and not log.commit(1, {"a": 2}) and log.newest() == (1, {"a": 1})
