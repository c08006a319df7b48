"""Target tables: declared text widths for database targets, Parquet appends over a snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

from feedloom.plans import facts, rating
from feedloom.session import new_run_dir
from feedloom.sinks.jdbc import JdbcTable, column_types
from feedloom.sinks.tables import ParquetTable, stage_once

IDS = T.StructType([T.StructField("id", T.LongType())])


def test_rating_target_widths():
    assert column_types(rating.WIDTHS) == (
        "status VARCHAR(100), country VARCHAR(100), city VARCHAR(100), survey VARCHAR(100), "
        "ticket_id VARCHAR(100), agent_name VARCHAR(100)")


def test_fact_target_widths_name_only_text_columns():
    text = {f.name for f in facts.FACT_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    declared = column_types(facts.WIDTHS)
    assert {part.split()[0] for part in declared.split(", ")} == text
    assert "status VARCHAR(10)" in declared


def test_parquet_append_over_snapshot_leaves_snapshot(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    run = new_run_dir(spark, "sink-test")
    snapshot = ParquetTable(f"{run}/snapshot", schema)
    snapshot.append(spark.createDataFrame([(1, "a"), (1, "a")], schema))
    layered = ParquetTable(f"{run}/target", schema, base=[snapshot.path])
    assert layered.read(spark).count() == 2
    layered.append(spark.createDataFrame([(2, None)], schema))
    assert sorted(map(tuple, layered.read(spark).collect()), key=str) == [(1, "a"), (1, "a"), (2, None)]
    assert snapshot.read(spark).count() == 2


def test_replace_hides_all_earlier_rows(spark):
    run = new_run_dir(spark, "sink-replace-test")
    base, table = ParquetTable(f"{run}/base", IDS), ParquetTable(f"{run}/target", IDS, base=[f"{run}/base"])

    def ids():
        return sorted(r.id for r in table.read(spark).collect())

    base.append(spark.createDataFrame([(1,)], IDS))
    table.append(spark.createDataFrame([(2,)], IDS))
    assert ids() == [1, 2]
    table.replace(table.read(spark).where("id = 2"))
    assert ids() == [2]
    table.append(spark.createDataFrame([(3,)], IDS))
    assert ids() == [2, 3]
    table.replace(spark.createDataFrame([], IDS))
    assert ids() == []
    assert base.read(spark).count() == 1


def test_interrupted_replacement_is_not_seen(spark):
    run = new_run_dir(spark, "sink-interrupted-test")
    table = ParquetTable(f"{run}/target", IDS)
    table.append(spark.createDataFrame([(1,)], IDS))
    # What a killed job leaves: files without a pointer to them.
    spark.createDataFrame([(9,)], IDS).write.parquet(f"{run}/target.snapshots/killed")
    spark.createDataFrame([(9,)], IDS).write.parquet(f"{run}/state/_temporary/part")
    assert [r.id for r in table.read(spark).collect()] == [1]
    for wanted in (5, 6):  # the second call reuses what the first one finished
        assert [r.id for r in stage_once(spark, spark.createDataFrame([(wanted,)], IDS), f"{run}/state").collect()] == [5]


def test_jdbc_read_is_parallel_only_with_a_partition_column_and_bounds():
    # A made-up connection string; nothing connects in this test.
    table = JdbcTable("jdbc:example://db/feedback", "rating_target", rating.TARGET_SCHEMA,
                      max_connections=16, partition_column="id")
    opts = table.read_options((3, 9_000_000))
    assert opts["partitionColumn"] == "id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("3", "9000000", "16")
    assert opts["pushDownAggregate"] == "true"
    assert "partitionColumn" not in table.read_options(None)
    single = JdbcTable("jdbc:example://db/feedback", "rating_target", rating.TARGET_SCHEMA)
    assert "partitionColumn" not in single.read_options((3, 9))
