"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one: those larger than the node if ``large``, else the smaller ones.

    The minimum is aggregated before the join, so a node with very many
    neighbours is never gathered in one place.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(turned) if large else turned.where("a > b").union(edges.where("a > b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and the smallest node it is connected with, for every node but those smallest ones.

    ``edges`` has two columns of numbers; direction, loops and repeats do not
    matter.  Rounds of large and small stars shorten all paths until every node
    hangs on its smallest one.  Each round is written to the shared folder.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    now = edges.toDF("a", "b").where("a <> b")
    state, k = None, 0
    while True:
        stars = star(star(now, True), False).where("a <> b").distinct()
        now = stage(spark, stars, f"{folder}/round-{k}")
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return now.toDF("node", "component")
        k += 1
