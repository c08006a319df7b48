"""Consecutive row numbers per group, without gathering a group in one task.

A report sheet numbers its rows 1, 2, 3, ... in time order.  A window
``row_number() OVER (PARTITION BY sheet ORDER BY ...)`` would sort each
sheet's rows in a single task, and one sheet may hold a large share of all
rows.  Instead:

1. range-partition on (group, order keys) so a large group spans many
   partitions, sort within partitions, and tag each row with
   ``monotonically_increasing_id`` (partition index in the high bits,
   position in the low bits);
2. stage that table, so the sampled range bounds and ids are fixed;
3. count rows per (group, partition) -- a table no larger than the number of
   partitions plus the number of groups -- and turn the counts into starting
   offsets with a running sum;
4. number each row as offset + its position inside its partition's run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.sinks.tables import stage

_PART_BITS = 33


def number_rows(spark: SparkSession, df: DataFrame, group: str, order: Sequence[Column],
                start: Column, staging: str, out: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + 0, 1, 2, ... per ``group`` in ``order``.

    ``start`` is a column of ``df`` constant within each group.  ``staging``
    is a new folder in a shared location.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_k", F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)]))
    ranged = (keyed.repartitionByRange(n, F.col(group), F.col("_k"))
              .sortWithinPartitions(group, "_k")
              .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = stage(spark, ranged, staging)
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    runs = (fixed.groupBy(group, part.alias("_part"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    runs = runs.select(F.col(group).alias("_g"), F.col("_part").alias("_p"), "_offset", "_first")
    numbered = (fixed.withColumn("_part", part)
                .join(runs, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
                .drop("_g", "_p"))
    row_no = start + F.col("_offset") + (F.col("_mid") - F.col("_first"))
    return numbered.withColumn(out, row_no.cast("bigint")).drop(
        "_k", "_mid", "_part", "_offset", "_first")
