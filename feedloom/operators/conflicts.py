"""Keys stored with more than one version of their values.

A target that takes blind appends can hold the same key twice with
different values (a response re-loaded after its ticket changed).  Each
distinct version of a conflicting key is listed with how many rows carry
it.  Versions are counted by a grouped aggregate that combines on the map
side; the per-key count is a window over those versions, which are few per
key, so no key's rows are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_conflicts(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key with two or more distinct ``values`` versions: each version and its row count."""
    versions = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("rows"))
    per_key = Window.partitionBy(*keys)
    return (versions.withColumn("versions", F.count(F.lit(1)).over(per_key))
            .where(F.col("versions") >= 2))
