"""Keep one copy per key: the latest fetched, then the greatest fetch, then the first position.

Feeds hand out the same response more than once (a page fetched twice, a
later run re-reading the cursor boundary, a newer copy of an updated
response).  The kept copy is chosen by an aggregate, not a window: ``max_by``
combines copies on the map side before the shuffle, so only one row per key
and partition crosses the network, and no key's rows are gathered and sorted
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def copy_order(fetched_at: str = "fetched_at", fetch_id: str = "fetch_id",
               pos: str = "pos") -> Column:
    """Ordering of copies: later ``fetched_at``, then greater ``fetch_id``, then smaller ``pos``."""
    return F.struct(F.col(fetched_at).alias("a"), F.col(fetch_id).alias("b"),
                    (-F.col(pos)).alias("c"))


def latest_copy(df: DataFrame, keys: Sequence[str], order: Column | None = None,
                extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: every column of the best copy, plus ``extra`` aggregates."""
    order = copy_order() if order is None else order
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), order).alias("_copy"), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != "_copy"]
    return agg.select(*keys, "_copy.*", *extra_names)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, where null equals null; ``right``'s keys are dropped."""
    right = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


def newest_version(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each key's greatest ``_version``; where several batches stored that, the rows of the last."""
    written = F.struct("_version", "_batch")
    newest = stored.groupBy(*keys).agg(F.max(written).alias("_newest"))
    return join_null_safe(stored, newest, keys, "inner").where(written == F.col("_newest")).drop("_newest")
